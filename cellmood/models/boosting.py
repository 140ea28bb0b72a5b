"""Gradient-boosted trees with log loss, fitted by MLlib on ``features`` and ``label`` columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.functions.expressions import array_of, literal
from cellmood.models.category_rates import CategoryRates
from cellmood.models.placement import (
    training_task_count,
    is_partitioned_for_training,
    partition_for_training,
)
from cellmood.models.tree_paths import TreePaths, extract_tree_paths
from cellmood.models.vectors import FeatureSpace
from cellmood.operators.frames import with_columns
from cellmood.operators.splits import DEFAULT_SEED
from cellmood.sources.storage import join_path, read_manifest, write_manifest
from cellmood.sweeping import sweeping

# The feature vector passed to the trees, with categorical features target-encoded.
_INPUTS_COLUMN = "_inputs"


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each tree level takes a pass over the data, so depth is costly."""

    rounds: int = 70
    learning_rate: float = 0.01
    patience: int = 20
    seed: int = DEFAULT_SEED
    max_depth: int = 3
    bins: int = 32
    features_per_split: str = "onethird"
    min_leaf_share: float = 0.01


DEFAULT_PARAMS = BoostingParams()


@dataclass(frozen=True)
class BoostedModel:
    """Fitted trees, one per round, and the target encoding for their categorical features."""

    trees: GBTClassificationModel
    rates: CategoryRates

    @property
    def space(self) -> FeatureSpace:
        """The features that the model expects."""
        return self.rates.space

    @cached_property
    def paths(self) -> list[TreePaths]:
        """The splits and values of each tree."""
        return extract_tree_paths(self.trees)

    @property
    def n_rounds(self) -> int:
        """The number of boosting rounds in the model."""
        return self.trees.getNumTrees

    def first_rounds(self, n_rounds: int) -> BoostedModel:
        """Return the model truncated to its first ``n_rounds`` trees.

        Only MLlib's JVM class can be built from a list of trees; the alternative is to refit.
        """
        java_model = self.trees._java_obj
        jvm = SparkSession.active()._jvm
        truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:n_rounds],
            java_model.treeWeights()[:n_rounds],
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        return replace(self, trees=GBTClassificationModel._from_java(truncated))

    def predict_probability(
        self, vectors: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        scored = self._transform(vectors, probabilityCol=output_col)
        return scored.withColumn(output_col, vector_to_array(scored[output_col])[1])

    def route(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, leaf indices (``leaves``) and their log-odds ``values``."""
        leaf_values = array_of(
            array_of(map(literal, tree.leaf_values)) for tree in self.paths
        )
        with_leaves = self._transform(vectors, leafCol="leaves")
        leaves = with_leaves.select(
            *keep, vector_to_array(with_leaves["leaves"]).alias("leaves")
        )
        values_expr = (
            f"transform(leaves, (leaf, tree) -> {leaf_values}[tree][int(leaf)])"
        )
        return with_columns(leaves, {"values": values_expr})

    def staged_margins(self, vectors: DataFrame) -> DataFrame:
        """Return the ``label`` and cumulative log-odds ``margin`` per row and ``round_no``.

        One pass finds the row's leaf in every tree, and the leaf values are then accumulated.
        """
        leaf_values = [np.array(tree.leaf_values) for tree in self.paths]
        rounds = np.arange(1, len(leaf_values) + 1, dtype=np.int32)

        def accumulate_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = (
                    batch["leaves"]
                    .flatten()
                    .to_numpy()
                    .astype(int)
                    .reshape(-1, len(rounds))
                )
                contributions = [
                    values[indices] for values, indices in zip(leaf_values, leaves.T)
                ]
                columns = {
                    "label": pa.concat_arrays([batch["label"]] * len(rounds)),
                    "round_no": rounds.repeat(len(batch)),
                    "margin": np.cumsum(contributions, axis=0).ravel(),
                }
                yield pa.RecordBatch.from_pydict(columns)

        with_leaves = self.route(vectors, ["label"]).selectExpr(
            "int(label) AS label", "leaves"
        )
        return with_leaves.mapInArrow(
            accumulate_margins, "label int, round_no int, margin double"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's percentage of the total split gain, or all 0 without splits."""
        shares = self.trees.featureImportances.toArray().tolist()
        return {name: 100 * share for name, share in zip(self.space.names, shares)}

    def unused_numbers(self) -> list[str]:
        """Return the numeric features that no tree splits on. Every split has a positive gain."""
        unused = (
            name for name, importance in self.importances().items() if importance == 0
        )
        return [name for name in unused if name not in self.space.levels]

    def ranked_features(self) -> list[str]:
        """Return the features in descending order of importance, breaking ties by name."""
        importances = self.importances()
        return sorted(importances, key=lambda name: (-importances[name], name))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, with its feature list and number of rounds."""
        self.trees.save(join_path(path, "trees"))
        self.rates.save(join_path(path, "rates"))
        write_manifest(
            spark, path, {"space": asdict(self.space), "best_round": self.n_rounds}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a model written by :meth:`save`."""
        space = FeatureSpace(**read_manifest(spark, path)["space"])
        trees = GBTClassificationModel.load(join_path(path, "trees"))
        return cls(trees, CategoryRates.load(spark, join_path(path, "rates"), space))

    def _transform(self, vectors: DataFrame, **output_cols: str) -> DataFrame:
        columns = dict.fromkeys(
            ("predictionCol", "rawPredictionCol", "probabilityCol"), ""
        )
        columns |= {"featuresCol": _INPUTS_COLUMN, **output_cols}
        params = {self.trees.getParam(key): name for key, name in columns.items()}
        encoded = self.rates.for_scoring(vectors, _INPUTS_COLUMN)
        inputs = encoded.withColumn(
            _INPUTS_COLUMN, array_to_vector(encoded[_INPUTS_COLUMN])
        )
        return self.trees.transform(inputs, params).drop(_INPUTS_COLUMN)


def fit_boosted_trees(
    vectors: DataFrame,
    space: FeatureSpace,
    params: BoostingParams,
    category_codes: DataFrame | None = None,
) -> BoostedModel:
    """Fit all boosting rounds on the given rows.

    The model depends only on the rows and ``params``. Input that is already partitioned for
    training is read without a shuffle, and encoded in each of MLlib's three initial passes. Other
    input is repartitioned and materialized in MLlib's input format.

    ``category_codes`` may supply the same rows with only the categorical features populated. The
    target encoding is then fitted on those, so unmaterialized vectors are computed only once.
    """
    n_rows = vectors.count()
    if n_rows == 0:
        raise ValueError("There are no labelled rows to fit a model on")
    classifier = GBTClassifier(
        featuresCol=_INPUTS_COLUMN,
        maxIter=params.rounds,
        stepSize=params.learning_rate,
        seed=params.seed,
        maxDepth=params.max_depth,
        maxBins=params.bins,
        featureSubsetStrategy=params.features_per_split,
        minWeightFractionPerNode=params.min_leaf_share,
    )
    n_tasks = training_task_count(n_rows)
    rates = CategoryRates.fit(
        vectors if category_codes is None else category_codes, space, params.seed
    )
    encoded = rates.for_fitting(vectors, params.seed, _INPUTS_COLUMN)
    train_df = encoded.withColumn(
        _INPUTS_COLUMN, array_to_vector(F.col(_INPUTS_COLUMN))
    )
    if not (is_partitioned_for_training(vectors, n_tasks) and rates.keeps_layout):
        train_df = partition_for_training(train_df, n_tasks, _INPUTS_COLUMN)
    inputs = train_df.select("label", _INPUTS_COLUMN)
    # Each pass shuffles histograms. Over a full fit, those files use as much disk as the data.
    with sweeping(vectors.sparkSession, n_tasks):
        return BoostedModel(classifier.fit(inputs), rates)
