"""Convert the train and test matrices to feature vectors for training and scoring."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import CONTACT_DAY, LABEL, MONTH, SPLITS, SUBSCRIBER, TEST, TRAIN
from cellmood.functions.expressions import literal
from cellmood.models.boosting import BoostedModel, BoostingParams, fit_boosted_trees
from cellmood.models.ensemble import Ensemble
from cellmood.models.placement import training_task_count, partition_for_training
from cellmood.models.vectors import FeatureSpace, assemble_features
from cellmood.operators.cleaning import fill_constant
from cellmood.operators.frames import project, with_columns
from cellmood.operators.splits import (
    assign_folds,
    assign_ordered_holdout,
    add_label_column,
    separate_splits,
)
from cellmood.plans.features.cell_rows import FeatureInputs
from cellmood.plans.features.train_test import build_encoded_matrices
from cellmood.plans.modeling.splitting import ROW_KEY
from cellmood.sources.matrices import Matrices
from cellmood.sources.storage import temporary_tables

# MLlib rejects nulls, so a split with no parseable contact date gets contact day 0.
CONTACT_DAY_FILL = {CONTACT_DAY: 0}


@dataclass(frozen=True)
class TrainingSet:
    """The labelled training rows, all test rows, and their shared feature space."""

    labelled: DataFrame
    unseen: DataFrame
    space: FeatureSpace

    @classmethod
    def of(cls, matrices: Matrices) -> TrainingSet:
        """Create a training set from the matrices, dropping unlabelled training rows.

        Every column except the id and the label is a feature.
        """
        roles = matrices.roles
        split_dfs = separate_splits(
            fill_constant(matrices.rows, CONTACT_DAY_FILL), SPLITS
        )
        space = FeatureSpace(roles.features, roles.category_sizes)
        return cls(
            split_dfs[TRAIN].filter(f"{LABEL} IN (0, 1)"), split_dfs[TEST], space
        )

    @classmethod
    def build(cls, spark: SparkSession, input_dir: str) -> TrainingSet:
        """Build a training set from the raw tables, with all 278 features."""
        with temporary_tables(spark) as retained:
            matrices = build_encoded_matrices(FeatureInputs.prepare(spark, input_dir))
            retained.append(matrices.rows)
        return cls.of(matrices)

    def labelled_vectors(self, n_tasks: int | None = None) -> DataFrame:
        """Materialize the labelled rows' keys, ``csi``, ``label`` and ``features`` for training.

        Set ``n_tasks`` when fitting on a subset of the rows.
        """
        return partition_for_training(
            self._assembled(), n_tasks or training_task_count(self.labelled.count())
        )

    def folds(self, seed: int) -> DataFrame:
        """Return each labelled row's key and ``fold``, which is null for holdout rows.

        Fold assignment needs two global sorts, so it runs on the key columns only.
        """
        keys = assign_ordered_holdout(project(self.labelled, ROW_KEY), ROW_KEY)
        return project(assign_folds(keys, ROW_KEY, seed), [*ROW_KEY, "fold"])

    def vectors_in(self, folds: DataFrame) -> DataFrame:
        """Join the labelled vectors to their ``fold`` without materializing the result.

        Computing the statistics leaves the wide rows partitioned by subscriber. A range predicate
        keeps the month out of the join key, which avoids shuffling and sorting them again.
        """
        fold_lookup = folds.withColumnRenamed(MONTH, "_month").hint("shuffle_hash")
        joined = self._assembled().join(fold_lookup, SUBSCRIBER)
        return joined.filter(f"{MONTH} BETWEEN _month AND _month").drop("_month")

    def folded_vectors(self, seed: int, train_filter: str = "fold != 1") -> DataFrame:
        """Materialize the vectors with their folds once, for reuse across fits.

        The task count is based on the number of rows matching ``train_filter``.
        """
        folds = self.folds(seed)
        n_tasks = training_task_count(folds.filter(train_filter).count())
        return partition_for_training(
            self._assembled(), n_tasks, marks=folds, in_waves=True
        )

    def unseen_vectors(self) -> DataFrame:
        """Return the test rows' keys and ``features``."""
        return assemble_features(self.unseen, self.space, ROW_KEY)

    def fit_model(self, params: BoostingParams) -> BoostedModel:
        """Fit one model on all labelled rows, stored encoded because no other fit reuses them."""
        numeric_cols = (
            name for name in self.space.names if name not in self.space.levels
        )
        zeroed = with_columns(self.labelled, dict.fromkeys(numeric_cols, literal(0.0)))
        category_vectors = replace(self, labelled=zeroed)._assembled()
        return fit_boosted_trees(
            self._assembled(), self.space, params, category_vectors
        )

    def fit_ensemble(self, params: BoostingParams) -> Ensemble:
        """Hold out the last 20% of the labelled rows and fit one model per fold of the rest."""
        return Ensemble.fit(self.folded_vectors(params.seed), self.space, params)

    def _assembled(self) -> DataFrame:
        vectors = assemble_features(self.labelled, self.space, [*ROW_KEY, LABEL])
        return add_label_column(vectors, LABEL).drop("label_filled")
