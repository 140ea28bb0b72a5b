from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import SparkContext

from cellmood.models import category_rates, placement
from cellmood.models.boosting import BoostingParams, fit_boosted_trees
from cellmood.models.placement import (
    fits_at_once,
    training_task_count,
    partition_for_training,
)
from cellmood.models.vectors import FeatureSpace, assemble_features
from cellmood.plans.modeling.training_set import TrainingSet

PARAMS = BoostingParams(rounds=1, features_per_split="all")
SPACE = FeatureSpace(["x", "kind"], {"kind": 7})


def create_labelled_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id DIV 3 AS sk_id",
        "int(id % 3 + 1) AS snap_date_month",
        "xxhash64(id, 1) / 9e18 AS x",
        "int(id % 7) AS kind",
        "int(x + kind % 2 > xxhash64(id, 2) / 9e18) AS csi",
    )


def list_checkpoints(spark):
    return set(
        Path(urlparse(spark.conf.get("spark.checkpoint.dir")).path).glob("*/rdd-*")
    )


def test_all_folds_share_one_checkpoint(spark):
    df = create_labelled_df(spark, 300)
    checkpoints_before = list_checkpoints(spark)
    assert len(TrainingSet(df, df, SPACE).fit_ensemble(PARAMS).members) == 5
    assert len(list_checkpoints(spark) - checkpoints_before) == 1


@pytest.mark.parametrize("n_inline", [0, 7])
def test_prepartitioned_input_produces_same_model(spark, monkeypatch, n_inline):
    monkeypatch.setattr(category_rates, "MAX_INLINE_LEVELS", n_inline)
    df = create_labelled_df(spark, 30_000).withColumnRenamed("csi", "label")
    vectors = assemble_features(df, SPACE, ["sk_id", "snap_date_month", "label"])
    baseline_tree, prepartitioned_tree = (
        fit_boosted_trees(source_df.filter("sk_id % 5 > 0"), SPACE, PARAMS).trees.trees[
            0
        ]
        for source_df in (
            vectors,
            partition_for_training(vectors, training_task_count(24_000)),
        )
    )
    assert baseline_tree.numNodes > 1
    assert (
        baseline_tree.toDebugString.splitlines()[1:]
        == prepartitioned_tree.toDebugString.splitlines()[1:]
    )


def test_fit_concurrency_decreases_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(placement, "MAX_ROWS_PER_TASK", 100)
    assert [fits_at_once(spark.range(n_rows)) for n_rows in (80, 200, 900)] == [5, 2, 1]
