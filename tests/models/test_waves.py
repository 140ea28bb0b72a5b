"""Tests for partitioning vectors in waves, which keeps the layout but lowers peak shuffle size."""

import pytest
from pyspark.sql import functions as F

from cellmood.models import placement
from cellmood.plans.modeling.training_set import TrainingSet
from cellmood.sources.storage import checkpoint, materialize
from tests.models.test_placement import PARAMS, SPACE, create_labelled_df
from tests.plans.test_training_disk import get_shuffle_file_sizes, wait_until

N_ROWS = 900


@pytest.fixture
def data(spark, monkeypatch):
    df = materialize(create_labelled_df(spark, N_ROWS))
    training_set = TrainingSet(df, df, SPACE)
    monkeypatch.setattr(TrainingSet, "build", lambda *_: training_set)
    monkeypatch.setattr(placement, "MIN_ROWS_PER_TASK", 100)
    return training_set


@pytest.fixture
def waves(spark, monkeypatch):
    """Record each wave's row count and shuffle files, asserting earlier files were deleted."""
    wave_stats = []

    def checkpoint_spy(df):
        assert wait_until(
            lambda: not any(
                files & get_shuffle_file_sizes(spark).keys() for _, files in wave_stats
            )
        )
        files_before = get_shuffle_file_sizes(spark)
        checkpointed_df = checkpoint(df)
        files = get_shuffle_file_sizes(spark).keys() - files_before.keys()
        wave_stats.append((checkpointed_df.count(), files))
        return checkpointed_df

    monkeypatch.setattr("cellmood.sweeping.SECONDS_BETWEEN_SWEEPS", float("inf"))
    monkeypatch.setattr(placement, "checkpoint", checkpoint_spy)
    return wave_stats


def test_waves_preserve_partition_assignment_and_row_order(data):
    multi_wave_df = data.folded_vectors(PARAMS.seed)
    single_pass_df = placement.partition_for_training(
        data.vectors_in(data.folds(PARAMS.seed)), 6
    )
    columns = [*single_pass_df.columns, F.spark_partition_id()]
    assert (
        multi_wave_df.select(columns).collect()
        == single_pass_df.select(columns).collect()
    )
    assert placement.is_partitioned_for_training(multi_wave_df, 6)
