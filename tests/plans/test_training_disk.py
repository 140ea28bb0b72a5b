"""Tests for shuffles, checkpoints and disk cleanup in the training jobs."""

import re
import time
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier

from cellmood import sweeping
from cellmood.models import placement
from cellmood.operators import encoding
from cellmood.plans.modeling.training_set import TrainingSet
from cellmood.sources.storage import checkpoint, materialize
from tests.models.test_placement import PARAMS, SPACE, create_labelled_df


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each of the session's shuffle files, keyed by file name."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path.name] = path.stat().st_size
    return sizes


def wait_until(condition):
    deadline = time.monotonic() + 30
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.2)
    return condition()


@pytest.fixture(autouse=True)
def sweep_small_fits_too(monkeypatch):
    monkeypatch.setattr(sweeping, "MIN_SWEPT_TASKS", 1)


@pytest.fixture
def data(spark, monkeypatch):
    labelled_df = create_labelled_df(spark, 300)
    training_set = TrainingSet(labelled_df, labelled_df, SPACE)
    monkeypatch.setattr(TrainingSet, "build", lambda *_: training_set)
    return training_set


@pytest.fixture
def sweeps_while_fitting(spark, monkeypatch):
    """Return a function that checks for shuffle cleanup during a job's first fit.

    The fit's shuffle files must be deleted before it returns. The job is interrupted at that point.
    """
    original_fit = GBTClassifier.fit
    cleanup_results = []

    def fit_and_interrupt(classifier, train_df):
        if not cleanup_results:
            existing_files = get_shuffle_file_sizes(spark)
            original_fit(classifier, train_df)
            monkeypatch.setattr(sweeping, "SECONDS_BETWEEN_SWEEPS", 1)
            cleanup_results.append(
                wait_until(
                    lambda: get_shuffle_file_sizes(spark).keys()
                    <= existing_files.keys()
                )
            )
        raise InterruptedError

    def run_job(job, input_dir):
        with pytest.raises(InterruptedError):
            job(spark, input_dir, params=PARAMS)
        return cleanup_results == [True]

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_interrupt)
    monkeypatch.setattr("cellmood.models.ensemble.fits_at_once", lambda _: 1)
    return run_job


@pytest.fixture
def stored(monkeypatch):
    """Record the DataFrames that are partitioned and checkpointed for training."""
    checkpointed_dfs = []

    def record_and_checkpoint(df):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(placement, "checkpoint", record_and_checkpoint)
    return checkpointed_dfs


@pytest.fixture
def n_shuffles_of(capsys):
    """Return a function that counts a plan's shuffles with an input column matching a pattern."""

    def count_shuffles(df, column_pattern):
        df.select("*").explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        return sum(
            bool(re.search(rf"\b({column_pattern})#", columns))
            for columns in exchange_inputs
        )

    return count_shuffles


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fold_assignment_and_partitioning_shuffle_materialized_features_once(
    data, stored, n_shuffles_of
):
    training_set = TrainingSet(materialize(data.labelled), data.unseen, SPACE)
    vectors_df = training_set.folded_vectors(PARAMS.seed)
    assert n_shuffles_of(stored[0], "features|x") == 1
    expected_df = placement.partition_for_training(
        training_set.vectors_in(training_set.folds(PARAMS.seed)), 2
    )
    assert vectors_df.select(expected_df.columns).collect() == expected_df.collect()
