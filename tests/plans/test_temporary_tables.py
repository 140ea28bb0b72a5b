"""Tests for the cleanup of a feature build's intermediate tables before training starts."""

from functools import partial
from pathlib import Path

import pytest

from cellmood.concurrency import run_concurrently
from cellmood.operators import encoding
from cellmood.plans.modeling.training_set import TrainingSet
from cellmood.sources import storage


def list_intermediate_tables(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("cellmood/stage-*"))


@pytest.fixture
def n_tables_at_training(spark, monkeypatch):
    """Return a function that counts a job's intermediate tables on disk when training starts."""

    def read_and_interrupt(training_set, *_):
        assert training_set.labelled.count() and training_set.unseen.count()
        raise InterruptedError

    def run_job(job, input_dir):
        existing_tables = list_intermediate_tables(spark)
        with pytest.raises(InterruptedError):
            job(spark, input_dir)
        return len(list_intermediate_tables(spark) - existing_tables)

    monkeypatch.setattr(TrainingSet, "folded_vectors", read_and_interrupt)
    return run_job


def test_context_deletes_only_its_own_unreferenced_tables(spark, tmp_path):
    existing_df = storage.materialize(spark.range(1))
    existing_tables = list_intermediate_tables(spark)
    with storage.temporary_tables(spark) as retained_dfs:
        (temp_df,) = run_concurrently(
            spark, [partial(storage.materialize, spark.range(2))]
        )
        output_df = storage.write_table(temp_df, str(tmp_path / "output"))
        union_df = storage.materialize(temp_df.union(existing_df))
        retained_dfs.append(union_df)
    assert len(list_intermediate_tables(spark) - existing_tables) == 1
    assert [df.count() for df in (existing_df, output_df, union_df)] == [1, 2, 3]


def test_encoding_lookup_table_is_retained_while_referenced_by_join(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_COLLECTED_VALUES", 2)
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 2)
    with storage.temporary_tables(spark) as retained_dfs:
        encoded_df, _ = encoding.label_encode(
            storage.materialize(spark.range(5, 9)), ["id"]
        )
        retained_dfs.append(encoded_df)
    assert sorted(row.id for row in encoded_df.collect()) == [0, 1, 2, 3]
