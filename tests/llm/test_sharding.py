"""Tests for shuffling and sharding invariants."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmood.llm.queries import shuffled_shards
from cellmood.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df


def assert_balanced_and_contiguous(sharded_pdf, n_shards):
    slots_by_shard = [
        sorted(sharded_pdf.slot[sharded_pdf.shard == shard])
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(sharded_pdf)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_written_shards_preserve_all_documents(spark, small_dir):
    manifest_pdf = shuffled_shards(spark, small_dir).toPandas().sort_values("doc_id")
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert manifest_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
    assert manifest_pdf["size"].tolist() == [len(text.encode()) + 1 for text in texts]
    assert_balanced_and_contiguous(manifest_pdf, 16)


def test_order_is_randomized_by_seed_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, ["the same text"] * 3_001)
    base_pdf, repartitioned_pdf, reseeded_pdf = (
        shuffle_into_shards(df, 4, seed, bucket_bytes=10_000)
        .toPandas()
        .sort_values("doc_id")
        for df, seed in (
            (docs_df, 1),
            (docs_df.repartition(7).sort(F.desc("doc_id")), 1),
            (docs_df, 2),
        )
    )
    assert_balanced_and_contiguous(base_pdf, 4)
    assert base_pdf.values.tolist() == repartitioned_pdf.values.tolist()
    correlations = np.corrcoef(
        [
            base_pdf.doc_id,
            base_pdf.shard,
            base_pdf.slot,
            reseeded_pdf.shard,
            reseeded_pdf.slot,
        ]
    )
    assert np.abs(correlations - np.eye(5)).max() < 0.07


@pytest.mark.parametrize(
    "hot_id, hot_text",
    [("NULL", "string(id)"), ("7", "string(id)"), ("7", "'one row, repeated'")],
)
def test_hot_key_does_not_skew_tasks_or_shards(spark, hot_id, hot_text):
    docs_df = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id + 10) AS doc_id",
        f"if(id % 3 = 0, {hot_text}, 'another text') AS text",
        "timestamp_micros(id % 2) AS seen",
    )
    sharded_pdf, repartitioned_pdf = (
        shuffle_into_shards(df, 4, bucket_bytes=25_000)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_balanced_and_contiguous(sharded_pdf, 4)
    assert sharded_pdf.equals(repartitioned_pdf)
    assert (
        sharded_pdf.task.value_counts().max()
        < 1.3 * len(sharded_pdf) / sharded_pdf.task.nunique()
    )
    hot_key_ratios = (~(sharded_pdf.doc_id >= 10)).groupby(sharded_pdf.shard).mean()
    assert np.abs(hot_key_ratios - 1 / 3).max() < 0.04
    actual, expected = (
        pdf[docs_df.columns].values.tolist()
        for pdf in (sharded_pdf, docs_df.toPandas())
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = (
        shuffle_into_shards(create_documents_df(spark, ["a", "b"]), 2)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1
    assert "Python" not in plan.toString() and "Arrow" not in plan.toString()


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_assigns_slots_to_all_edge_case_rows(spark, tmp_path, texts):
    ids = [None, 1, 1, 2, 3, 4, 5] * 2 if texts else []
    extra_columns = dict.fromkeys(
        ("slot", "bucket", "record", "a.b"), F.create_map(F.lit("a"), "doc_id")
    )
    docs_df = create_documents_df(spark, texts, ids).withColumns(extra_columns)
    written_df = write_shards(
        shuffle_into_shards(docs_df, 16), str(tmp_path / "shards")
    )
    assert written_df.columns == [
        "doc_id",
        "text",
        "bucket",
        "record",
        "a.b",
        "shard",
        "slot",
    ]
    assert_balanced_and_contiguous(written_df.select("shard", "slot").toPandas(), 16)
    rows = (
        collect_sorted_by_id(df.drop("shard", "slot")) for df in (written_df, docs_df)
    )
    assert sorted(map(repr, next(rows))) == sorted(map(repr, next(rows)))
