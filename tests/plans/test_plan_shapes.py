"""Tests for the scans and shuffle counts of jobs when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from cellmood.plans.features.cell_kpis import monthly_kpis, score_cell_availability
from cellmood.plans.features.summaries import subscriber_stats
from cellmood.plans.features.train_test import build_train_test
from cellmood.plans.modeling.splitting import assign_subscriber_folds
from cellmood.plans.quality.audits import usage_without_kpis
from cellmood.plans.quality.estimates import approx_cell_subscribers
from cellmood.plans.sessions.activity import (
    reconcile_usage_and_sessions,
    session_network_quality,
)
from cellmood.plans.sessions.daily import data_daily_rollup, join_data_sessions
from cellmood.sources.tables import SNAPSHOTS, USAGE


@pytest.fixture
def plan_of(spark, as_on_a_cluster, tiny_dir, capsys):
    def explain(job, mode="simple"):
        result_df = job(spark, tiny_dir)
        result_df.collect()
        result_df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "widths"),
    [
        (score_cell_availability, [10]),
        (monthly_kpis, [35]),
        (usage_without_kpis, [2, 5]),
        (session_network_quality, [4, 13]),
        (assign_subscriber_folds, [2, 2]),
    ],
)
def test_scans_prune_unused_columns(plan_of, job, widths):
    schemas = set(re.findall(r"ReadSchema: (.*)", plan_of(job, "formatted")))
    assert sorted(schema.count(":") for schema in schemas) == widths


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "IsNotNull(cell_lac_id)" in plan_of(data_daily_rollup, "formatted")
    assert "In(csi, [0,1])" in plan_of(assign_subscriber_folds, "formatted")


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (score_cell_availability, 0),
        (monthly_kpis, 1),
        (data_daily_rollup, 1),
        (reconcile_usage_and_sessions, 1),
        (subscriber_stats, 1),
        (assign_subscriber_folds, 2),
        (approx_cell_subscribers, 2),
        (join_data_sessions, 3),
        (session_network_quality, 3),
    ],
)
def test_final_plan_has_expected_shuffle_count(plan_of, job, n_shuffles):
    final_plan = plan_of(job).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange ", final_plan)) == n_shuffles


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job",
    [build_train_test],
)
def test_full_build_scans_usage_and_snapshots_at_most_twice(
    spark, tiny_dir, monkeypatch, job
):
    original_read = DataFrameReader.parquet
    paths = (table.parquet_path(tiny_dir) for table in (USAGE, SNAPSHOTS))
    row_counters = {path: spark.sparkContext.accumulator(0) for path in paths}

    def read_and_count(reader, path):
        df = original_read(reader, path)
        counter = row_counters.get(path)
        count_row_udf = F.udf(
            lambda: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return df if counter is None else df.filter(count_row_udf())

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    job(spark, tiny_dir).collect()
    scan_counts = [
        counter.value / original_read(spark.read, path).count()
        for path, counter in row_counters.items()
    ]
    assert all(1 <= n <= 2 for n in scan_counts), scan_counts
