"""Tests that high-cardinality aggregations use more tasks, not larger ones, as the input grows."""

import pytest

from cellmood.operators import skew
from cellmood.plans.features.summaries import subscriber_stats
from cellmood.plans.sessions import activity
from cellmood.sources import tables

JOBS = [
    (subscriber_stats, tables.SNAPSHOTS, 1),
    (activity.daily_activity_features, tables.DATA_SESSIONS, 10),
    (activity.session_network_quality, tables.DATA_SESSIONS, 20),
]


@pytest.mark.parametrize(("job", "table", "n_parts"), JOBS)
def test_partition_count_scales_with_group_count(
    spark, tiny_dir, monkeypatch, job, table, n_parts
):
    n_rows = tables.read_table(spark, tiny_dir, table).count()
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", n_rows // n_parts, raising=False)
    assert job(spark, tiny_dir).rdd.getNumPartitions() >= 20
