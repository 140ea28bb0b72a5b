"""Report how many subscribers are dropped at each join in the feature pipeline."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import CELL, MONTH, SPLIT, SPLITS, SUBSCRIBER, TEST
from cellmood.concurrency import run_concurrently
from cellmood.functions.expressions import literal
from cellmood.operators.frames import aggregate, project, summary_rows, with_columns
from cellmood.plans.features.cell_kpis import CELL_MONTH_KEY, monthly_kpis
from cellmood.plans.features.cell_rows import (
    MONTH_KEY,
    FeatureInputs,
    join_cell_kpis,
    read_usage,
)
from cellmood.plans.features.snapshots import prepare_snapshots
from cellmood.sources.storage import write_table

logger = logging.getLogger(__name__)

# Row counts per subscriber at each stage. The last two joins are left for test, otherwise inner.
_LEFT_JOIN_ROW_COUNT = "n_snapshots * coalesce(n_usage, 1)"
_STAGE_ROW_COUNTS = {
    "survey": "1L",
    "snapshots": "sum(n_snapshots)",
    "usage": f"sum(if({SPLIT} = '{TEST}', {_LEFT_JOIN_ROW_COUNT}, n_snapshots * n_usage))",
    "kpis": f"sum(if({SPLIT} = '{TEST}', {_LEFT_JOIN_ROW_COUNT}, n_snapshots * n_cell_rows))",
}


def join_coverage(monthly_counts: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Count rows and subscribers per split and stage without materializing the joined rows.

    ``monthly_counts`` holds ``n_snapshots``, ``n_usage`` and ``n_cell_rows`` per subscriber-month.
    """
    row_exprs = []
    for split in splits:
        in_split = f"{SPLIT} = {literal(split)}"
        n_before = f"count_if({in_split})"
        for stage in _STAGE_ROW_COUNTS:
            n_subscribers = f"count_if({in_split} AND {stage} > 0)"
            row_exprs.append(
                {
                    SPLIT: literal(split),
                    "stage": literal(stage),
                    "n_rows": f"coalesce(sum({stage}) FILTER (WHERE {in_split}), 0)",
                    "n_subscribers": n_subscribers,
                    "n_lost": f"{n_before} - {n_subscribers}",
                }
            )
            n_before = n_subscribers
    return summary_rows(
        aggregate(monthly_counts, [SPLIT, SUBSCRIBER], _STAGE_ROW_COUNTS), row_exprs
    )


def report_coverage(monthly_counts: DataFrame, split: str, path: str) -> None:
    """Write and log the distinct subscriber counts before and after each join."""
    report = join_coverage(
        with_columns(monthly_counts, {SPLIT: literal(split)}), [split]
    )
    for row in write_table(report, path).collect():
        logger.info("%s after %s: %d rows, %d subscribers, %d lost", *row)


def key_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows and distinct subscribers after each join to show where subscribers are dropped."""
    steps = (
        lambda: prepare_snapshots(spark, input_dir, columns=()),
        lambda: project(read_usage(spark, input_dir), [SUBSCRIBER, CELL, MONTH]),
        lambda: project(monthly_kpis(spark, input_dir), CELL_MONTH_KEY),
    )
    inputs = FeatureInputs(SPLITS, *run_concurrently(spark, steps))
    usage_counts = aggregate(
        join_cell_kpis(inputs, inputs.usage, "left"),
        [SUBSCRIBER, MONTH],
        {"n_usage": "count(1)", "n_cell_rows": "count(has_kpis)"},
    )
    snapshot_counts = aggregate(
        inputs.snapshots, MONTH_KEY, {"n_snapshots": "count(1)"}
    )
    return join_coverage(
        snapshot_counts.join(usage_counts, [SUBSCRIBER, MONTH], "left"), SPLITS
    )
