"""Per-subscriber summaries for exploring the data without building a full feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    CATEGORICAL_COLUMNS,
    LABEL,
    MONTH,
    SNAPSHOT_MEASURES,
    SUBSCRIBER,
    TRAIN,
    USAGE_MEASURES,
)
from cellmood.functions.numbers import rounded
from cellmood.operators.entity_stats import (
    attach_entity_stats,
    entity_stats,
    packed_statistic_exprs,
)
from cellmood.operators.frames import project
from cellmood.operators.ordering import limit_rows
from cellmood.operators.rollups import entity_period_rollup
from cellmood.plans.features.cell_rows import DATA_SPEED
from cellmood.plans.features.snapshots import prepare_snapshots
from cellmood.plans.inputs import read_numbers, parse_usage
from cellmood.sources.storage import output_path, write_manifest, write_table
from cellmood.sources.tables import (
    RAW_TABLES,
    SNAPSHOTS,
    TRAIN_SURVEY,
    USAGE,
    RawTable,
    read_table,
)

SAMPLE_ROWS = 1000

_KEY = [SUBSCRIBER, MONTH]
_SNAPSHOT_COUNT = {"n_snapshots": "count(1)"}
_USAGE_COUNTS = {"n_usage": "count(1)", "n_cells": f"count(DISTINCT {CELL})"}
_JOINED_COUNTS = {"n_rows": "n_snapshots * n_usage", "n_cells": "n_cells"}


def subscriber_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-subscriber statistics for every snapshot measure, with one array per statistic."""
    snapshots = read_numbers(spark, input_dir, SNAPSHOTS, fill=0)
    stats = entity_stats(snapshots.drop(*CATEGORICAL_COLUMNS), SUBSCRIBER)
    return project(stats, [SUBSCRIBER], packed_statistic_exprs(SNAPSHOT_MEASURES))


def attach_usage_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate usage per subscriber-month and add the subscriber's statistics to each row."""
    usage = parse_usage(read_table(spark, input_dir, USAGE))
    monthly_usage = entity_period_rollup(
        usage, [SUBSCRIBER, USAGE.date], sums=USAGE_MEASURES
    )
    return attach_entity_stats(monthly_usage, [SUBSCRIBER], USAGE_MEASURES)


def subscriber_month_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each training subscriber-month, with and without the join fan-out over cells.

    ``revenue`` and ``data_speed`` grow with the number of cells, as they do in the matrix;
    ``revenue_mean`` and ``overall_speed`` do not.
    """
    snapshots = entity_period_rollup(
        prepare_snapshots(spark, input_dir, [TRAIN], ["revenue"]),
        _KEY,
        sums=["revenue"],
        others={LABEL: f"max({LABEL})", **_SNAPSHOT_COUNT},
    )
    usage = entity_period_rollup(
        parse_usage(read_table(spark, input_dir, USAGE), MONTH),
        _KEY,
        sums=["sum_data_mb", "sum_data_min"],
        others={"data_speed": f"sum({DATA_SPEED})", **_USAGE_COUNTS},
    )
    minutes_online = rounded("sum_data_min * n_snapshots")
    metrics = {
        **_JOINED_COUNTS,
        "revenue": "revenue * n_usage",
        "revenue_mean": "revenue / n_snapshots",
        "sum_data_mb": "sum_data_mb * n_snapshots",
        "data_speed": "data_speed * n_snapshots",
        "overall_speed": f"if({minutes_online} = 0, 0D, sum_data_mb / sum_data_min)",
    }
    return project(snapshots.join(usage, _KEY), [*_KEY, LABEL], metrics)


def trial_run_first_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Run the survey, snapshot and usage joins on the first ``n_rows`` of each input, in key order.

    If ``output_dir`` is set, also write samples of all seven tables for use as input to other jobs.
    """

    def read_sample(table: RawTable) -> DataFrame:
        return limit_rows(read_table(spark, input_dir, table), table.row_key, n_rows)

    if output_dir:
        sample_dir = output_path(spark, output_dir, "trial_tables")
        for table in RAW_TABLES:
            write_table(read_sample(table), table.parquet_path(sample_dir))
        write_manifest(spark, sample_dir, {"n_rows": n_rows})

    survey, snapshots, usage = map(read_sample, (TRAIN_SURVEY, SNAPSHOTS, USAGE))
    snapshot_keys = project(snapshots, [SUBSCRIBER], {MONTH: SNAPSHOTS.month})
    snapshot_counts = entity_period_rollup(snapshot_keys, _KEY, others=_SNAPSHOT_COUNT)
    usage_counts = entity_period_rollup(
        parse_usage(usage, MONTH), _KEY, others=_USAGE_COUNTS
    )
    joined = snapshot_counts.join(usage_counts, _KEY).join(survey, SUBSCRIBER)
    return project(joined, [*_KEY, LABEL], _JOINED_COUNTS)
