"""Streaming jobs that maintain the live cell KPI lookup and enrich usage from a static lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmood.columns import CELL, MONTHLY_KPIS, REPORT_DAY, REPORT_MONTH
from cellmood.operators.frames import project, with_columns
from cellmood.operators.joins import join_lookup
from cellmood.plans.features.cell_kpis import (
    CELL_MONTH_KEY,
    kpi_monthly_rollup,
    load_cell_kpis,
)
from cellmood.plans.features.cell_rows import DATA_SPEED
from cellmood.plans.inputs import filter_valid_cell_rows, parse_usage
from cellmood.sources.keyed_table import KeyedTable
from cellmood.sources.storage import join_path
from cellmood.sources.tables import CELL_REPORTS, USAGE, stream_export
from cellmood.streaming.sinks import (
    read_batch_appends,
    start_batch_append_stream,
    start_upsert_stream,
)

_ENRICHED_FOLDER = "usage_with_kpis"

# Streaming aggregations do not support exact distinct counts, so count days with a bitmask.
_REPORT_COUNTS = {
    "n_reports": "count(1)",
    "n_days": f"bit_count(bit_or(shiftleft(1L, {REPORT_DAY})))",
}


def start_cell_kpis(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the monthly KPI lookup, dropping reports without a cell or a date."""
    reports = filter_valid_cell_rows(
        stream_export(spark, landing_dir, CELL_REPORTS), CELL_REPORTS
    )
    monthly_kpis = kpi_monthly_rollup(reports, _REPORT_COUNTS)
    return [
        start_upsert_stream(monthly_kpis, _live_kpis_table(spark, output_dir), interval)
    ]


def read_cell_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current monthly KPI lookup, including each row's report and day counts."""
    lookup = _live_kpis_table(spark, output_dir).read()
    return project(lookup, [*CELL_MONTH_KEY, *_REPORT_COUNTS, *MONTHLY_KPIS])


def start_usage_with_kpis(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Enrich incoming usage with data speed and monthly cell KPIs, and append it to the output.

    ``prepare_cell_kpis`` must have written its lookup to ``output_dir``. The join runs per
    micro-batch so that skewed cell keys can be detected and salted in each batch.
    """
    lookup = load_cell_kpis(spark, output_dir)
    kpis = with_columns(lookup, {"has_kpis": "true"}).withColumnRenamed(
        REPORT_MONTH, USAGE.date
    )
    derived_cols = {"data_speed": DATA_SPEED, "has_kpis": "has_kpis IS NOT NULL"}

    def enrich(batch: DataFrame) -> DataFrame:
        joined = with_columns(
            join_lookup(batch, kpis, [CELL, USAGE.date], "left"), derived_cols
        )
        return project(joined, [*batch.columns, *derived_cols, *MONTHLY_KPIS])

    usage = parse_usage(stream_export(spark, landing_dir, USAGE))
    return [
        start_batch_append_stream(
            usage, join_path(output_dir, _ENRICHED_FOLDER), interval, enrich
        )
    ]


def read_usage_with_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the enriched usage from all completed micro-batches."""
    return read_batch_appends(spark, join_path(output_dir, _ENRICHED_FOLDER))


def _live_kpis_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output_dir, "live_cell_kpis"), CELL_MONTH_KEY)
