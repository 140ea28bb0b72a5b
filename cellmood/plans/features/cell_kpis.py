"""Aggregate the 42 KPIs in the daily cell reports into a monthly lookup of 14 measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from cellmood.columns import (
    CELL,
    DAILY_KPIS,
    FAILURE_RATES,
    MONTHLY_KPIS,
    PASSTHROUGH_KPIS,
    REPORT_MONTH,
    SERVICE_SCORES,
    TRAFFIC_TOTALS,
)
from cellmood.functions.network import (
    availability_score,
    backfill_availability,
    is_availability_implied,
)
from cellmood.functions.numbers import sum_columns
from cellmood.operators.cleaning import extract_date_parts, parse_numbers
from cellmood.operators.frames import Expressions, aggregate, project
from cellmood.operators.imputation import fill_mode
from cellmood.operators.rollups import entity_period_rollup
from cellmood.sources.delimited import read_delimited, write_delimited
from cellmood.sources.keyed_table import KeyedTable
from cellmood.sources.storage import join_path, latest_output_path, output_path
from cellmood.sources.tables import CELL_REPORTS, read_table

CELL_MONTH_KEY = (CELL, REPORT_MONTH)
MEAN_FAILURE_RATES = {
    name.removesuffix("_sum"): f"avg({name})" for name in FAILURE_RATES
}
LOOKUP_OUTPUT = "cell_kpis"

_LOOKUP_SCHEMA = StructType(
    [
        StructField(CELL, LongType()),
        StructField(REPORT_MONTH, IntegerType()),
        *(StructField(name, DoubleType()) for name in MONTHLY_KPIS),
    ]
)

# Maps each older network's availability column to the newer networks' columns that imply it.
_IMPLIED_BY = {
    "cell_availability_2g": ("cell_availability_3g", "cell_availability_4g"),
    "cell_availability_3g": ("cell_availability_4g",),
}
_BACKFILL_FLAGS = {
    "backfilled_2g": "cell_availability_2g",
    "backfilled_3g": "cell_availability_3g",
}


def derive_report_measures(reports: DataFrame) -> DataFrame:
    """Replace each raw report's KPIs with the 14 measures and flag backfilled networks.

    Missing KPIs default to 0. Column pruning means Spark only reads and parses the KPIs needed
    for the columns the caller selects.
    """
    backfilled = {
        name: backfill_availability(name, newer_cols)
        for name, newer_cols in _IMPLIED_BY.items()
    }
    measures = {
        flag: is_availability_implied(name, _IMPLIED_BY[name])
        for flag, name in _BACKFILL_FLAGS.items()
    }
    for name, terms in SERVICE_SCORES.items():
        measures[name] = availability_score(
            backfilled.get(term, term) for term in terms
        )
    for name, terms in (FAILURE_RATES | TRAFFIC_TOTALS).items():
        measures[name] = sum_columns(terms)
    passthrough_cols = [
        name
        for name in reports.columns
        if name in PASSTHROUGH_KPIS or name not in DAILY_KPIS
    ]
    return project(
        parse_numbers(reports, DAILY_KPIS, fill=0), passthrough_cols, measures
    )


def with_report_dates(reports: DataFrame) -> DataFrame:
    """Split the report date into month and day, imputing missing dates with the mode."""
    formats = {CELL_REPORTS.date: CELL_REPORTS.date_format}
    return extract_date_parts(fill_mode(reports, formats), formats, checked=True)


def kpi_monthly_rollup(
    dated_reports: DataFrame, extra_aggs: Expressions | None = None
) -> DataFrame:
    """Sum the 14 measures of dated raw reports per cell and month, without deduplicating."""
    measures = derive_report_measures(dated_reports)
    return entity_period_rollup(
        measures, CELL_MONTH_KEY, sums=MONTHLY_KPIS, others=extra_aggs
    )


def mean_failure_rates(
    reports: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Average the three failure rates of raw reports per key.

    Set ``n_tasks`` to repartition by ``keys`` first when each key has few reports. A downstream
    join on the same keys reuses that partitioning.
    """
    measures = derive_report_measures(reports)
    partitioned = measures.repartition(n_tasks, *keys) if n_tasks else measures
    return aggregate(partitioned, keys, MEAN_FAILURE_RATES)


def monthly_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the monthly KPI lookup from all reports without writing it."""
    return kpi_monthly_rollup(
        with_report_dates(read_table(spark, input_dir, CELL_REPORTS))
    )


def prepare_cell_kpis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the daily reports into a monthly lookup, write it, and read it back."""
    path = output_path(spark, output_dir, LOOKUP_OUTPUT)
    write_delimited(monthly_kpis(spark, input_dir), path)
    return read_delimited(spark, path, _LOOKUP_SCHEMA)


def load_cell_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the latest lookup written by :func:`prepare_cell_kpis`."""
    return read_delimited(
        spark, latest_output_path(spark, output_dir, LOOKUP_OUTPUT), _LOOKUP_SCHEMA
    )


def kpi_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the monthly lookup table that report deliveries are upserted into."""
    return KeyedTable(
        spark,
        join_path(output_dir, "merged_cell_kpis"),
        CELL_MONTH_KEY,
        (REPORT_MONTH,),
    )


def resolve_cell_kpis(spark: SparkSession, kpis_dir: str | None) -> DataFrame | None:
    """Load the merged lookup, falling back to the prepared one. Return None if ``kpis_dir`` is None."""
    if kpis_dir is None:
        return None
    merged_table = kpi_table(spark, kpis_dir)
    lookup = (
        load_cell_kpis(spark, kpis_dir)
        if merged_table.is_empty()
        else merged_table.read()
    )
    return project(lookup, _LOOKUP_SCHEMA.names)


def score_cell_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each daily report's 2G, 3G and 4G service, backfilling older networks from newer ones."""
    measures = derive_report_measures(read_table(spark, input_dir, CELL_REPORTS))
    return project(
        measures, [CELL, CELL_REPORTS.date, *_BACKFILL_FLAGS, *SERVICE_SCORES]
    )
