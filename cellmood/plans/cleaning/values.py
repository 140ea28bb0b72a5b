"""Jobs that cast and impute a raw table's values, with one output row per input row."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    CATEGORICAL_COLUMNS,
    DAILY_KPIS,
    LABEL,
    REPORT_DAY,
    REPORT_MONTH,
    SNAPSHOT_MEASURES,
    TRAIN,
    USAGE_MEASURES,
)
from cellmood.functions.expressions import array_of
from cellmood.functions.numbers import count_true
from cellmood.operators.cleaning import cast_int, fill_constant, parse_numbers
from cellmood.operators.frames import project, with_columns
from cellmood.operators.imputation import fill_median
from cellmood.operators.splits import add_label_column
from cellmood.plans.features.cell_kpis import with_report_dates
from cellmood.plans.inputs import join_snapshots, read_numbers
from cellmood.sources.storage import materialize
from cellmood.sources.tables import CELL_REPORTS, SNAPSHOTS, USAGE, read_table


def parse_usage_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the usage measures, fill nulls with 0, and count malformed numbers per row."""
    n_non_null = count_true(f"{name} IS NOT NULL" for name in USAGE_MEASURES)
    usage = read_table(spark, input_dir, USAGE)
    with_month = with_columns(usage, {USAGE.date: USAGE.month, "n_texts": n_non_null})
    parsed = parse_numbers(with_month, USAGE_MEASURES)
    with_error_count = project(
        parsed, usage.columns, {"n_unreadable": f"n_texts - {n_non_null}"}
    )
    return fill_constant(with_error_count, dict.fromkeys(USAGE_MEASURES, 0.0))


def cast_measures_to_integers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast the snapshot measures to integers, filling nulls with 0 and truncating fractions."""
    truncated = cast_int(
        read_numbers(spark, input_dir, SNAPSHOTS, fill=0), SNAPSHOT_MEASURES
    )
    return project(truncated, [*SNAPSHOTS.row_key, *SNAPSHOT_MEASURES])


def fill_and_split_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing report dates with the mode, and split dates into month and day."""
    date_col = CELL_REPORTS.date
    reports = project(
        read_table(spark, input_dir, CELL_REPORTS),
        CELL_REPORTS.row_key,
        {"as_stored": date_col, "was_filled": f"NOT {CELL_REPORTS.has_date}"},
    )
    with_dates = with_report_dates(reports).withColumnRenamed("as_stored", date_col)
    return project(with_dates, [CELL, date_col, REPORT_MONTH, REPORT_DAY, "was_filled"])


def fill_kpi_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute nulls in all 42 daily KPIs with each column's exact median, and count them per row."""
    reports = materialize(read_numbers(spark, input_dir, CELL_REPORTS))
    n_missing = count_true(f"{name} IS NULL" for name in DAILY_KPIS)
    imputed = fill_median(with_columns(reports, {"n_missing": n_missing}), DAILY_KPIS)
    return project(imputed, [*CELL_REPORTS.row_key, "n_missing", *DAILY_KPIS])


def split_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each training snapshot into a label and a feature array; null labels default to 0."""
    snapshots = join_snapshots(spark, input_dir, [TRAIN], "inner")
    parsed = parse_numbers(snapshots, SNAPSHOT_MEASURES, fill=0)
    features = array_of(
        f"double({name})" for name in (*CATEGORICAL_COLUMNS, *SNAPSHOT_MEASURES)
    )
    return project(
        add_label_column(parsed, LABEL, drop_unlabelled=False),
        [*SNAPSHOTS.row_key, "label", "label_filled"],
        {"features": features},
    )
