"""Typed views of the raw tables, shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    LABEL,
    SESSION_DAY,
    SESSION_MONTH,
    SPLIT,
    SPLITS,
    SUBSCRIBER,
    USAGE_MEASURES,
)
from cellmood.operators.cleaning import filter_valid_dates, parse_numbers
from cellmood.operators.frames import project, with_columns
from cellmood.operators.joins import join_lookup, join_one_to_many
from cellmood.operators.splits import union_splits
from cellmood.sources.tables import (
    SNAPSHOTS,
    SURVEYS,
    TRAIN_SURVEY,
    USAGE,
    RawTable,
    read_table,
)

# Composite key at the subscriber, cell and day grain.
SESSION_DAY_KEY = (SUBSCRIBER, CELL, SESSION_MONTH, SESSION_DAY)


def read_surveys(
    spark: SparkSession, input_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read the surveyed subscribers for the given splits. Test subscribers have a null label."""
    surveys = union_splits(
        {name: read_table(spark, input_dir, SURVEYS[name]) for name in splits}
    )
    label_expr = LABEL if LABEL in surveys.columns else "int(NULL)"
    return project(
        surveys,
        [SPLIT, SUBSCRIBER],
        {LABEL: label_expr, "contact_date": "contact_date"},
    )


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the labelled training subscribers: ``csi`` is 1 if dissatisfied and 0 if satisfied."""
    labelled = read_table(spark, input_dir, TRAIN_SURVEY).filter(f"{LABEL} IN (0, 1)")
    return project(labelled, [SUBSCRIBER, LABEL])


def read_numbers(
    spark: SparkSession, input_dir: str, table: RawTable, fill: float | None = None
) -> DataFrame:
    """Read a raw table and parse its numeric columns, replacing missing values with ``fill``."""
    return parse_numbers(read_table(spark, input_dir, table), table.numbers, fill)


def read_labelled_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw snapshots of labelled subscribers, joined to their labels."""
    snapshots = read_table(spark, input_dir, SNAPSHOTS)
    return join_lookup(snapshots, read_labels(spark, input_dir), [SUBSCRIBER])


def join_snapshots(
    spark: SparkSession,
    input_dir: str,
    splits: Sequence[str] = SPLITS,
    how: str = "left",
) -> DataFrame:
    """Join the surveyed subscribers to their raw snapshots, one row per snapshot."""
    surveys = read_surveys(spark, input_dir, splits)
    return join_one_to_many(
        surveys, read_table(spark, input_dir, SNAPSHOTS), [SUBSCRIBER], how
    )


def parse_usage(usage: DataFrame, month_col: str = USAGE.date) -> DataFrame:
    """Parse the month and measures of raw usage. Missing months are null; missing measures are 0."""
    with_month = with_columns(usage, {USAGE.date: USAGE.month}).withColumnRenamed(
        USAGE.date, month_col
    )
    return parse_numbers(with_month, USAGE_MEASURES, fill=0)


def filter_valid_cell_rows(df: DataFrame, table: RawTable) -> DataFrame:
    """Keep raw rows with a cell ID and a valid date, splitting the date into month and day."""
    return filter_valid_dates(
        df.filter(f"{CELL} IS NOT NULL"), table.date, table.date_format
    )


def parse_valid_cell_rows(df: DataFrame, table: RawTable) -> DataFrame:
    """Apply :func:`filter_valid_cell_rows` and parse the numeric columns, filling nulls with 0."""
    return parse_numbers(filter_valid_cell_rows(df, table), table.numbers, fill=0)
