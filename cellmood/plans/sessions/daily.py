"""Session totals per subscriber, cell and day, and their joins to monthly usage."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    SESSION_DAY,
    SESSION_MEASURES,
    SESSION_MONTH,
    SUBSCRIBER,
    VOICE_MINUTES,
)
from cellmood.operators.frames import project, union_all
from cellmood.operators.joins import join_lookup
from cellmood.operators.rollups import session_daily_rollup
from cellmood.operators.skew import HotKeys
from cellmood.plans.inputs import SESSION_DAY_KEY, parse_valid_cell_rows, parse_usage
from cellmood.sources.tables import (
    DATA_SESSIONS,
    USAGE,
    VOICE_SESSIONS,
    RawTable,
    read_table,
)


def read_valid_sessions(
    spark: SparkSession, input_dir: str, *tables: RawTable
) -> DataFrame:
    """Read, parse and union the session tables, keeping rows with a cell and a valid date."""
    return union_all(
        parse_valid_cell_rows(read_table(spark, input_dir, t), t) for t in tables
    )


def daily_session_totals(
    spark: SparkSession, input_dir: str, *tables: RawTable
) -> DataFrame:
    """Return the positive daily totals of one or both session tables, one column per measure.

    Unioning the tables before the rollup aligns their days in one shuffle, without a join.
    """
    sessions = read_valid_sessions(spark, input_dir, *tables)
    sum_cols = [name for table in tables for name in table.numbers]
    return session_daily_rollup(sessions, SESSION_DAY_KEY, sum_cols)


def call_day_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily totals for days with calls, including data volume where present."""
    daily_totals = daily_session_totals(spark, input_dir, VOICE_SESSIONS, DATA_SESSIONS)
    return daily_totals.filter(f"{VOICE_MINUTES} IS NOT NULL")


def join_call_days(
    usage: DataFrame,
    daily_totals: DataFrame,
    month_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join usage to daily totals on subscriber, cell and month, fanning out by day."""
    renamed = daily_totals.withColumnRenamed(SESSION_MONTH, month_col)
    return join_lookup(usage, renamed, [SUBSCRIBER, CELL, month_col], "left", hot_keys)


def voice_daily_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum call minutes per subscriber, cell and day, keeping only positive totals."""
    return daily_session_totals(spark, input_dir, VOICE_SESSIONS)


def data_daily_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum data volume per subscriber, cell and day, keeping only positive totals."""
    return daily_session_totals(spark, input_dir, DATA_SESSIONS)


def join_voice_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join monthly usage to the subscriber's daily call minutes in the same cell."""
    usage = parse_usage(read_table(spark, input_dir, USAGE))
    joined = join_call_days(usage, voice_daily_rollup(spark, input_dir), USAGE.date)
    return project(
        joined, [*USAGE.ids, USAGE.date, "sum_minutes", SESSION_DAY, VOICE_MINUTES]
    )


def join_data_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join monthly usage to its days with calls, including each day's data volume."""
    usage = parse_usage(read_table(spark, input_dir, USAGE))
    joined = join_call_days(usage, call_day_totals(spark, input_dir), USAGE.date)
    return project(
        joined, [*USAGE.ids, USAGE.date, "sum_data_mb", SESSION_DAY, *SESSION_MEASURES]
    )
