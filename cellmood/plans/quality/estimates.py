"""Single-pass estimates from mergeable sketches, for when the exact reports are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import CELL, DAILY_KPIS, SESSION_MONTH, SUBSCRIBER
from cellmood.operators.frames import aggregate, project, union_all, union_tagged
from cellmood.operators.profiling import approx_medians, approx_profile
from cellmood.operators.skew import frequent_values
from cellmood.plans.inputs import filter_valid_cell_rows, read_numbers
from cellmood.sources.tables import (
    CELL_REPORTS,
    DATA_SESSIONS,
    USAGE,
    VOICE_SESSIONS,
    read_table,
)

# Midpoint between the key frequency that must be reported (1%) and the one that must not (0.5%).
HEAVY_KEY_SHARE = 0.0075

# 2**12 HyperLogLog registers per cell give a standard error of 1.6%.
CELL_SKETCH_BITS = 12

ALL_MONTHS = 0


def approx_kpi_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median used to impute each of the 42 daily KPIs."""
    return approx_medians(read_numbers(spark, input_dir, CELL_REPORTS), DAILY_KPIS)


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the usage and session tables using approximate distinct counts."""
    tables = (USAGE, VOICE_SESSIONS, DATA_SESSIONS)
    profiles = {
        table.name: approx_profile(read_table(spark, input_dir, table))
        for table in tables
    }
    return union_tagged(profiles, "table_name")


def approx_cell_subscribers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each cell's distinct subscribers per month and overall (reported as month 0).

    The monthly sketches are merged for the total, so the sessions are read once.
    """
    sessions = union_all(
        filter_valid_cell_rows(read_table(spark, input_dir, table), table)
        for table in (VOICE_SESSIONS, DATA_SESSIONS)
    )
    monthly = aggregate(
        sessions,
        [CELL, SESSION_MONTH],
        {
            "n_sessions": "count(1)",
            "sketch": f"hll_sketch_agg({SUBSCRIBER}, {CELL_SKETCH_BITS})",
        },
    )
    overall = aggregate(
        monthly,
        [CELL],
        {
            SESSION_MONTH: str(ALL_MONTHS),
            "n_sessions": "sum(n_sessions)",
            "sketch": "hll_union_agg(sketch)",
        },
    )
    return project(
        union_all([monthly, overall]),
        [CELL, SESSION_MONTH, "n_sessions"],
        {"approx_subscribers": "hll_sketch_estimate(sketch)"},
    )


def approx_heavy_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hot keys: subscribers and cells with roughly 1% or more of the data sessions."""
    sessions = read_table(spark, input_dir, DATA_SESSIONS)
    return frequent_values(sessions, DATA_SESSIONS.ids, HEAVY_KEY_SHARE)
