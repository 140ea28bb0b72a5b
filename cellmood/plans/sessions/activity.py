"""Monthly features and checks computed from all sessions, including days without calls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    DATA_VOLUME,
    REPORT_DAY,
    REPORT_MONTH,
    SESSION_DAY,
    SESSION_MEASURES,
    SESSION_MONTH,
    SUBSCRIBER,
    VOICE_MINUTES,
)
from cellmood.functions.expressions import explode_records
from cellmood.operators.cleaning import filter_valid_dates
from cellmood.operators.frames import aggregate, project, union_all, with_columns
from cellmood.operators.joins import join_lookup
from cellmood.operators.rollups import session_daily_rollup
from cellmood.operators.skew import grouping_task_count, aggregate_per_entity
from cellmood.plans.features.cell_kpis import MEAN_FAILURE_RATES, mean_failure_rates
from cellmood.plans.inputs import (
    SESSION_DAY_KEY,
    parse_valid_cell_rows,
    filter_valid_cell_rows,
    read_numbers,
)
from cellmood.plans.sessions.daily import read_valid_sessions
from cellmood.sources.tables import (
    CELL_REPORTS,
    DATA_SESSIONS,
    USAGE,
    VOICE_SESSIONS,
    read_table,
)

_SUBSCRIBER_MONTH = (SUBSCRIBER, SESSION_MONTH)


def daily_activity_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute voice and data activity per subscriber-month: days, cells, totals and peaks."""
    tables = VOICE_SESSIONS, DATA_SESSIONS
    raw = union_all(read_table(spark, input_dir, table) for table in tables)
    sessions = read_valid_sessions(spark, input_dir, *tables)
    return aggregate_per_entity(
        sessions, SUBSCRIBER, _monthly_activity, grouping_task_count(raw, 2), raw
    )


def _monthly_activity(sessions: DataFrame) -> DataFrame:
    totals = session_daily_rollup(sessions, SESSION_DAY_KEY, SESSION_MEASURES)
    # Aggregate to one row per day (null cell) and one row per cell (null day).
    # Grouping sets would lose the partitioning by subscriber.
    grouping_expr = explode_records(
        [
            {SESSION_DAY: SESSION_DAY, CELL: "bigint(NULL)"},
            {SESSION_DAY: "int(NULL)", CELL: CELL},
        ]
    )
    day_and_cell_totals = aggregate(
        totals.selectExpr(*_SUBSCRIBER_MONTH, *SESSION_MEASURES, grouping_expr),
        SESSION_DAY_KEY,
        {name: f"sum({name})" for name in SESSION_MEASURES},
    )
    day_filter = f"FILTER (WHERE {SESSION_DAY} IS NOT NULL)"
    features = {
        "active_days": f"int(count({SESSION_DAY}))",
        "voice_days": f"int(count({VOICE_MINUTES}) {day_filter})",
        "data_days": f"int(count({DATA_VOLUME}) {day_filter})",
        "n_cells": f"count({CELL})",
        VOICE_MINUTES: f"coalesce(sum({VOICE_MINUTES}) {day_filter}, 0)",
        DATA_VOLUME: f"coalesce(sum({DATA_VOLUME}) {day_filter}, 0)",
        "peak_voice_min": f"coalesce(max({VOICE_MINUTES}) {day_filter}, 0)",
        "peak_data_mb": f"coalesce(max({DATA_VOLUME}) {day_filter}, 0)",
    }
    return aggregate(day_and_cell_totals, _SUBSCRIBER_MONTH, features)


def session_network_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cell failure rates per subscriber-month, weighted by data session volume."""
    reports = read_table(spark, input_dir, CELL_REPORTS)
    volumes = read_numbers(spark, input_dir, DATA_SESSIONS)
    n_tasks = max(grouping_task_count(reports), grouping_task_count(volumes))
    daily_rates = mean_failure_rates(
        filter_valid_cell_rows(reports, CELL_REPORTS),
        [CELL, REPORT_MONTH, REPORT_DAY],
        n_tasks,
    ).withColumnsRenamed({REPORT_MONTH: SESSION_MONTH, REPORT_DAY: SESSION_DAY})
    sessions = filter_valid_dates(
        volumes, DATA_SESSIONS.date, DATA_SESSIONS.date_format
    )
    joined = join_lookup(
        # Null out non-positive volumes: a filter would be pushed down and parse them twice.
        with_columns(
            sessions, {DATA_VOLUME: f"if({DATA_VOLUME} > 0, {DATA_VOLUME}, NULL)"}
        ),
        with_columns(daily_rates, {"is_matched": "true"}),
        [CELL, SESSION_MONTH, SESSION_DAY],
        "left",
    )
    matched_volume = f"sum({DATA_VOLUME}) FILTER (WHERE is_matched)"
    agg_exprs = {
        "n_sessions": f"count({DATA_VOLUME})",
        "n_matched": f"count({DATA_VOLUME}) FILTER (WHERE is_matched)",
        "matched_mb": f"coalesce({matched_volume}, 0)",
        **{
            rate: f"sum({rate} * {DATA_VOLUME}) / {matched_volume}"
            for rate in MEAN_FAILURE_RATES
        },
    }
    summarize = partial(aggregate, keys=_SUBSCRIBER_MONTH, aggregates=agg_exprs)
    return aggregate_per_entity(joined, SUBSCRIBER, summarize, n_tasks, volumes).filter(
        "n_sessions > 0"
    )


def reconcile_usage_and_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile monthly usage with session totals to find rows the session joins would miss.

    The three tables are unioned and aggregated once, which avoids two full outer joins.
    """
    tables = {"n_usage": USAGE, "n_voice": VOICE_SESSIONS, "n_data": DATA_SESSIONS}
    unioned = union_all(
        project(
            parse_valid_cell_rows(read_table(spark, input_dir, table), table),
            [*table.ids, *table.numbers],
            {"month_no": f"{table.date}_month", count_col: "true"},
        )
        for count_col, table in tables.items()
    )
    sum_cols = ("sum_minutes", VOICE_MINUTES, "sum_data_mb", DATA_VOLUME)
    totals = aggregate(
        unioned,
        [SUBSCRIBER, CELL, "month_no"],
        {name: f"count({name})" for name in tables}
        | {name: f"sum({name})" for name in sum_cols},
    )
    coverage = """CASE WHEN n_usage = 0 THEN 'sessions_only'
                       WHEN n_voice + n_data = 0 THEN 'usage_only'
                       ELSE 'both' END"""
    return with_columns(totals, {"coverage": coverage})
