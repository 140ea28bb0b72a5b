"""Streaming ingestion and daily aggregation of voice and data sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmood.columns import (
    CELL,
    DATA_VOLUME,
    SESSION_MEASURES,
    SESSION_MONTH,
    SUBSCRIBER,
)
from cellmood.functions.numbers import parse_decimal_comma
from cellmood.operators.cleaning import parse_numbers
from cellmood.operators.frames import (
    aggregate,
    project,
    union_all,
    union_tagged,
    with_columns,
)
from cellmood.operators.rollups import entity_period_rollup, filter_positive_totals
from cellmood.plans.inputs import SESSION_DAY_KEY, parse_valid_cell_rows
from cellmood.plans.loading.ingest import MALFORMED_LINE, NO_MONTH, rejection_reason
from cellmood.sources.keyed_table import KeyedTable
from cellmood.sources.storage import join_path
from cellmood.sources.tables import DATA_SESSIONS, VOICE_SESSIONS, stream_export
from cellmood.streaming.sinks import start_append_stream, start_upsert_stream

SESSION_KINDS = {"voice": VOICE_SESSIONS, "data": DATA_SESSIONS}

_INGEST_FOLDER = "ingested_sessions"
_START = DATA_SESSIONS.date
_START_FIELDS = {
    f"{_START}_{field}": field for field in DATA_SESSIONS.date_format.fields
}
_INGEST_SCHEMA = f"""
    part string, kind string, status string, {SUBSCRIBER} long, {CELL} long, amount double,
    {" int, ".join(_START_FIELDS)} int,
    {_START} string, amount_text string, {MALFORMED_LINE} string"""


def start_session_ingest(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid sessions to a typed table partitioned by kind and month; quarantine the rest.

    Both are partitions of one output, so each file is parsed once and each micro-batch commits
    them atomically.
    """
    streams = {
        kind: with_columns(
            stream_export(spark, landing_dir, table, MALFORMED_LINE),
            {"status": rejection_reason(table)},
        ).withColumnRenamed(table.numbers[0], "amount_text")
        for kind, table in SESSION_KINDS.items()
    }
    parse_exprs = {
        name: DATA_SESSIONS.date_format.cut(f, _START)
        for name, f in _START_FIELDS.items()
    }
    parse_exprs["amount"] = parse_decimal_comma("amount_text")
    df = with_columns(
        union_tagged(streams, "kind"),
        {
            "part": "if(status IS NULL, 'sessions', 'quarantine')",
            **{
                name: f"if(status IS NULL, {expr}, NULL)"
                for name, expr in parse_exprs.items()
            },
            **{
                name: f"if(status IS NULL, NULL, {name})"
                for name in (_START, "amount_text")
            },
        },
    )
    partition_by = ["part", "kind", SESSION_MONTH]
    return [
        start_append_stream(
            df, join_path(output_dir, _INGEST_FOLDER), interval, partition_by
        )
    ]


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid, typed sessions ingested so far."""
    df = _read_ingested(spark, output_dir, "sessions")
    return project(df, ["kind", SUBSCRIBER, CELL, "amount", *_START_FIELDS])


def read_quarantined_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read quarantined rows with their raw values and the rejection reason in ``status``."""
    cols = ["kind", "status", SUBSCRIBER, CELL, _START, MALFORMED_LINE]
    return project(
        _read_ingested(spark, output_dir, "quarantine"), cols, {"amount": "amount_text"}
    )


def read_ingest_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Reconcile the accepted and quarantined sessions per kind, status and month."""
    sessions = read_sessions(spark, output_dir)
    quarantine = read_quarantined_sessions(spark, output_dir)
    all_sessions = union_all(
        [
            project(
                sessions, ["kind", "amount", SESSION_MONTH], {"status": "'accepted'"}
            ),
            project(
                parse_numbers(quarantine, ["amount"]),
                ["kind", "amount", "status"],
                {SESSION_MONTH: f"coalesce({DATA_SESSIONS.month}, {NO_MONTH})"},
            ),
        ]
    )
    agg_exprs = {
        "n_rows": "count(1)",
        "n_missing": "count_if(amount IS NULL)",
        "amount": "coalesce(sum(amount), 0)",
    }
    return aggregate(all_sessions, ["kind", "status", SESSION_MONTH], agg_exprs)


def start_data_days(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the data volume and session count per subscriber, cell and day."""
    sessions = parse_valid_cell_rows(
        stream_export(spark, landing_dir, DATA_SESSIONS), DATA_SESSIONS
    )
    totals = aggregate(
        sessions,
        SESSION_DAY_KEY,
        {"n_sessions": "count(1)", DATA_VOLUME: f"sum({DATA_VOLUME})"},
    )
    return [
        start_upsert_stream(
            totals, _days_table(spark, output_dir, "data_days"), interval
        )
    ]


def read_data_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current daily totals that have a positive data volume."""
    return filter_positive_totals(
        _days_table(spark, output_dir, "data_days").read(), [DATA_VOLUME]
    )


def start_voice_data_days(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert combined voice and data totals per subscriber, cell and day, in any arrival order.

    Aggregating the union keeps one state row per key; a stream-stream join would buffer every
    session.
    """
    sessions = union_all(
        parse_valid_cell_rows(stream_export(spark, landing_dir, table), table)
        for table in SESSION_KINDS.values()
    )
    totals = entity_period_rollup(sessions, SESSION_DAY_KEY, sums=SESSION_MEASURES)
    return [
        start_upsert_stream(
            totals, _days_table(spark, output_dir, "voice_data_days"), interval
        )
    ]


def read_voice_data_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read daily rows with a positive voice or data total; non-positive totals become null."""
    totals = _days_table(spark, output_dir, "voice_data_days").read()
    return filter_positive_totals(totals, SESSION_MEASURES)


def _read_ingested(spark: SparkSession, output_dir: str, partition: str) -> DataFrame:
    df = spark.read.schema(_INGEST_SCHEMA).parquet(
        join_path(output_dir, _INGEST_FOLDER)
    )
    return df.filter(df["part"] == partition)


def _days_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output_dir, name), SESSION_DAY_KEY)
