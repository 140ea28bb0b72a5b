"""Load the delimited exports into typed tables and quarantine invalid rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import CELL, SUBSCRIBER
from cellmood.concurrency import run_concurrently
from cellmood.functions.numbers import count_true, sum_columns
from cellmood.operators.cleaning import extract_date_parts, parse_numbers
from cellmood.operators.frames import (
    aggregate,
    project,
    union_all,
    union_tagged,
    with_columns,
)
from cellmood.sources.storage import (
    latest_output_path,
    output_path,
    escape_glob,
    write_table,
)
from cellmood.sources.tables import (
    DATA_SESSIONS,
    RAW_TABLES,
    USAGE,
    VOICE_SESSIONS,
    RawTable,
    read_export,
)

NO_MONTH = 0
MALFORMED_LINE = "malformed_line"

# Rows in these tables are unusable without a date; other tables' dates can be imputed downstream.
_DATE_REQUIRED_TABLES = (USAGE, VOICE_SESSIONS, DATA_SESSIONS)


def rejection_reason(table: RawTable) -> str:
    """Return a SQL expression for a raw row's first validation failure, or null for a valid row."""
    rejection_rules = {"malformed": f"{MALFORMED_LINE} IS NOT NULL"}
    if table in _DATE_REQUIRED_TABLES:
        rejection_rules["bad_time"] = f"NOT {table.has_date}"
    if CELL in table.ids:
        rejection_rules["no_cell"] = f"{CELL} IS NULL"
    if SUBSCRIBER in table.ids:
        rejection_rules["no_subscriber"] = f"{SUBSCRIBER} IS NULL"
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return f"CASE {cases} END"


def split_valid_and_rejected(
    raw_df: DataFrame, table: RawTable
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed valid rows and unparsed rejected rows with a ``reason`` column.

    In typed rows, missing values are null and the date column is replaced by all its date parts.
    """
    validated = with_columns(raw_df, {"reason": rejection_reason(table)})
    accepted = project(validated.filter("reason IS NULL"), table.schema.names)
    typed = extract_date_parts(
        parse_numbers(accepted, table.numbers),
        {table.date: table.date_format},
        list(table.date_format.fields),
        checked=table in _DATE_REQUIRED_TABLES,
    )
    return typed, validated.filter("reason IS NOT NULL")


def ingest_raw_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tables: Sequence[RawTable] = RAW_TABLES,
) -> DataFrame:
    """Load the seven exports into ``tables/`` and ``quarantine/``, replacing any previous load.

    Return a reconciliation report of the written data: accepted and quarantined row counts and a
    control total of the numeric columns, per table and month.
    """
    ingest_steps = (
        partial(_ingest_table, spark, input_dir, output_dir, table) for table in tables
    )
    audit_dfs = dict(
        zip((table.name for table in tables), run_concurrently(spark, ingest_steps))
    )
    metrics = {
        "n_read": "count(1)",
        "n_accepted": "count_if(is_accepted)",
        "n_quarantined": "count_if(NOT is_accepted)",
        "n_missing_numbers": "coalesce(sum(n_missing), 0)",
        "number_total": "coalesce(sum(total), 0)",
    }
    return aggregate(
        union_tagged(audit_dfs, "table_name"), ["table_name", "month_no"], metrics
    )


def load_typed_table(
    spark: SparkSession, output_dir: str, table: RawTable
) -> DataFrame:
    """Load a table's accepted rows from the latest completed write by :func:`ingest_raw_exports`."""
    return spark.read.parquet(
        escape_glob(latest_output_path(spark, output_dir, f"tables/{table.name}"))
    )


def _ingest_table(
    spark: SparkSession, input_dir: str, output_dir: str, table: RawTable
) -> DataFrame:
    """Ingest one table and return a compact audit record for each row written."""
    typed, rejected = split_valid_and_rejected(
        read_export(spark, input_dir, table, MALFORMED_LINE), table
    )
    typed = write_table(typed, output_path(spark, output_dir, f"tables/{table.name}"))
    rejected = write_table(
        rejected, output_path(spark, output_dir, f"quarantine/{table.name}")
    )
    accepted_exprs = {
        "month_no": f"coalesce({table.date}_month, {NO_MONTH})",
        "is_accepted": "true",
        "n_missing": count_true(f"{name} IS NULL" for name in table.numbers),
        "total": f"double({sum_columns(f'coalesce({name}, 0)' for name in table.numbers)})",
    }
    rejected_exprs = {
        "month_no": f"coalesce({table.month}, {NO_MONTH})",
        "is_accepted": "false",
    }
    return union_all(
        [project(typed, (), accepted_exprs), project(rejected, (), rejected_exprs)]
    )
