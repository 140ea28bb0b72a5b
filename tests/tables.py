"""Helpers for building small raw test tables. All data, including corrupted text, is synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cellmood.operators.frames import create_report_df
from cellmood.sources.storage import MANIFEST, latest_output_path
from cellmood.sources.tables import (
    CELL_REPORTS,
    DATA_SESSIONS,
    MULTILINE_MARKER,
    RAW_TABLES,
    SNAPSHOTS,
    TEST_SURVEY,
    TRAIN_SURVEY,
    USAGE,
    VOICE_SESSIONS,
    RawTable,
)

Rows = Sequence[Mapping[str, object]]

INVALID_NUMBERS = (
    "",
    " ",
    "NaN",
    "-Infinity",
    "1 234,5",
    '7,5;"0"',
    "н/д",
    "1e999",
    "2\n3",
    "1d",
)
INVALID_DATES = (None, "", "30.02", "05/03", "31.04.24", "1.3 25:61:00")

HOT_SUBSCRIBER = 2**40
HOT_CELL = 900


def make_df(spark: SparkSession, schema: str, *rows: object) -> DataFrame:
    """Create a DataFrame from the given rows. Single-column rows may be passed as scalars."""
    return create_report_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_output_table(
    spark: SparkSession, output_dir: Path | str, name: str
) -> DataFrame:
    """Read the latest version of a job's Parquet output."""
    return spark.read.parquet(latest_output_path(spark, str(output_dir), name))


def list_output_part_files(
    spark: SparkSession, output_dir: Path, name: str
) -> list[Path]:
    """Return the sorted part files of the latest version of a job's output."""
    version_dir = latest_output_path(spark, str(output_dir), name).removeprefix("file:")
    return sorted(Path(version_dir).glob("part-*"))


def write_tables(target_dir: Path, rows_by_table: Mapping[RawTable, Rows]) -> str:
    """Write all raw tables as Parquet. Omitted tables are empty and omitted columns are null."""
    target_dir.mkdir(exist_ok=True)
    for table in RAW_TABLES:
        arrow_table = pa.Table.from_pylist(
            list(rows_by_table.get(table, ())), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, target_dir / f"{table.name}.parquet")
    return str(target_dir)


def list_score_part_files(
    spark: SparkSession, output_dir: Path, name: str, score_format: str
) -> list[Path]:
    """Return the sorted part files of the latest score output in the given format."""
    version_dir = latest_output_path(
        spark, str(output_dir), name, MANIFEST
    ).removeprefix("file:")
    return sorted(Path(version_dir, score_format).glob("part-*"))


def write_export_file(
    path: Path, table: RawTable, rows: Rows, export: Path | None = None
) -> None:
    """Write a semicolon-delimited file without Spark to simulate an upstream export.

    If a value contains a newline, create a multiline marker for the enclosing ``export`` when
    given, otherwise for the file itself.
    """

    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    columns = table.schema.names
    header = ";".join(columns).upper().replace("COM_CAT_", "COM_CAT#")
    lines = [
        header,
        *(";".join(format_field(row.get(name)) for name in columns) for row in rows),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    if any("\n" in line for line in lines):
        Path(f"{export or path}{MULTILINE_MARKER}").touch()


def make_dirty_skewed_rows() -> dict[RawTable, list[dict]]:
    """Generate rows for each raw table with nulls, invalid values, duplicates and skewed keys.

    One hot subscriber and one hot cell each account for about a third of the rows.
    Subscriber 20 is in both surveys, 1 and 30 appear only in a survey, and 31 and 32 are in neither.
    Cell 6 has no cell reports.
    """
    rng = random.Random(7)

    def generate_number() -> str | None:
        value = rng.choice((0, 0, 1, 2.5, -1.25, rng.randrange(4000) / 16))
        formatted_values = (f"{value}".replace(".", ","), f" {value} ", f"{value:+.7E}")
        return rng.choice(
            (*formatted_values, *formatted_values, None, rng.choice(INVALID_NUMBERS))
        )

    def generate_date(table: RawTable) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(INVALID_DATES)
        day_month = rng.choice(
            ("29.02", "1.3", " 01.03", "14.09", "16.9", "01.10", "02.10")
        )
        if table is SNAPSHOTS:
            return day_month + rng.choice((".24", ".23"))
        return (
            day_month + rng.choice((" 0:0:0", " 23:59:59 "))
            if table.date == "start_time"
            else day_month
        )

    def generate_row(table: RawTable) -> dict:
        return {
            "sk_id": rng.choice(
                (HOT_SUBSCRIBER, rng.randint(2, 29), rng.choice((5, 31, 32)))
            ),
            "cell_lac_id": rng.choice(
                (HOT_CELL, rng.randint(1, 5), rng.choice((None, 1, 6)))
            ),
            table.date: generate_date(table),
            **{name: rng.choice((None, -3, 1, 1, 2, 3, 10)) for name in table.codes},
            **{name: generate_number() for name in table.numbers},
            "com_cat_3": None,
            "com_cat_24": rng.choice((None, "0", "-0")),
        }

    def generate_survey_rows(
        table: RawTable, subscriber_ids: Sequence[int]
    ) -> list[dict]:
        return [
            {
                "sk_id": sk_id,
                "csi": (0, 1, 0, None, 1)[sk_id % 5],
                "contact_date": generate_date(table),
            }
            for sk_id in subscriber_ids
        ]

    row_counts = {
        SNAPSHOTS: 400,
        USAGE: 600,
        VOICE_SESSIONS: 900,
        DATA_SESSIONS: 900,
        CELL_REPORTS: 70,
    }
    rows_by_table = {
        table: [generate_row(table) for _ in range(n_rows)]
        for table, n_rows in row_counts.items()
    }
    rows_by_table[CELL_REPORTS] = [
        report for report in rows_by_table[CELL_REPORTS] if report["cell_lac_id"] != 6
    ]
    return {
        TRAIN_SURVEY: generate_survey_rows(
            TRAIN_SURVEY, [*range(1, 21), HOT_SUBSCRIBER]
        ),
        TEST_SURVEY: generate_survey_rows(TEST_SURVEY, range(20, 31)),
        **{
            table: base_rows + base_rows[::9]
            for table, base_rows in rows_by_table.items()
        },
    }
