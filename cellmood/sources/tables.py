"""Schemas, file layout, readers and writers for the seven raw tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cellmood.columns import (
    CELL,
    CATEGORICAL_COLUMNS,
    DAILY_KPIS,
    DATA_VOLUME,
    LABEL,
    SNAPSHOT_MEASURES,
    SUBSCRIBER,
    TEST,
    TRAIN,
    USAGE_MEASURES,
    VOICE_MINUTES,
)
from cellmood.functions.dates import (
    DAY_MONTH,
    DAY_MONTH_TIME,
    DAY_MONTH_YEAR,
    DateFormat,
)
from cellmood.sources.delimited import (
    EXPORT_SEPARATOR,
    read_delimited,
    stream_delimited,
    write_delimited,
)
from cellmood.sources.storage import join_path, exists, glob, escape_glob, write_file

# An empty marker file named after an export with this suffix indicates multiline values.
MULTILINE_MARKER = ".multiline"


@dataclass(frozen=True)
class RawTable:
    """A raw table definition. Ids, labels and codes are integers; date and measures are strings."""

    name: str
    ids: tuple[str, ...]
    date: str
    date_format: DateFormat
    numbers: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The declared schema, with columns in export order."""
        groups = (
            (self.ids, LongType()),
            (self.labels, IntegerType()),
            ((self.date,), StringType()),
            (self.codes, IntegerType()),
            (self.numbers, StringType()),
        )
        return StructType(
            [StructField(name, dtype) for names, dtype in groups for name in names]
        )

    @property
    def row_key(self) -> tuple[str, ...]:
        """The natural key columns. Exports may contain duplicate keys."""
        return (*self.ids, self.date)

    @property
    def has_date(self) -> str:
        """SQL expression that checks whether a row's date can be parsed."""
        return self.date_format.is_readable(self.date)

    @property
    def month(self) -> str:
        """SQL expression for the month of a row's date; null if the date is missing."""
        return self.date_format.read("month", self.date)

    def parquet_path(self, folder: str) -> str:
        """Return this table's Parquet path under ``folder``."""
        return join_path(folder, f"{self.name}.parquet")


TRAIN_SURVEY = RawTable(
    "subs_csi_train", (SUBSCRIBER,), "contact_date", DAY_MONTH, labels=(LABEL,)
)
TEST_SURVEY = RawTable("subs_csi_test", (SUBSCRIBER,), "contact_date", DAY_MONTH)
SNAPSHOTS = RawTable(
    "subs_features",
    (SUBSCRIBER,),
    "snap_date",
    DAY_MONTH_YEAR,
    SNAPSHOT_MEASURES,
    CATEGORICAL_COLUMNS,
)
USAGE = RawTable(
    "subs_bs_consumption", (SUBSCRIBER, CELL), "mon", DAY_MONTH, USAGE_MEASURES
)
VOICE_SESSIONS = RawTable(
    "subs_bs_voice_session",
    (SUBSCRIBER, CELL),
    "start_time",
    DAY_MONTH_TIME,
    (VOICE_MINUTES,),
)
DATA_SESSIONS = RawTable(
    "subs_bs_data_session",
    (SUBSCRIBER, CELL),
    "start_time",
    DAY_MONTH_TIME,
    (DATA_VOLUME,),
)
CELL_REPORTS = RawTable("bs_daily_kpi", (CELL,), "t_date", DAY_MONTH, DAILY_KPIS)

SURVEYS = {TRAIN: TRAIN_SURVEY, TEST: TEST_SURVEY}
RAW_TABLES = (
    TRAIN_SURVEY,
    TEST_SURVEY,
    SNAPSHOTS,
    USAGE,
    VOICE_SESSIONS,
    DATA_SESSIONS,
    CELL_REPORTS,
)


def read_table(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    """Read a raw table from ``<name>.parquet``, falling back to its delimited export."""
    path = table.parquet_path(folder)
    if exists(spark, path):
        return spark.read.schema(table.schema).parquet(escape_glob(path))
    return read_export(spark, folder, table)


def read_export(
    spark: SparkSession,
    folder: str,
    table: RawTable,
    malformed_column: str | None = None,
) -> DataFrame:
    """Read a semicolon-separated export.

    Reads ``<name>.csv``, which may be a file or a directory. Falls back to per-split exports in
    ``train/`` and ``test/``, whose names may have a ``_train`` or ``_test`` suffix.
    """
    split_pattern = "{train,test}/" + table.name + "{.csv,_train.csv,_test.csv}"
    paths = glob(spark, folder, f"{table.name}.csv") or glob(
        spark, folder, split_pattern
    )
    if not paths:
        raise FileNotFoundError(f"{folder} holds no table {table.name}")
    dfs = [
        read_delimited(
            spark, path, table.schema, **_reader_options(spark, path, malformed_column)
        )
        for path in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def write_export(df: DataFrame, folder: str, table: RawTable) -> None:
    """Write a raw table, unchanged, in the format expected by :func:`read_export`."""
    path = join_path(folder, f"{table.name}.csv")
    mark_multiline_if_needed(df, path)
    write_delimited(df, path, EXPORT_SEPARATOR)


def mark_multiline_if_needed(df: DataFrame, path: str) -> None:
    """Mark the export or landing directory at ``path`` as multiline if any value spans lines."""
    string_columns = ", ".join(name for name, dtype in df.dtypes if dtype == "string")
    if not df.filter(rf"concat_ws('', {string_columns}) RLIKE r'[\r\n]'").isEmpty():
        write_file(df.sparkSession, path + MULTILINE_MARKER, b"")


def stream_export(
    spark: SparkSession,
    landing_dir: str,
    table: RawTable,
    malformed_column: str | None = None,
) -> DataFrame:
    """Stream a raw table's semicolon-separated files as they arrive in ``<name>/``."""
    path = join_path(landing_dir, table.name)
    return stream_delimited(
        spark, path, table.schema, **_reader_options(spark, path, malformed_column)
    )


def _reader_options(
    spark: SparkSession, path: str, malformed_column: str | None
) -> dict:
    multiline = exists(spark, path + MULTILINE_MARKER)
    return {
        "sep": EXPORT_SEPARATOR,
        "multiline": multiline,
        "malformed_column": malformed_column,
    }
