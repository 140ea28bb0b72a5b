"""Read and write delimited text with a header. Reads always use a declared schema.

Schema inference would parse the date ``01.10`` as the number 1.1, turning October into January.
"""

import csv
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from cellmood.functions.expressions import literal, quote
from cellmood.session import with_small_methods
from cellmood.sources.storage import escape_glob

EXPORT_SEPARATOR = ";"

# Quotes inside a value are escaped by doubling. Null is an empty field, and an empty string is "".
_QUOTING = {"quote": '"', "escape": '"'}
_DIALECT = {"header": True, "encoding": "UTF-8", **_QUOTING}

# With its default nullValue, Spark would also read empty strings as null.
_KEEP_EMPTY_TEXT = {"nullValue": "\0"}

# File source options for a landing directory: at most 64 GiB per micro-batch, and files of any age.
# By default, Spark skips files more than a week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 2**36,
    "maxFileAge": "36500d",
}


class HeaderError(ValueError):
    """Raised when a file's header does not match the declared schema."""


def column_name(heading: str) -> str:
    """Normalize a header field to a column name: ``COM_CAT#8`` becomes ``com_cat_8``."""
    return heading.strip().lower().replace("#", "_")


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", *partition_by: str
) -> None:
    """Write delimited files to a new directory. Values are not trimmed."""
    writer = df.write.options(
        **_DIALECT,
        sep=sep,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    with with_small_methods(df.sparkSession):
        writer.save(path, format="csv", partitionBy=list(partition_by) or None)


def read_header(spark: SparkSession, path: str, sep: str = ",") -> list[str] | None:
    """Return the header fields of one file at ``path``, or None if there are no lines to read."""
    line = spark.read.text(escape_glob(path), recursiveFileLookup=True).head()
    return None if line is None else next(csv.reader([line.value], delimiter=sep))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    *,
    multiline: bool = False,
    malformed_column: str | None = None,
) -> DataFrame:
    """Read the declared columns from a file or directory, regardless of their order in the header.

    Raises :class:`HeaderError` if the header is missing a declared column. A file whose header
    differs from the others fails at scan time. So does a line that does not match the schema or has
    an unclosed quote, unless ``malformed_column`` names a column to capture its raw text.

    By default each line is one row, so parse errors are isolated to a line and files are
    splittable. With ``multiline``, quoted values may span lines. Each file is then read by a single
    task, and its quoting must be valid.
    """
    file_schema = _file_schema(spark, path, schema, sep)
    scan = _scan_whole_files if multiline else _scan_lines
    df = scan(spark.read, path, file_schema, sep, malformed_column)
    return _select_declared_columns(df, schema, malformed_column)


def stream_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    *,
    multiline: bool = False,
    malformed_column: str | None = None,
) -> DataFrame:
    """Stream delimited files from a directory, with the same rules as :func:`read_delimited`.

    All files must have the same columns as those present at startup, or the declared columns if
    the directory starts empty.
    """
    file_schema = _file_schema(spark, path, schema, sep)
    scan = _scan_whole_files if multiline else _scan_lines
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    df = scan(reader, path, file_schema, sep, malformed_column)
    return _select_declared_columns(df, schema, malformed_column)


def _file_schema(
    spark: SparkSession, path: str, schema: StructType, sep: str
) -> StructType:
    """Build a schema from the file header and declared types. Undeclared columns are strings."""
    header = read_header(spark, path, sep) or schema.names
    types = {column_name(field.name): field.dataType for field in schema}
    missing_cols = sorted(set(types) - set(map(column_name, header)))
    if missing_cols:
        raise HeaderError(f"The header of {path} lacks {', '.join(missing_cols)}")
    return StructType(
        [StructField(h, types.get(column_name(h), StringType())) for h in header]
    )


def _scan_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_schema: StructType,
    sep: str,
    malformed_column: str | None,
) -> DataFrame:
    """Parse each line independently, detecting headers by content regardless of formatting."""
    any_header, expected_header = map(literal, _header_patterns(file_schema.names, sep))
    has_unclosed_quote = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    error_expr = "raise_error({} || value)".format
    is_data_row = f"""CASE
        WHEN value RLIKE {expected_header} THEN false
        WHEN value RLIKE {any_header} THEN {error_expr(literal(f"Another header in {path}: "))}
        WHEN {"false" if malformed_column else has_unclosed_quote}
            THEN {error_expr(literal(f"A quote stays open in {path}: "))}
        ELSE trim(value) != '' END"""

    schema, options = _parser_config(file_schema, malformed_column)
    parsed = F.from_csv("value", schema.toDDL(), {**_QUOTING, **options, "sep": sep})
    # The inline generator blocks predicate pushdown, which would otherwise repeat the parse.
    lines = reader.text(escape_glob(path)).filter(is_data_row)
    unclosed_line = F.expr(f"if({has_unclosed_quote}, value, NULL)").alias("_unclosed")
    df = lines.select(F.inline(F.array(parsed)), unclosed_line)
    if malformed_column:
        return df.withColumn(
            malformed_column, F.coalesce(quote(malformed_column), "_unclosed")
        )
    return df


def _scan_whole_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_schema: StructType,
    sep: str,
    malformed_column: str | None,
) -> DataFrame:
    schema, options = _parser_config(file_schema, malformed_column)
    reader = reader.options(
        **_DIALECT, **options, sep=sep, multiLine=True, enforceSchema=False
    )
    return reader.schema(schema).csv(escape_glob(path))


def _parser_config(
    file_schema: StructType, malformed_column: str | None
) -> tuple[StructType, dict]:
    """Return the schema and options to fail fast on malformed lines or capture their raw text."""
    if not malformed_column:
        return file_schema, {**_KEEP_EMPTY_TEXT, "mode": "FAILFAST"}
    schema = StructType([*file_schema, StructField(malformed_column, StringType())])
    return schema, {**_KEEP_EMPTY_TEXT, "columnNameOfCorruptRecord": malformed_column}


def _header_patterns(header: list[str], sep: str) -> tuple[str, str]:
    """Return two regexes: one for any header-like line, and one for the expected header.

    The first requires the line to start with a letter or underscore and to have a known column
    name in its first or second field.
    """
    names = [re.escape(column_name(heading)).replace("_", "[_#]") for heading in header]
    start = "(?iu)^\ufeff?"
    delim = re.escape(sep)
    pad = '[ "]*+'
    any_header = rf"{start}(?={pad}[a-z_])([^{delim}]*+{delim})?{pad}({'|'.join(names)}){pad}({delim}|$)"
    return any_header, start + delim.join(pad + name + pad for name in names) + "$"


def _select_declared_columns(
    df: DataFrame, schema: StructType, malformed_column: str | None
) -> DataFrame:
    names = [*schema.names, *filter(None, [malformed_column])]
    source_cols = {column_name(heading): quote(heading) for heading in df.columns}
    return df.selectExpr(
        *(f"{source_cols[column_name(n)]} AS {quote(n)}" for n in names)
    )
