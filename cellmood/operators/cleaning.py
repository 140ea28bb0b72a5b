"""Row-level cleaning of numeric and date columns. Columns missing from the input are skipped."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from cellmood.functions.dates import DateFormat
from cellmood.functions.expressions import Scalar, literal, quote
from cellmood.functions.numbers import finite_or_null, parse_decimal_comma, truncate
from cellmood.operators.frames import project, with_columns

MONTH_AND_DAY = ("month", "day")


def present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in the DataFrame."""
    existing_cols = set(df.columns)
    return [name for name in columns if name in existing_cols]


def parse_numbers(
    df: DataFrame, columns: Iterable[str], fill: float | None = None
) -> DataFrame:
    """Convert string or numeric columns to finite doubles, using ``fill`` for missing values."""
    exprs = {}
    for name in present(df, columns):
        if isinstance(df.schema[name].dataType, StringType):
            parsed = parse_decimal_comma(quote(name))
        else:
            parsed = finite_or_null(f"double({quote(name)})")
        exprs[name] = (
            parsed if fill is None else f"coalesce({parsed}, {literal(float(fill))})"
        )
    return with_columns(df, exprs)


def fill_constant(df: DataFrame, defaults: Mapping[str, Scalar]) -> DataFrame:
    """Fill each column's nulls with its default. A default of None leaves them null."""
    names = present(df, defaults)
    return with_columns(
        df, {n: f"coalesce({quote(n)}, {literal(defaults[n])})" for n in names}
    )


def cast_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast to 64-bit integers, truncating toward zero. Out-of-range values become null."""
    return with_columns(
        df, {name: truncate(quote(name)) for name in present(df, columns)}
    )


def extract_date_parts(
    df: DataFrame,
    formats: Mapping[str, DateFormat],
    fields: Sequence[str] = MONTH_AND_DAY,
    checked: bool = False,
) -> DataFrame:
    """Replace each date string column with ``<column>_<field>`` columns, null for missing dates.

    Set ``checked`` if the dates are already validated, to skip revalidating them for each field.
    """
    part_exprs = {}
    for name in present(df, formats):
        extract = formats[name].cut if checked else formats[name].read
        part_exprs.update(
            {f"{name}_{field}": extract(field, quote(name)) for field in fields}
        )
    return project(df, [name for name in df.columns if name not in formats], part_exprs)


def filter_valid_dates(
    df: DataFrame, column: str, date_format: DateFormat
) -> DataFrame:
    """Keep rows with a valid date and replace the date column with its month and day."""
    valid_df = df.filter(date_format.is_readable(quote(column)))
    return extract_date_parts(valid_df, {column: date_format}, checked=True)
