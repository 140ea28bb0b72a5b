"""Median and mode imputation of missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cellmood.functions.dates import DateFormat
from cellmood.functions.expressions import (
    lookup_by_key,
    literal,
    quote,
    explode_records,
)
from cellmood.operators.cleaning import fill_constant, present
from cellmood.operators.frames import aggregate, with_columns
from cellmood.operators.medians import exact_medians

# The most frequent date string, keyed by column name and then by split.
DateModes = Mapping[str, Mapping[str, str]]


def fill_median(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    default: float | None = None,
) -> DataFrame:
    """Fill each column's nulls with its exact median, or with ``default`` if it has no values.

    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    return fill_constant(df, compute_median_fills(df, columns, weight, default))


def compute_median_fills(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    default: float | None = None,
) -> dict[str, float | None]:
    """Compute the fill values used by :func:`fill_median`, for reuse on other data."""
    medians = exact_medians(df, columns, weight)
    return {
        name: default if median is None else median for name, median in medians.items()
    }


def fill_mode(
    df: DataFrame, formats: Mapping[str, DateFormat], split_col: str | None = None
) -> DataFrame:
    """Impute missing dates with each column's most frequent valid string, the smallest on ties.

    ``split_col`` names a low-cardinality, non-null column of split labels, such as train and test.
    Modes are computed separately for each split.
    """
    return fill_dates(
        df, formats, compute_date_modes(df, formats, split_col), split_col
    )


def compute_date_modes(
    df: DataFrame, formats: Mapping[str, DateFormat], split_col: str | None = None
) -> DateModes:
    """Compute the fill values used by :func:`fill_mode`, for reuse on other data."""
    date_exprs = _valid_date_exprs(df, formats)
    if not date_exprs:
        return {}
    records = (
        {"tag": _split_expr(split_col), "name": literal(n), "text": e}
        for n, e in date_exprs.items()
    )
    dates_df = df.selectExpr(explode_records(records)).filter("text IS NOT NULL")
    counts_df = aggregate(dates_df, ["tag", "name", "text"], {"n": "count(1)"})
    modes = aggregate(
        counts_df, ["tag", "name"], {"text": "min_by(text, (-n, text))"}
    ).collect()
    return {
        name: {row.tag: row.text for row in modes if row.name == name}
        for name in date_exprs
    }


def fill_dates(
    df: DataFrame,
    formats: Mapping[str, DateFormat],
    modes: DateModes,
    split_col: str | None = None,
) -> DataFrame:
    """Replace missing or invalid dates with the given modes, or null if no mode is available."""
    fill_exprs = {
        name: f"coalesce({date_expr}, {lookup_by_key(modes[name], _split_expr(split_col))})"
        for name, date_expr in _valid_date_exprs(df, formats).items()
    }
    return with_columns(df, fill_exprs)


def _valid_date_exprs(
    df: DataFrame, formats: Mapping[str, DateFormat]
) -> dict[str, str]:
    return {
        name: f"CASE WHEN {formats[name].is_readable(quote(name))} THEN {quote(name)} END"
        for name in present(df, formats)
    }


def _split_expr(split_col: str | None) -> str:
    return quote(split_col) if split_col else "''"
