"""Rollups to one row per key. Rows with a null key are excluded."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cellmood.columns import SCORE
from cellmood.functions.expressions import quote
from cellmood.functions.numbers import is_positive
from cellmood.operators.frames import Expressions, aggregate, with_columns


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys))


def entity_period_rollup(
    df: DataFrame,
    keys: Sequence[str],
    means: Iterable[str] = (),
    sums: Iterable[str] = (),
    others: Expressions | None = None,
) -> DataFrame:
    """Compute means and sums per key in one aggregation. A sum of only nulls is 0."""
    aggs = {name: f"avg({quote(name)})" for name in means}
    aggs.update({name: f"coalesce(sum({quote(name)}), 0)" for name in sums})
    return aggregate(drop_null_keys(df, keys), keys, {**aggs, **(others or {})})


def session_daily_rollup(
    sessions: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Sum session amounts per key and keep the positive totals."""
    return filter_positive_totals(
        entity_period_rollup(sessions, keys, sums=amount_cols), amount_cols
    )


def filter_positive_totals(totals: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Replace non-positive totals with null and drop rows with no positive total."""
    checks = {name: is_positive(quote(name)) for name in amount_cols}
    valid = totals.filter(" OR ".join(checks.values()))
    return with_columns(
        valid, {c: f"if({check}, {quote(c)}, NULL)" for c, check in checks.items()}
    )


def entity_mean_score(
    predictions: DataFrame,
    keys: Sequence[str],
    score_col: str,
    count_col: str = "n_months",
) -> DataFrame:
    """Return the count of each entity's non-null scores and their mean as ``predicted_csi``."""
    aggs = {count_col: f"count({quote(score_col)})", SCORE: f"avg({quote(score_col)})"}
    return aggregate(predictions, keys, aggs)
