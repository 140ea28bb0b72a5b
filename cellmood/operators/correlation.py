"""Pearson correlation over pairwise complete observations.

A correlation is null, never NaN, if either column is constant over those observations.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmood.functions.expressions import lookup_by_index, quote
from cellmood.operators import comoments
from cellmood.operators.frames import aggregate, project, unpivot_columns, with_columns
from cellmood.operators.ordering import top_rows

# Round correlations to this many decimals when ranking, so that identical features tie.
RANKING_DECIMALS = 9

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(comoments)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each column pair with ``column_a < column_b``.

    Each partition is aggregated with matrix products, so only per-pair moments are shuffled.
    MLlib's ``Correlation`` does not support pairwise deletion of missing values.
    """
    names = sorted(columns)
    numeric_df = project(df, (), {name: f"double({quote(name)})" for name in names})
    # An empty DataFrame may have no partitions; add an all-null row so a task still emits the pairs.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select()
    partial_moments_df = numeric_df.unionByName(
        null_row_df, allowMissingColumns=True
    ).mapInArrow(partial(comoments.summarize_pairs, width=len(names)), comoments.SCHEMA)

    window = "OVER (PARTITION BY a, b)"
    delta_exprs = {
        f"shift_{x}": f"mean_{x} - try_divide(sum(n * mean_{x}) {window}, sum(n) {window})"
        for x in "ab"
    }
    pairs_df = aggregate(
        with_columns(partial_moments_df, delta_exprs),
        ["a", "b"],
        {
            "n_rows": "sum(n)",
            "correlation": _correlation_expr(
                both_vary="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
                products="sum(products + n * shift_a * shift_b)",
                squares=[f"sum(squares_{x} + n * shift_{x} * shift_{x})" for x in "ab"],
            ),
        },
    )
    name_exprs = {f"column_{x}": lookup_by_index(names, f"int({x})") for x in "ab"}
    return project(
        with_columns(pairs_df, name_exprs), [*name_exprs, "n_rows", "correlation"]
    )


def top_target_correlations(
    df: DataFrame, features: Sequence[str], target_col: str, n_top: int = 10
) -> DataFrame:
    """Return the top features by signed correlation with the target, breaking ties by name."""
    y = quote(target_col)
    long_df = unpivot_columns(df.filter(f"{y} IS NOT NULL"), features, [target_col])
    corr_expr = _correlation_expr(
        both_vary=f"min(value) < max(value) AND min({y}) < max({y})",
        products=f"covar_pop(value, {y})",
        squares=["var_pop(value)", f"var_pop({y})"],
    )
    corr_df = aggregate(
        long_df.filter("nanvl(value, NULL) IS NOT NULL"),
        ["position"],
        {"correlation": corr_expr},
    )
    named_df = corr_df.selectExpr(
        f"{lookup_by_index(features, 'position')} AS feature", "correlation"
    )
    sort_keys = [F.round("correlation", RANKING_DECIMALS).desc(), "feature"]
    return top_rows(named_df.filter("correlation IS NOT NULL"), sort_keys, n_top)


def _correlation_expr(both_vary: str, products: str, squares: Sequence[str]) -> str:
    denominator = " * ".join(f"sqrt({sum_of_squares})" for sum_of_squares in squares)
    ratio = f"nanvl(try_divide({products}, {denominator}), NULL)"
    return (
        f"CASE WHEN {both_vary} THEN if(abs({ratio}) > 1, signum({ratio}), {ratio}) END"
    )
