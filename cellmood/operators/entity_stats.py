"""Per-entity statistics of measures: count, mean, maximum, minimum, sum and mode.

Nulls are ignored. The mode is the most frequent value, with ties broken by the smallest value.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cellmood.functions.expressions import array_of, quote
from cellmood.functions.numbers import rounded
from cellmood.operators.frames import (
    Expressions,
    aggregate,
    project,
    select_measures,
    unpivot_columns,
    with_columns,
)
from cellmood.operators.skew import grouping_task_count, aggregate_per_entity

STATISTICS = ("count", "mean", "max", "min", "sum", "mode")


def statistic_name(measure: str, statistic: str, prefix: str = "") -> str:
    """Return the column name for a statistic, such as ``_revenue_mean``."""
    return f"{prefix}_{measure}_{statistic}"


def statistic_names(measures: Iterable[str], prefix: str = "") -> list[str]:
    """Return the column names for all statistics, grouped by measure."""
    return [
        statistic_name(m, statistic, prefix)
        for m in measures
        for statistic in STATISTICS
    ]


def packed_statistic_exprs(measures: Sequence[str]) -> dict[str, str]:
    """Build expressions packing the statistics of non-null measures into a count and five arrays."""
    exprs = {"stat_count": quote(statistic_name(measures[0], "count"))}
    for statistic in STATISTICS[1:]:
        names = (statistic_name(measure, statistic) for measure in measures)
        exprs[f"stat_{statistic}"] = array_of(map(quote, names))
    return exprs


def entity_stats(
    df: DataFrame, key: str, measures: Sequence[str] | None = None, prefix: str = ""
) -> DataFrame:
    """Compute one row of statistics per entity, handling skewed keys.

    ``measures`` defaults to all numeric non-ID columns. Rows with regular keys are shuffled once,
    unaggregated. Hot keys are pre-aggregated to value counts, distributed across all tasks.
    """
    measures = select_measures(df, key) if measures is None else measures
    measures_df = project(df, [key, *measures]).filter(f"{quote(key)} IS NOT NULL")
    agg_fn = partial(_compute_stats, key=key, measures=measures)
    stats_df = aggregate_per_entity(
        measures_df, key, agg_fn, grouping_task_count(measures_df, len(measures))
    )
    return unpack_stats(stats_df, key, measures, prefix)


def attach_entity_stats(
    rollup_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add per-entity statistics to every row of a per-period rollup.

    Each entity has one row per period (twelve if monthly), so a window is safe and avoids a join.
    The measures are sums, so they are rounded before computing the mode.

    The last key is the entity ID. Rows are repartitioned by it before any columns are added, and a
    later join on the ID can reuse that partitioning.

    Spark's ``avg`` tracks its own sum and count. For doubles these match the sum and count
    statistics, so the mean is derived from those instead of being computed in the window.
    """
    window = f"OVER (PARTITION BY {', '.join(map(quote, keys))})"
    double_cols = {name for name, dtype in rollup_df.dtypes if dtype == "double"}
    stat_exprs, overrides = {}, {}
    for measure in measures:
        value = quote(measure)
        agg_exprs = {
            "count": f"count({value}) {window}",
            "mean": f"avg({value}) {window}",
            "max": f"max({value}) {window}",
            "min": f"min({value}) {window}",
            "sum": f"sum({value}) {window}",
            "mode": f"mode({rounded(value)}, true) {window}",
        }
        stat_exprs.update(
            {statistic_name(measure, s): agg_exprs[s] for s in STATISTICS}
        )
        count_col, mean_col, sum_col = (
            statistic_name(measure, s) for s in ("count", "mean", "sum")
        )
        overrides[sum_col] = f"coalesce({quote(sum_col)}, 0)"
        if measure in double_cols:
            overrides[mean_col] = f"try_divide({quote(sum_col)}, {quote(count_col)})"
    return with_columns(
        with_columns(rollup_df.repartition(quote(keys[-1])), stat_exprs), overrides
    )


def aggregate_stats(long_df: DataFrame, key: str, agg_exprs: Expressions) -> DataFrame:
    """Aggregate by entity and ``position`` into a ``figures`` array with one struct per measure."""
    per_measure_df = aggregate(long_df, [key, "position"], agg_exprs)
    stats_array_expr = (
        f"sort_array(collect_list(struct(position, {', '.join(agg_exprs)})))"
    )
    return aggregate(per_measure_df, [key], {"figures": stats_array_expr})


def unpack_stats(
    stats_df: DataFrame, key: str, measures: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Unpack the result of :func:`aggregate_stats` into one column per measure and statistic."""
    stat_exprs = {
        statistic_name(measure, statistic, prefix): f"figures[{position}].{statistic}"
        for position, measure in enumerate(measures)
        for statistic in STATISTICS
    }
    return project(stats_df, [key], stat_exprs)


def _compute_stats(rows: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    long_df = unpivot_columns(rows, measures, [key])
    counts_df = aggregate(long_df, [key, "position", "value"], {"n": "count(value)"})
    agg_exprs = {
        "count": "sum(n)",
        "mean": "try_divide(sum(n * value), sum(n))",
        "max": "max(value)",
        "min": "min(value)",
        "sum": "coalesce(sum(n * value), 0)",
        "mode": "min_by(value, (-n, value))",
    }
    return aggregate_stats(counts_df, key, agg_exprs)
