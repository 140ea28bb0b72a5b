"""Aggregate snapshots and cell rows to one row per subscriber and month.

Monthly features are sums over the Cartesian product of a month's snapshots and cell rows, so a
revenue of 10 across three cells gives 30. The product is never materialized: each side is
pre-aggregated and its sums are multiplied by the other side's row count. The resulting join is
one-to-one regardless of how many rows a subscriber has.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cellmood.columns import (
    SURVEY_COLUMNS,
    CATEGORICAL_COLUMNS,
    MONTH,
    SNAPSHOT_MEASURES,
    SUBSCRIBER,
)
from cellmood.functions.network import argmax_flag
from cellmood.functions.numbers import sum_columns
from cellmood.operators.cleaning import present
from cellmood.operators.frames import Expressions, project
from cellmood.operators.rollups import entity_period_rollup
from cellmood.plans.features.cell_rows import (
    COSTS,
    INTERNET_TYPE,
    MONTH_KEY,
    NETWORKS_NEWEST_FIRST,
    FeatureInputs,
    build_cell_rows,
)
from cellmood.plans.features.layout import STANDARD_LAYOUT, MatrixLayout

_NETWORKS = range(1, len(NETWORKS_NEWEST_FIRST) + 1)

SNAPSHOT_AGGREGATES = {
    "n_snapshots": "count(1)",
    "costs": f"sum({COSTS})",
    **{f"n_below_{n}": f"sum({argmax_flag(INTERNET_TYPE, str(n))})" for n in _NETWORKS},
}
CELL_AGGREGATES = {
    "n_usage": "count(has_usage)",
    "n_cell_rows": "count_if(is_counted)",
    **{
        f"n_best_{n}": f"count_if(is_counted AND best_network = {n})" for n in _NETWORKS
    },
}

# Derived features summed over all (snapshot, cell row) pairs, computed from each side's aggregates.
PAIR_TOTALS = {
    "bad_internet": sum_columns(f"n_below_{n} * n_best_{n}" for n in _NETWORKS),
    "data_speed": "data_speed * n_snapshots",
    "costs": "costs * n_cell_rows",
}


def aggregate_snapshots(inputs: FeatureInputs) -> DataFrame:
    """Aggregate snapshots per subscriber-month."""
    survey_aggs = {name: f"max({name})" for name in SURVEY_COLUMNS}
    return entity_period_rollup(
        inputs.snapshots,
        _join_keys(inputs),
        CATEGORICAL_COLUMNS,
        SNAPSHOT_MEASURES,
        survey_aggs | SNAPSHOT_AGGREGATES,
    )


def aggregate_cell_rows(
    inputs: FeatureInputs, fill_values: Mapping[str, float] | None = None
) -> DataFrame:
    """Aggregate cell rows per subscriber-month. The results are additive across usage batches."""
    sum_cols = (*inputs.layout.cell_measures, "data_speed")
    sums = {name: f"sum(if(is_counted, {name}, 0))" for name in sum_cols}
    return entity_period_rollup(
        build_cell_rows(inputs, fill_values),
        _join_keys(inputs),
        others=sums | CELL_AGGREGATES,
    )


def build_monthly_aggregates(
    inputs: FeatureInputs, fill_values: Mapping[str, float] | None = None
) -> DataFrame:
    """Join the snapshot and cell aggregates, keeping every subscriber-month with a snapshot."""
    return aggregate_snapshots(inputs).join(
        aggregate_cell_rows(inputs, fill_values), _join_keys(inputs), "left"
    )


def build_monthly_features(
    aggregates: DataFrame,
    layout: MatrixLayout = STANDARD_LAYOUT,
    others: Expressions | None = None,
) -> DataFrame:
    """Return mean category codes and summed measures for each subscriber-month with cell rows."""
    total_exprs = {
        **{name: f"{name} * n_cell_rows" for name in SNAPSHOT_MEASURES},
        **{name: f"{name} * n_snapshots" for name in layout.cell_measures},
        **PAIR_TOTALS,
        **(others or {}),
    }
    passthrough_cols = [
        *present(aggregates, MONTH_KEY),
        *SURVEY_COLUMNS,
        *CATEGORICAL_COLUMNS,
    ]
    return project(aggregates.filter("n_cell_rows > 0"), passthrough_cols, total_exprs)


def _join_keys(inputs: FeatureInputs) -> list[str]:
    """Return the join keys, including ``split`` only when there are multiple splits.

    Spark would optimize a constant key out of the join but not the aggregations, and then shuffle
    both sides a second time.
    """
    return list(MONTH_KEY) if len(inputs.splits) > 1 else [SUBSCRIBER, MONTH]
