"""Join usage to cell KPIs to produce the rows that are aggregated per subscriber-month.

Training keeps only complete rows. Scoring keeps every subscriber and imputes nulls with medians.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    CHARGES,
    LABEL,
    MONTH,
    MONTHLY_KPIS,
    REPORT_MONTH,
    SERVICE_SCORES,
    SPLIT,
    SPLITS,
    SUBSCRIBER,
    TEST,
    TRAIN,
    USAGE_MEASURES,
)
from cellmood.concurrency import run_concurrently
from cellmood.functions.expressions import literal
from cellmood.functions.network import argmax_flag
from cellmood.functions.numbers import argmax, safe_ratio, sum_columns
from cellmood.operators.cleaning import fill_constant
from cellmood.operators.frames import aggregate, project, union_all, with_columns
from cellmood.operators.imputation import fill_median, compute_median_fills
from cellmood.operators.joins import join_lookup, join_many_to_many, join_one_to_many
from cellmood.operators.skew import HotKeys
from cellmood.plans.features.cell_kpis import monthly_kpis
from cellmood.plans.features.layout import STANDARD_LAYOUT, SESSION_LAYOUT, MatrixLayout
from cellmood.plans.features.snapshots import SNAPSHOT_COLUMNS, prepare_snapshots
from cellmood.plans.inputs import parse_usage
from cellmood.plans.sessions.daily import call_day_totals, join_call_days
from cellmood.sources.storage import materialize
from cellmood.sources.tables import USAGE, read_table

MONTH_KEY = (SPLIT, SUBSCRIBER, MONTH)
_BY_SUBSCRIBER = (SUBSCRIBER, MONTH)
_BY_CELL = (CELL, MONTH)
CELL_MEASURES = (*USAGE_MEASURES, *MONTHLY_KPIS)
INTERNET_TYPE = "internet_type_id"
COSTS = sum_columns(CHARGES)
DATA_SPEED = safe_ratio("sum_data_mb", "sum_data_min")

# best_network is a 1-based index into this tuple: 1 for 4G, 2 for 3G, 3 for 2G.
NETWORKS_NEWEST_FIRST = tuple(reversed(SERVICE_SCORES))


@dataclass(frozen=True)
class FeatureInputs:
    """Prepared snapshots for the selected splits, all parsed usage, and the monthly KPI lookup.

    ``days`` holds session totals for days with calls, or None if session features are disabled.
    """

    splits: Sequence[str]
    snapshots: DataFrame
    usage: DataFrame
    kpis: DataFrame
    days: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        input_dir: str,
        splits: Sequence[str] = SPLITS,
        columns: Sequence[str] = SNAPSHOT_COLUMNS,
        kpis: DataFrame | None = None,
        with_sessions: bool = False,
    ) -> FeatureInputs:
        """Prepare the inputs concurrently. Pass ``kpis`` to reuse a stored lookup."""
        steps = (
            lambda: prepare_snapshots(spark, input_dir, splits, columns),
            lambda: read_usage(spark, input_dir),
            lambda: (
                materialize(monthly_kpis(spark, input_dir)) if kpis is None else kpis
            ),
            lambda: call_day_totals(spark, input_dir) if with_sessions else None,
        )
        return cls(splits, *run_concurrently(spark, steps))

    @property
    def layout(self) -> MatrixLayout:
        """The column layout of the matrix built from these inputs."""
        return STANDARD_LAYOUT if self.days is None else SESSION_LAYOUT

    @cached_property
    def hot_usage(self) -> HotKeys:
        """The hot keys for all usage joins, detected in a single pass over the join key columns."""
        session_join_keys = [] if self.days is None else [(SUBSCRIBER, CELL, MONTH)]
        return HotKeys(self.usage, _BY_SUBSCRIBER, _BY_CELL, *session_join_keys)


def read_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse all usage, renaming its month column to match the snapshots."""
    return parse_usage(read_table(spark, input_dir, USAGE), MONTH)


def join_usage(inputs: FeatureInputs, how: str) -> DataFrame:
    """Join subscriber-months to their usage rows, adding the month's ``n_snapshots`` to each."""
    snapshot_counts = aggregate(
        inputs.snapshots, MONTH_KEY, {"n_snapshots": "count(1)"}
    )
    usage = with_columns(inputs.usage, {"has_usage": "true"})
    return join_one_to_many(
        snapshot_counts, usage, _BY_SUBSCRIBER, how, inputs.hot_usage
    )


def join_cell_kpis(inputs: FeatureInputs, usage: DataFrame, how: str) -> DataFrame:
    """Join rows derived from ``inputs.usage`` to the KPI lookup on cell and month."""
    kpis = with_columns(inputs.kpis, {"has_kpis": "true"}).withColumnRenamed(
        REPORT_MONTH, MONTH
    )
    return join_lookup(usage, kpis, _BY_CELL, how, inputs.hot_usage)


def with_cell_features(df: DataFrame) -> DataFrame:
    """Add ``data_speed`` and ``best_network``. Expects non-null usage and KPI columns."""
    features = {"data_speed": DATA_SPEED, "best_network": argmax(NETWORKS_NEWEST_FIRST)}
    return with_columns(df, features)


def build_cell_rows(
    inputs: FeatureInputs, fill_values: Mapping[str, float] | None = None
) -> DataFrame:
    """Build the usage and KPI rows to join to each split's snapshots on subscriber-month.

    Rows flagged ``is_counted`` have no missing measures. The rest are training rows without KPIs,
    used only by the coverage report. ``fill_values`` overrides the per-split medians.
    """
    if list(inputs.splits) == [TRAIN] and inputs.days is None:
        # No weighted medians are needed, so usage can be aggregated before joining the snapshots.
        usage = with_columns(inputs.usage, {SPLIT: literal(TRAIN), "has_usage": "true"})
    else:
        usage = join_usage(inputs, "left" if TEST in inputs.splits else "inner")
    if inputs.days is not None:
        usage = join_call_days(usage, inputs.days, MONTH, inputs.hot_usage)
    if len(inputs.splits) > 1:
        usage = materialize(usage, SPLIT)
    split_dfs = (
        _build_split_cell_rows(inputs, usage, split, fill_values)
        for split in inputs.splits
    )
    return with_cell_features(union_all(split_dfs))


def training_medians(inputs: FeatureInputs) -> dict[str, float]:
    """Compute the weighted median of each usage and KPI column over complete rows, or 0 if none."""
    complete_rows = materialize(
        join_cell_kpis(inputs, join_usage(inputs, "inner"), "inner")
    )
    return compute_median_fills(
        complete_rows, CELL_MEASURES, weight="n_snapshots", default=0.0
    )


def subscriber_cell_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the detail table for both matrices: one row per snapshot-usage pair in a month."""
    inputs = FeatureInputs.prepare(spark, input_dir, columns=[INTERNET_TYPE, *CHARGES])
    # A split with no valid dates has null months. Coalesce the join key so its imputed rows match.
    null_safe_month = {MONTH: f"coalesce({MONTH}, 0)"}
    snapshots = with_columns(inputs.snapshots, {**null_safe_month, "costs": COSTS})
    cell_rows = with_columns(
        build_cell_rows(inputs).filter("is_counted"), null_safe_month
    )
    joined = join_many_to_many(snapshots, cell_rows, MONTH_KEY)
    return project(
        with_columns(joined, {MONTH: f"nullif({MONTH}, 0)"}),
        [*MONTH_KEY, CELL, LABEL, INTERNET_TYPE, *CELL_MEASURES, "costs", "data_speed"],
        {
            "best_network": "best_network",
            "bad_internet": argmax_flag(INTERNET_TYPE, "best_network"),
        },
    )


def _build_split_cell_rows(
    inputs: FeatureInputs,
    usage: DataFrame,
    split: str,
    fill_values: Mapping[str, float] | None,
) -> DataFrame:
    """Join one split's usage to the KPIs and impute nulls, weighting medians by snapshot count."""
    joined = join_cell_kpis(inputs, usage.filter(f"{SPLIT} = {literal(split)}"), "left")
    flagged = with_columns(
        joined, {"is_counted": "true" if split == TEST else "has_kpis IS NOT NULL"}
    )
    impute_cols = (
        inputs.layout.cell_measures if split == TEST else inputs.layout.session_measures
    )
    if not impute_cols:
        return flagged
    if fill_values is not None:
        return fill_constant(flagged, fill_values)
    weighted = materialize(
        with_columns(flagged, {"weight": "if(is_counted, n_snapshots, 0)"})
    )
    return fill_median(weighted, impute_cols, weight="weight", default=0.0)
