"""Exact data quality checks on the raw tables, to run before relying on a feature build."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    REPORT_MONTH,
    SNAPSHOT_MEASURES,
    SPLIT,
    SPLITS,
    SUBSCRIBER,
    TRAIN,
)
from cellmood.concurrency import run_concurrently
from cellmood.functions.expressions import lookup_by_index, literal
from cellmood.functions.numbers import is_number
from cellmood.operators import profiling
from cellmood.operators.cleaning import fill_constant, parse_numbers
from cellmood.operators.frames import (
    aggregate,
    map_positions_to_names,
    project,
    unpivot_columns,
    union_tagged,
    with_columns,
)
from cellmood.operators.medians import exact_medians
from cellmood.operators.rollups import entity_period_rollup
from cellmood.operators.splits import separate_splits
from cellmood.plans.features.cell_kpis import with_report_dates
from cellmood.plans.inputs import join_snapshots, parse_usage
from cellmood.sources.storage import materialize
from cellmood.sources.tables import (
    CELL_REPORTS,
    RAW_TABLES,
    SNAPSHOTS,
    USAGE,
    read_table,
)

# The date fields that, together with the id columns, form each table's expected unique key.
_KEY_FIELDS = {SNAPSHOTS: ("month",), USAGE: ("month",), CELL_REPORTS: ("month", "day")}


def profile_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every raw column: type, row count, and populated, distinct and unparseable counts."""
    profiles = {
        table.name: profiling.profile_columns(
            read_table(spark, input_dir, table),
            {
                table.date: table.date_format.is_readable,
                **dict.fromkeys(table.numbers, is_number),
            },
        )
        for table in RAW_TABLES
    }
    return union_tagged(profiles, "table_name")


def repeated_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the duplicate and conflicting keys that would fan out joins and inflate sums."""
    audits = {}
    for table, fields in _KEY_FIELDS.items():
        key_exprs = {name: name for name in table.ids}
        key_exprs.update(
            {field: table.date_format.read(field, table.date) for field in fields}
        )
        audits[table.name] = profiling.audit_key(
            read_table(spark, input_dir, table), key_exprs
        )
    return union_tagged(audits, "table_name")


def usage_without_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the cell-months with usage but no KPIs, which training drops and scoring imputes."""
    sum_cols = ("sum_minutes", "sum_data_mb")
    counts = {"n_rows": "count(1)", "n_subscribers": f"count(DISTINCT {SUBSCRIBER})"}
    usage = parse_usage(read_table(spark, input_dir, USAGE))
    cell_usage = entity_period_rollup(
        usage, [CELL, USAGE.date], sums=sum_cols, others=counts
    )

    reports = with_report_dates(read_table(spark, input_dir, CELL_REPORTS))
    kpi_months = aggregate(
        reports, [CELL], {"months": f"bit_or(shiftleft(1, {REPORT_MONTH}))"}
    )
    unmatched = cell_usage.join(kpi_months, CELL, "left").filter(
        f"getbit(coalesce(months, 0), {USAGE.date}) = 0"
    )
    return project(
        unmatched,
        [CELL, USAGE.date, *counts, *sum_cols],
        {"never_reports": "months IS NULL"},
    )


def train_test_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each snapshot measure between train and test to detect distribution shift."""
    joined = project(
        join_snapshots(spark, input_dir, how="inner"), [SPLIT, *SNAPSHOT_MEASURES]
    )
    measures = materialize(parse_numbers(joined, SNAPSHOT_MEASURES))
    filled = separate_splits(
        fill_constant(measures, dict.fromkeys(SNAPSHOT_MEASURES, 0.0)), SPLITS
    )
    median_jobs = (
        partial(exact_medians, filled[split], SNAPSHOT_MEASURES) for split in SPLITS
    )
    return _compare_splits(
        measures, dict(zip(SPLITS, run_concurrently(spark, median_jobs)))
    )


def _compare_splits(
    measures: DataFrame, medians: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    value_expr = "coalesce(value, 0)"
    filters = {split: f"FILTER (WHERE {SPLIT} = {literal(split)})" for split in SPLITS}
    counts = {
        **{f"n_{split}": f"count(1) {filters[split]}" for split in SPLITS},
        **{
            f"missing_{s}": f"count(1) {filters[s]} - count(value) {filters[s]}"
            for s in SPLITS
        },
    }
    agg_exprs = {
        **counts,
        **{f"mean_{split}": f"avg({value_expr}) {filters[split]}" for split in SPLITS},
        **{
            f"median_{split}": f"double({lookup_by_index(medians[split].values(), 'position')})"
            for split in SPLITS
        },
        **{
            f"std_{split}": f"stddev_samp({value_expr}) {filters[split]}"
            for split in SPLITS
        },
        "train_varies": f"min({value_expr}) {filters[TRAIN]} < max({value_expr}) {filters[TRAIN]}",
    }
    unpivoted = unpivot_columns(measures, SNAPSHOT_MEASURES, [SPLIT])
    shift = (
        "CASE WHEN train_varies THEN try_divide(mean_test - mean_train, std_train) END"
    )
    comparison = with_columns(
        aggregate(unpivoted, ["position"], agg_exprs), {"mean_shift": shift}
    )
    return map_positions_to_names(
        comparison.drop("train_varies"), SNAPSHOT_MEASURES, counts
    )
