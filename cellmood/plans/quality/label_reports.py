"""Distribution of dissatisfied subscribers: overall, by category, by cell and by internet type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.columns import (
    CELL,
    CHARGES,
    CATEGORICAL_COLUMNS,
    LABEL,
    MONTH,
    SUBSCRIBER,
    TRAIN,
)
from cellmood.functions.expressions import lookup_by_index
from cellmood.operators.frames import aggregate, project, unpivot_columns
from cellmood.operators.joins import join_lookup
from cellmood.operators.ordering import add_row_numbers
from cellmood.plans.features.cell_kpis import MEAN_FAILURE_RATES, mean_failure_rates
from cellmood.plans.features.cell_rows import INTERNET_TYPE, FeatureInputs
from cellmood.plans.features.monthly import (
    PAIR_TOTALS,
    SNAPSHOT_AGGREGATES,
    aggregate_cell_rows,
)
from cellmood.plans.inputs import read_labelled_snapshots, read_labels
from cellmood.sources.tables import (
    CELL_REPORTS,
    SNAPSHOTS,
    TRAIN_SURVEY,
    USAGE,
    read_table,
)

# These aggregates expect one row per labelled subscriber in each group.
_DISSATISFACTION_AGGREGATES = {
    "n_subscribers": "count(1)",
    "n_dissatisfied": f"count_if({LABEL} = 1)",
    "dissatisfied_share": f"count_if({LABEL} = 1) / count(1)",
}


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the class balance across subscribers and across their snapshot rows."""
    snapshots = aggregate(
        read_table(spark, input_dir, SNAPSHOTS), [SUBSCRIBER], {"n": "count(1)"}
    )
    class_counts = aggregate(
        read_table(spark, input_dir, TRAIN_SURVEY).join(snapshots, SUBSCRIBER, "left"),
        [LABEL],
        {"n_subscribers": "count(1)", "n_snapshots": "coalesce(sum(n), 0)"},
    )
    # The unpartitioned windows are cheap because there is only one row per class.
    share_exprs = {
        "n_subscribers": "n_subscribers",
        "subscriber_share": "n_subscribers / sum(n_subscribers) OVER ()",
        "n_snapshots": "n_snapshots",
        "snapshot_share": "try_divide(n_snapshots, sum(n_snapshots) OVER ())",
    }
    return project(class_counts, [LABEL], share_exprs)


def csi_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the class balance for each value of the twelve categorical columns."""
    snapshots = read_labelled_snapshots(spark, input_dir)
    unpivoted = unpivot_columns(
        snapshots, CATEGORICAL_COLUMNS, [SUBSCRIBER, LABEL], as_type="int"
    )
    per_subscriber = aggregate(
        unpivoted, ["position", "value", SUBSCRIBER, LABEL], {"n": "count(1)"}
    )
    agg_exprs = {"n_rows": "sum(n)", **_DISSATISFACTION_AGGREGATES}
    return aggregate(per_subscriber, ["position", "value"], agg_exprs).selectExpr(
        f"{lookup_by_index(CATEGORICAL_COLUMNS, 'position')} AS column_name",
        "value AS code_value",
        *agg_exprs,
    )


def cell_csi_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank cells by dissatisfied subscriber count and include their mean failure rates."""
    usage = project(read_table(spark, input_dir, USAGE), USAGE.ids).filter(
        f"{CELL} IS NOT NULL"
    )
    subscribers = join_lookup(
        usage, read_labels(spark, input_dir), [SUBSCRIBER]
    ).distinct()
    rates = mean_failure_rates(read_table(spark, input_dir, CELL_REPORTS), [CELL])
    cells = aggregate(subscribers, [CELL], _DISSATISFACTION_AGGREGATES).join(
        rates, CELL, "left"
    )
    ranked, _ = add_row_numbers(
        cells, [F.desc("n_dissatisfied"), "n_subscribers", CELL], "rank_no"
    )
    return project(
        ranked, [CELL, "rank_no", *_DISSATISFACTION_AGGREGATES, *MEAN_FAILURE_RATES]
    )


def bad_internet_by_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the derived features of the two classes, by month and internet type.

    The metrics cover all (snapshot, cell row) pairs and are computed by pre-aggregating each side.
    """
    inputs = FeatureInputs.prepare(spark, input_dir, [TRAIN], [INTERNET_TYPE, *CHARGES])
    group_cols = [MONTH, INTERNET_TYPE, LABEL]
    snapshots = aggregate(
        inputs.snapshots, [SUBSCRIBER, *group_cols], SNAPSHOT_AGGREGATES
    )
    cells = aggregate_cell_rows(inputs).filter("n_cell_rows > 0")
    totals = project(
        snapshots.join(cells, [SUBSCRIBER, MONTH]),
        group_cols,
        {"n_pairs": "n_snapshots * n_cell_rows", **PAIR_TOTALS},
    )
    agg_exprs = {
        "n_rows": "sum(n_pairs)",
        "n_subscribers": "count(1)",
        "n_bad": "sum(bigint(bad_internet))",
        "bad_share": "sum(bad_internet) / sum(n_pairs)",
        "mean_data_speed": "sum(data_speed) / sum(n_pairs)",
        "mean_costs": "sum(costs) / sum(n_pairs)",
    }
    return aggregate(totals, group_cols, agg_exprs)
