"""Merge incremental deliveries into the stored KPI lookup and training matrix.

Each table applies a delivery name at most once, so merges are idempotent and safe to retry at
any point.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.columns import CELL, MONTH, MONTHLY_KPIS, REPORT_MONTH, SUBSCRIBER, TRAIN
from cellmood.operators.entity_stats import attach_entity_stats
from cellmood.operators.frames import project, union_all
from cellmood.operators.rollups import entity_period_rollup
from cellmood.plans.features.cell_kpis import (
    CELL_MONTH_KEY,
    kpi_monthly_rollup,
    kpi_table,
    resolve_cell_kpis,
)
from cellmood.plans.features.cell_rows import FeatureInputs
from cellmood.plans.features.layout import STANDARD_LAYOUT
from cellmood.plans.features.monthly import (
    aggregate_cell_rows,
    aggregate_snapshots,
    build_monthly_features,
)
from cellmood.plans.inputs import filter_valid_cell_rows
from cellmood.sources.keyed_table import KeyedTable
from cellmood.sources.storage import join_path, materialize, output_path, write_table
from cellmood.sources.tables import CELL_REPORTS, read_table

logger = logging.getLogger(__name__)


def matrix_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the training matrix table that usage deliveries are upserted into."""
    return KeyedTable(
        spark, join_path(output_dir, "merged_train_features"), (SUBSCRIBER, MONTH)
    )


def merge_reports(reports: DataFrame, output_dir: str, delivery: str) -> None:
    """Merge raw daily reports into the stored totals for each cell and month.

    Only the affected months are read, and only the affected cell-months are written. Reports
    without a cell ID or a valid date are quarantined, because an imputed date would depend on how
    the reports were batched into deliveries.
    """
    table = kpi_table(reports.sparkSession, output_dir)
    if table.has(delivery):
        logger.info("Delivery %s of reports is merged already", delivery)
        return
    rejected = reports.filter(f"{CELL} IS NULL OR NOT {CELL_REPORTS.has_date}")
    write_table(
        rejected,
        output_path(table.spark, output_dir, f"quarantined_reports/{delivery}"),
    )

    totals = kpi_monthly_rollup(
        filter_valid_cell_rows(reports, CELL_REPORTS), {"n_reports": "count(1)"}
    )
    if not table.is_empty():
        totals = materialize(totals)
        affected_months = [
            row[0] for row in totals.select(REPORT_MONTH).distinct().collect()
        ]
        existing = table.read().filter(F.col(REPORT_MONTH).isin(affected_months))
        combined = union_all(
            [totals, existing.join(totals, list(CELL_MONTH_KEY), "left_semi")]
        )
        totals = entity_period_rollup(
            combined, CELL_MONTH_KEY, sums=[*MONTHLY_KPIS, "n_reports"]
        )
    table.upsert(totals, delivery)


def merged_cell_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the merged lookup with each row's ``change_kind`` for the latest delivery."""
    kpis = kpi_table(spark, output_dir).read_with_change_kind()
    return project(kpis, [*CELL_MONTH_KEY, "n_reports", "change_kind", *MONTHLY_KPIS])


def merge_usage(inputs: FeatureInputs, output_dir: str, delivery: str) -> None:
    """Merge a usage delivery by subscriber-month and refresh the affected subscribers' statistics.

    Each stored row keeps its running usage totals in ``tallies``. Deliveries add to these totals,
    so they can contain late-arriving rows for any month, and earlier usage is never rejoined.
    """
    table = matrix_table(inputs.usage.sparkSession, output_dir)
    if table.has(delivery):
        logger.info("Delivery %s of usage is merged already", delivery)
        return
    keys, snapshots, usage_totals = (
        list(table.keys),
        aggregate_snapshots(inputs),
        aggregate_cell_rows(inputs),
    )
    additive_cols = [name for name in usage_totals.columns if name not in keys]
    if not table.is_empty():
        incoming = materialize(
            usage_totals.filter("n_cell_rows > 0").join(snapshots, keys, "left_semi")
        )
        existing = (
            table.read()
            .select(*keys, "tallies.*")
            .join(incoming, SUBSCRIBER, "left_semi")
        )
        usage_totals = entity_period_rollup(
            union_all([incoming, existing]), keys, sums=additive_cols
        )
    state_exprs = {"tallies": f"struct({', '.join(additive_cols)})"}
    monthly_features = build_monthly_features(
        snapshots.join(usage_totals, keys), others=state_exprs
    )
    table.upsert(
        attach_entity_stats(monthly_features, [SUBSCRIBER], STANDARD_LAYOUT.described),
        delivery,
    )


def load_merged_train_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the merged matrix in packed form, with each row's ``change_kind`` for the latest delivery."""
    matrix = matrix_table(spark, output_dir).read_with_change_kind()
    return STANDARD_LAYOUT.pack(matrix, after=["change_kind"])


def upsert_cell_kpis(
    spark: SparkSession, input_dir: str, output_dir: str, delivery: str
) -> DataFrame:
    """Merge the daily reports in ``input_dir`` into the monthly lookup, once per delivery name."""
    merge_reports(read_table(spark, input_dir, CELL_REPORTS), output_dir, delivery)
    return merged_cell_kpis(spark, output_dir)


def refresh_train_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    delivery: str,
    kpis_dir: str | None = None,
) -> DataFrame:
    """Merge the usage in ``input_dir`` into the stored training matrix, once per delivery name.

    In addition to the new usage, ``input_dir`` must contain the full training survey and snapshots.
    It must also contain the cell reports unless ``kpis_dir`` provides the KPI lookup.
    """
    kpis = resolve_cell_kpis(spark, kpis_dir)
    merge_usage(
        FeatureInputs.prepare(spark, input_dir, [TRAIN], kpis=kpis),
        output_dir,
        delivery,
    )
    return load_merged_train_features(spark, output_dir)
