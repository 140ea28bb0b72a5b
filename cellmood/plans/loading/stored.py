"""Build the feature matrices from ingested tables, without rereading the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CELL,
    LABEL,
    MONTH,
    SNAPSHOT_MEASURES,
    SPLIT,
    SPLITS,
    SUBSCRIBER,
    USAGE_MEASURES,
)
from cellmood.functions.dates import COMPACT_DATE
from cellmood.operators.cleaning import parse_numbers
from cellmood.operators.frames import project
from cellmood.operators.joins import join_one_to_many
from cellmood.operators.splits import DEFAULT_SEED, union_splits
from cellmood.plans.features.cell_kpis import kpi_table
from cellmood.plans.features.cell_rows import FeatureInputs
from cellmood.plans.features.snapshots import SNAPSHOT_COLUMNS, with_date_fields
from cellmood.plans.features.train_test import save_matrices
from cellmood.plans.loading.ingest import load_typed_table
from cellmood.sources.storage import materialize
from cellmood.sources.tables import SNAPSHOTS, SURVEYS, USAGE

# Format dates as yyyyMMdd, which is canonical and sorts chronologically. 2000 is a leap year.
_COMPACT_DATES = {
    "contact_date": "string(20000000 + contact_date_month * 100 + contact_date_day)",
    "snap_date": "string(snap_date_year * 10000 + snap_date_month * 100 + snap_date_day)",
}


def load_feature_inputs(spark: SparkSession, stored_dir: str) -> FeatureInputs:
    """Load the feature build inputs from the ingested tables and the merged KPI lookup.

    Missing dates are imputed with the mode of their split, using the earliest date on ties. Fails
    before any processing if an input is missing or incomplete.
    """
    surveys = {
        split: load_typed_table(spark, stored_dir, SURVEYS[split]) for split in SPLITS
    }
    snapshots, usage = (
        load_typed_table(spark, stored_dir, t) for t in (SNAPSHOTS, USAGE)
    )
    kpis = kpi_table(spark, stored_dir).read().drop("n_reports")

    joined = join_one_to_many(union_splits(surveys), snapshots, [SUBSCRIBER])
    snapshot_rows = project(
        joined, [SPLIT, SUBSCRIBER, LABEL, *SNAPSHOT_COLUMNS], _COMPACT_DATES
    )
    snapshot_rows = materialize(parse_numbers(snapshot_rows, SNAPSHOT_MEASURES, fill=0))
    usage = project(
        usage, [SUBSCRIBER, CELL, *USAGE_MEASURES], {MONTH: f"{USAGE.date}_month"}
    )
    return FeatureInputs(
        SPLITS,
        with_date_fields(snapshot_rows, dict.fromkeys(_COMPACT_DATES, COMPACT_DATE)),
        parse_numbers(usage, USAGE_MEASURES, fill=0),
        materialize(kpis),
    )


def build_from_stored_tables(
    spark: SparkSession,
    stored_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and save both matrices using only the validated tables and the merged KPI lookup.

    ``stored_dir`` is the output of ``ingest_raw_exports`` and ``upsert_cell_kpis``. Quarantined
    rows are excluded; otherwise the behavior matches ``build_train_test``.
    """
    inputs = load_feature_inputs(spark, stored_dir)
    matrices = save_matrices(inputs, output_dir, seed)
    return inputs.layout.pack(matrices.rows, before=[SPLIT])
