"""Build train and test matrices with a shared schema and categorical encoding."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CHARGES,
    CATEGORICAL_COLUMNS,
    CONTACT_DAY,
    SNAPSHOT_MEASURES,
    SPLIT,
    SUBSCRIBER,
)
from cellmood.concurrency import run_concurrently
from cellmood.functions.expressions import lookup_by_index
from cellmood.operators.encoding import label_encode
from cellmood.operators.entity_stats import attach_entity_stats, statistic_names
from cellmood.operators.frames import aggregate, project, unpivot_columns
from cellmood.operators.pruning import check_variety
from cellmood.operators.splits import DEFAULT_SEED
from cellmood.plans.features.cell_kpis import resolve_cell_kpis
from cellmood.plans.features.cell_rows import FeatureInputs
from cellmood.plans.features.monthly import (
    build_monthly_aggregates,
    build_monthly_features,
)
from cellmood.sources.matrices import ColumnRoles, Matrices
from cellmood.sources.storage import (
    MANIFEST,
    latest_output_path,
    materialize,
    output_path,
)

MATRICES_OUTPUT = "matrices"


def build_encoded_matrices(inputs: FeatureInputs, seed: int = DEFAULT_SEED) -> Matrices:
    """Build both matrices with all columns, label-encoding categories across the combined splits."""
    monthly_features = build_monthly_features(
        build_monthly_aggregates(inputs), inputs.layout
    )
    encoded, category_sizes = label_encode(
        materialize(monthly_features), CATEGORICAL_COLUMNS
    )
    features = attach_entity_stats(
        encoded, [SPLIT, SUBSCRIBER], inputs.layout.described
    )
    return Matrices(features, ColumnRoles(inputs.layout.roles, category_sizes, seed))


def find_columns_to_drop(snapshots: DataFrame) -> set[str]:
    """Return measures that are constant in either split, their statistics, and features with nulls.

    Charge columns are always kept because ``costs`` is derived from them. Only the contact day can
    be null, which happens when a split has no valid contact dates.
    """
    measures = [name for name in SNAPSHOT_MEASURES if name not in CHARGES]
    column_checks = check_variety(
        snapshots, [*measures, CONTACT_DAY], [SPLIT]
    ).collect()
    constant_cols = {row.column_name for row in column_checks if not row.kept} - {
        CONTACT_DAY
    }
    cols_with_nulls = {row.column_name for row in column_checks if row.has_null}
    return constant_cols | set(statistic_names(constant_cols)) | cols_with_nulls


def save_matrices(inputs: FeatureInputs, output_dir: str | None, seed: int) -> Matrices:
    """Save both matrices without constant or incomplete columns, and return them with all columns.

    The returned matrices recompute their statistics from the materialized monthly features, which
    is cheaper than materializing the statistics.
    """
    spark = inputs.snapshots.sparkSession
    matrices, drop_cols = run_concurrently(
        spark,
        (
            lambda: build_encoded_matrices(inputs, seed),
            lambda: find_columns_to_drop(inputs.snapshots),
        ),
    )
    matrices.without(drop_cols).save(output_path(spark, output_dir, MATRICES_OUTPUT))
    return matrices


def load_matrices(spark: SparkSession, output_dir: str) -> Matrices:
    """Load the latest matrices written by :func:`save_matrices`."""
    return Matrices.load(
        spark, latest_output_path(spark, output_dir, MATRICES_OUTPUT, MANIFEST)
    )


def build_train_test(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    kpis_dir: str | None = None,
) -> DataFrame:
    """Build and save train and test matrices from the raw tables, returning all rows in packed form."""
    inputs = FeatureInputs.prepare(
        spark, input_dir, kpis=resolve_cell_kpis(spark, kpis_dir)
    )
    matrices = save_matrices(inputs, output_dir, seed)
    return inputs.layout.pack(matrices.rows, before=[SPLIT])


def describe_matrices(matrices: Matrices) -> DataFrame:
    """Return the role, row and non-null counts, min, max and mean of each non-ID column per split."""
    roles = {
        name: role for name, role in matrices.roles.role_of.items() if role != "id"
    }
    metrics = {
        "n_rows": "count(1)",
        "n_filled": "count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
    }
    unpivoted = unpivot_columns(matrices.rows, list(roles), [SPLIT])
    metadata_exprs = {
        "column_name": lookup_by_index(roles, "position"),
        "column_role": lookup_by_index(roles.values(), "position"),
    }
    stats = aggregate(unpivoted, [SPLIT, "position"], metrics)
    return project(stats, [SPLIT], metadata_exprs | {name: name for name in metrics})


def reload_saved_matrices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip both matrices through CSV and return summary statistics for the reloaded data."""
    path = output_path(spark, output_dir, "matrices_csv")
    build_encoded_matrices(FeatureInputs.prepare(spark, input_dir)).save(path, "csv")
    return describe_matrices(Matrices.load(spark, path))
