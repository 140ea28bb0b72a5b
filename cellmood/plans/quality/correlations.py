"""Pairwise correlations for identifying redundant columns."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CATEGORICAL_COLUMNS,
    DAILY_KPIS,
    LABEL,
    SNAPSHOT_MEASURES,
    TRAIN,
)
from cellmood.operators.cleaning import parse_numbers
from cellmood.operators.correlation import correlation_matrix
from cellmood.plans.features.layout import STANDARD_LAYOUT
from cellmood.plans.features.matrix import train_matrix
from cellmood.plans.inputs import join_snapshots, read_numbers
from cellmood.sources.tables import CELL_REPORTS


def snapshot_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute correlations among the training snapshots' label, category codes and measures."""
    snapshots = parse_numbers(
        join_snapshots(spark, input_dir, [TRAIN]), SNAPSHOT_MEASURES, fill=0
    )
    return correlation_matrix(
        snapshots, [LABEL, *CATEGORICAL_COLUMNS, *SNAPSHOT_MEASURES]
    )


def kpi_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute correlations among the 42 sparse daily KPIs, using pairwise-complete reports."""
    return correlation_matrix(read_numbers(spark, input_dir, CELL_REPORTS), DAILY_KPIS)


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute correlations among the label and all features of the training matrix."""
    return correlation_matrix(
        train_matrix(spark, input_dir), [LABEL, *STANDARD_LAYOUT.features]
    )
