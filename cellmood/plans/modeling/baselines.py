"""Univariate baselines: how well each column separates the classes without a model."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import BASELINE_SCORE, LABEL, SNAPSHOT_MEASURES
from cellmood.operators import correlation, roc
from cellmood.operators.cleaning import parse_numbers
from cellmood.plans.features.layout import STANDARD_LAYOUT
from cellmood.plans.features.matrix import train_matrix
from cellmood.plans.inputs import read_labelled_snapshots


def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the baseline score over the labelled snapshots."""
    snapshots = parse_numbers(
        read_labelled_snapshots(spark, input_dir), [BASELINE_SCORE]
    )
    return roc.roc_curve(snapshots, BASELINE_SCORE, LABEL)


def roc_auc_by_measure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each snapshot measure as a score, filling nulls with 0."""
    snapshots = parse_numbers(
        read_labelled_snapshots(spark, input_dir), SNAPSHOT_MEASURES, fill=0
    )
    return roc.column_aucs(snapshots, SNAPSHOT_MEASURES, LABEL)


def approx_feature_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the ROC AUC of every feature in the training matrix, to within 0.01."""
    aucs = roc.approx_column_aucs(
        train_matrix(spark, input_dir), STANDARD_LAYOUT.features, LABEL
    )
    return aucs.withColumnsRenamed({"column_name": "feature", "auc": "approx_auc"})


def top_target_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ten training features with the highest signed correlation to the label."""
    matrix = train_matrix(spark, input_dir)
    return correlation.top_target_correlations(matrix, STANDARD_LAYOUT.features, LABEL)
