"""Holdout splits, fold assignment and upsampling of the labelled subscriber-month keys."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import LABEL, MONTH, SUBSCRIBER
from cellmood.operators import sampling, splits
from cellmood.operators.frames import aggregate, project
from cellmood.plans.inputs import read_labels
from cellmood.sources.storage import materialize
from cellmood.sources.tables import SNAPSHOTS, read_table

ROW_KEY = (SUBSCRIBER, MONTH)


def labelled_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct months in which each labelled subscriber has a dated snapshot.

    Each subscriber's months are aggregated into a bitmask, so deduplication and the label join
    share one shuffle.
    """
    month_bitmask = {"months": f"bit_or(shiftleft(1, {SNAPSHOTS.month}))"}
    subscribers = aggregate(
        read_table(spark, input_dir, SNAPSHOTS), [SUBSCRIBER], month_bitmask
    )
    labelled = subscribers.join(read_labels(spark, input_dir), SUBSCRIBER)
    month_expr = "explode(filter(sequence(1, 12), month -> getbit(months, month) = 1))"
    return project(labelled, [SUBSCRIBER], {MONTH: month_expr, LABEL: LABEL})


def ordered_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number the labelled subscriber-months in subscriber order and hold out the last 20%."""
    return splits.assign_ordered_holdout(labelled_months(spark, input_dir), ROW_KEY)


def assign_folds(
    spark: SparkSession, input_dir: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the non-holdout rows to five reproducible folds of exact sizes."""
    return splits.assign_folds(
        ordered_holdout(spark, input_dir).drop("row_no"), ROW_KEY, seed
    )


def assign_subscriber_folds(
    spark: SparkSession, input_dir: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Assign five reproducible folds, keeping each subscriber's months in the same fold."""
    return splits.assign_group_folds(
        labelled_months(spark, input_dir), [SUBSCRIBER], seed
    )


def upsample_minority(
    spark: SparkSession, input_dir: str, seed: int = sampling.UPSAMPLING_SEED
) -> DataFrame:
    """Sample dissatisfied subscriber-months with replacement until the classes are balanced."""
    months = materialize(labelled_months(spark, input_dir))
    return sampling.upsample_minority(months, ROW_KEY, LABEL, seed)
