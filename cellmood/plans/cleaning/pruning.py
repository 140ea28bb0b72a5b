"""Jobs that drop constant or incomplete snapshot columns and report which were dropped."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import LABEL, SNAPSHOT_MEASURES, SPLIT, SPLITS
from cellmood.operators import pruning
from cellmood.operators.cleaning import parse_numbers
from cellmood.operators.frames import project
from cellmood.plans.features.snapshots import SNAPSHOT_COLUMNS
from cellmood.plans.inputs import join_snapshots, read_numbers
from cellmood.sources.storage import output_path, write_table
from cellmood.sources.tables import SNAPSHOTS


def drop_constant_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned snapshots without their constant columns."""
    snapshots = read_numbers(spark, input_dir, SNAPSHOTS, fill=0)
    pruned, report = pruning.drop_constant_columns(snapshots, SNAPSHOT_COLUMNS)
    write_table(pruned, output_path(spark, output_dir, "informative_snapshots"))
    return report


def drop_incomplete_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each split's snapshots, dropping non-label columns that have nulls in either split."""
    columns = [LABEL, *SNAPSHOT_COLUMNS]
    parsed = parse_numbers(
        join_snapshots(spark, input_dir, how="inner"), SNAPSHOT_MEASURES
    )
    snapshots = project(parsed, [SPLIT, *SNAPSHOTS.row_key, *columns])
    pruned, report = pruning.drop_incomplete_columns(
        snapshots, columns, SPLITS, spare=[LABEL]
    )
    write_table(pruned, output_path(spark, output_dir, "complete_snapshots"), SPLIT)
    return report
