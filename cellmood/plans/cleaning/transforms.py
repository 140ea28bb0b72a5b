"""Jobs that fit and apply category encoding and scaling to the snapshots."""

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import CATEGORICAL_COLUMNS, SNAPSHOT_MEASURES, TEST, TRAIN
from cellmood.concurrency import run_concurrently
from cellmood.operators.cleaning import parse_numbers
from cellmood.operators.encoding import CategoryCodes, label_encode
from cellmood.operators.frames import project
from cellmood.operators.scaling import Scaling, zscore
from cellmood.plans.inputs import join_snapshots, read_numbers
from cellmood.sources.storage import (
    MANIFEST,
    join_path,
    latest_output_path,
    new_folder,
    output_path,
    write_manifest,
)
from cellmood.sources.tables import SNAPSHOTS, read_table

CLEANING_OUTPUT = "cleaning"


def zscore_snapshot_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing snapshot measures with 0, then scale to mean 0 and standard deviation 1."""
    scaled = zscore(
        read_numbers(spark, input_dir, SNAPSHOTS, fill=0), SNAPSHOT_MEASURES
    )
    return project(scaled, [*SNAPSHOTS.row_key, *SNAPSHOT_MEASURES])


def encode_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode categorical columns in lexicographic order, imputing nulls with the median."""
    snapshots = project(
        read_table(spark, input_dir, SNAPSHOTS),
        [*SNAPSHOTS.row_key, *CATEGORICAL_COLUMNS],
    )
    encoded, _ = label_encode(snapshots, CATEGORICAL_COLUMNS)
    return encoded


def fit_and_save_transforms(snapshots: DataFrame, output_dir: str) -> None:
    """Fit the category encoder and scaler on raw snapshots, and save both."""
    spark = snapshots.sparkSession
    path = output_path(spark, output_dir, CLEANING_OUTPUT)
    parsed = parse_numbers(snapshots, SNAPSHOT_MEASURES, fill=0)
    steps = (
        lambda: CategoryCodes.fit(parsed, CATEGORICAL_COLUMNS).save(
            join_path(path, "codes")
        ),
        lambda: Scaling.fit(parsed, SNAPSHOT_MEASURES).save(join_path(path, "scaling")),
    )
    run_concurrently(spark, steps)
    write_manifest(
        spark, path, {"codes": CATEGORICAL_COLUMNS, "scaling": SNAPSHOT_MEASURES}
    )


def apply_saved_transforms(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Apply the transforms saved by :func:`fit_and_save_transforms` row-wise to raw snapshots."""
    spark = snapshots.sparkSession
    path = latest_output_path(spark, output_dir, CLEANING_OUTPUT, MANIFEST)
    parsed = parse_numbers(snapshots, SNAPSHOT_MEASURES, fill=0)
    encoded = CategoryCodes.load(spark, join_path(path, "codes")).apply(parsed)
    return Scaling.load(spark, join_path(path, "scaling")).apply(encoded)


def apply_saved_cleaning(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the encoder and scaler on the training split, save them, and transform the test split."""
    output_dir = output_dir or new_folder(spark, CLEANING_OUTPUT)
    fit_and_save_transforms(
        join_snapshots(spark, input_dir, [TRAIN], "inner"), output_dir
    )
    cleaned = apply_saved_transforms(
        join_snapshots(spark, input_dir, [TEST], "inner"), output_dir
    )
    return project(cleaned, SNAPSHOTS.schema.names)
