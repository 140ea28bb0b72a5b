"""Join surveyed subscribers to their monthly snapshots and parse the measures and dates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import (
    CATEGORICAL_COLUMNS,
    LABEL,
    SNAPSHOT_MEASURES,
    SPLIT,
    SPLITS,
    SUBSCRIBER,
)
from cellmood.functions.dates import DateFormat
from cellmood.operators.cleaning import MONTH_AND_DAY, extract_date_parts, parse_numbers
from cellmood.operators.frames import project
from cellmood.operators.imputation import DateModes, fill_dates, compute_date_modes
from cellmood.plans.inputs import join_snapshots
from cellmood.sources.storage import materialize
from cellmood.sources.tables import SNAPSHOTS, TRAIN_SURVEY

SNAPSHOT_COLUMNS = (*CATEGORICAL_COLUMNS, *SNAPSHOT_MEASURES)
DATE_FORMATS = {table.date: table.date_format for table in (TRAIN_SURVEY, SNAPSHOTS)}

_SUBSCRIBER_COLUMNS = (SPLIT, SUBSCRIBER, LABEL)


def prepare_snapshots(
    spark: SparkSession,
    input_dir: str,
    splits: Sequence[str] = SPLITS,
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
) -> DataFrame:
    """Join each split's subscribers to their snapshots, with typed measures and date fields.

    Missing measures default to 0, and missing dates are imputed with the split's mode. Subscribers
    without snapshots get one placeholder row, imputed the same way, so they can still be scored.
    ``columns`` selects the categorical columns and measures to include.
    """
    return with_date_fields(join_raw_snapshots(spark, input_dir, splits, columns))


def join_raw_snapshots(
    spark: SparkSession,
    input_dir: str,
    splits: Sequence[str],
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
) -> DataFrame:
    """Materialize the join used by :func:`prepare_snapshots`, leaving dates as raw strings."""
    joined = join_snapshots(spark, input_dir, splits)
    projected = project(joined, [*_SUBSCRIBER_COLUMNS, *DATE_FORMATS, *columns])
    return materialize(parse_numbers(projected, SNAPSHOT_MEASURES, fill=0))


def with_date_fields(
    df: DataFrame,
    formats: Mapping[str, DateFormat] = DATE_FORMATS,
    date_modes: DateModes | None = None,
) -> DataFrame:
    """Split dates into month and day, imputing missing ones from ``date_modes`` or the split's mode."""
    imputed = fill_dates(
        df, formats, date_modes or compute_date_modes(df, formats, SPLIT), SPLIT
    )
    date_part_cols = [
        f"{date_col}_{part}" for date_col in formats for part in MONTH_AND_DAY
    ]
    other_cols = [
        name for name in df.columns if name not in (*_SUBSCRIBER_COLUMNS, *formats)
    ]
    parsed = extract_date_parts(imputed, formats, checked=True)
    return project(parsed, [*_SUBSCRIBER_COLUMNS, *date_part_cols, *other_cols])
