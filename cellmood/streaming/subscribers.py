"""Stream snapshots and feature rows into per-subscriber running statistics and mean scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cellmood.columns import MONETARY_MEASURES, SUBSCRIBER
from cellmood.functions.expressions import explode_records
from cellmood.models.vectors import FeatureSpace
from cellmood.operators.cleaning import parse_numbers
from cellmood.operators.entity_stats import aggregate_stats, unpack_stats
from cellmood.operators.frames import aggregate, project, unpivot_columns, union_all
from cellmood.plans.modeling.scoring import load_scoring_model, score_subscribers
from cellmood.sources.delimited import FILE_STREAM_OPTIONS
from cellmood.sources.keyed_table import KeyedTable
from cellmood.sources.storage import join_path
from cellmood.sources.tables import SNAPSHOTS, stream_export
from cellmood.streaming.sinks import start_upsert_stream

FEATURE_ROWS_FOLDER = "feature_rows"


def start_subscriber_stats(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain six statistics per subscriber and monetary measure, including the exact mode.

    State holds one small row per subscriber, measure and distinct value, plus a rollup row with a
    null ``candidate`` covering all values, so row size does not grow with a subscriber's history.
    """
    snapshots = parse_numbers(
        stream_export(spark, landing_dir, SNAPSHOTS), MONETARY_MEASURES, fill=0
    )
    unpivoted = unpivot_columns(snapshots, MONETARY_MEASURES, [SUBSCRIBER])
    exploded = unpivoted.selectExpr(
        "*", explode_records([{"candidate": "value"}, {"candidate": "NULL"}])
    )
    aggregates = aggregate(
        exploded,
        [SUBSCRIBER, "position", "candidate"],
        {
            "n": "count(1)",
            "total": "sum(value)",
            "low": "min(value)",
            "high": "max(value)",
        },
    )
    table = _stats_table(spark, output_dir)
    return [
        start_upsert_stream(
            aggregates, table, interval, partial(_compute_updated_stats, table)
        )
    ]


def read_subscriber_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current statistics for each subscriber."""
    return unpack_stats(
        _stats_table(spark, output_dir).read(), SUBSCRIBER, MONETARY_MEASURES
    )


def feature_row_schema(space: FeatureSpace) -> StructType:
    """Return the Parquet schema for scoring input: subscriber id and one double per feature."""
    features = (StructField(name, DoubleType()) for name in space.names)
    return StructType([StructField(SUBSCRIBER, LongType()), *features])


def start_subscriber_scores(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Score the rows arriving in ``feature_rows/`` and upsert each subscriber's mean score.

    Uses the model that ``save_scoring_model`` wrote to ``output_dir``; it is never retrained.
    """
    model = load_scoring_model(spark, output_dir)
    reader = spark.readStream.schema(feature_row_schema(model.space)).options(
        **FILE_STREAM_OPTIONS
    )
    features = reader.parquet(join_path(landing_dir, FEATURE_ROWS_FOLDER))
    scores = score_subscribers(model, features)
    return [start_upsert_stream(scores, _scores_table(spark, output_dir), interval)]


def read_subscriber_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current mean score for each subscriber."""
    return _scores_table(spark, output_dir).read()


def _compute_updated_stats(table: KeyedTable, changed: DataFrame) -> DataFrame:
    """Recompute statistics for the subscribers updated in a micro-batch.

    Counts only increase, so the new mode is either the stored mode or a value whose count changed.
    """
    aggregates = changed
    if not table.is_empty():
        updated_keys = project(changed, [SUBSCRIBER]).distinct()
        stored_stats = table.read().join(updated_keys, SUBSCRIBER, "left_semi")
        stored_modes = project(
            stored_stats.selectExpr(SUBSCRIBER, "inline(figures)"),
            [SUBSCRIBER, "position"],
            {"candidate": "mode", "n": "n_mode"},
        )
        aggregates = union_all([changed, stored_modes])
    rollup_filter = "FILTER (WHERE candidate IS NULL)"
    value_filter = "FILTER (WHERE candidate IS NOT NULL)"
    agg_exprs = {
        "count": f"max(n) {rollup_filter}",
        "mean": f"max(total / n) {rollup_filter}",
        "max": f"max(high) {rollup_filter}",
        "min": f"max(low) {rollup_filter}",
        "sum": f"max(total) {rollup_filter}",
        "mode": f"min_by(candidate, (-n, candidate)) {value_filter}",
        "n_mode": f"max(n) {value_filter}",
    }
    return aggregate_stats(aggregates, SUBSCRIBER, agg_exprs)


def _stats_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, join_path(output_dir, "live_subscriber_stats"), (SUBSCRIBER,)
    )


def _scores_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, join_path(output_dir, "live_scores"), (SUBSCRIBER,))
