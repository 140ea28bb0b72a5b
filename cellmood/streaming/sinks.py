"""Exactly-once sinks: appends to a Parquet table, and upserts into a keyed table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellmood.session import with_defaults
from cellmood.sources.keyed_table import KeyedTable
from cellmood.sources.storage import (
    SUCCESS_MARKER,
    join_path,
    glob,
    latest_completed_path,
    next_version_path,
    escape_glob,
)


def start_append_stream(
    df: DataFrame, path: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log excludes uncommitted files."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, path, interval)


def start_batch_append_stream(
    df: DataFrame,
    path: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Transform each micro-batch and write the result idempotently to its own directory."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if latest_completed_path(batch.sparkSession, path, label=label) is None:
            transform(batch).write.parquet(
                next_version_path(batch.sparkSession, path, label)
            )

    return _start_query(
        df.sparkSession, df.writeStream.foreachBatch(write_batch), path, interval
    )


def read_batch_appends(spark: SparkSession, path: str) -> DataFrame:
    """Read all completed micro-batches written by :func:`start_batch_append_stream`."""
    markers = glob(spark, path, f"*/{SUCCESS_MARKER}")
    return spark.read.parquet(*(escape_glob(dirname(marker)) for marker in markers))


def start_upsert_stream(
    aggregates: DataFrame,
    table: KeyedTable,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert the groups of a streaming aggregation that each micro-batch updates.

    ``transform``, if given, converts the updated groups to table rows before the upsert.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has(label):
            # This replayed batch is already applied, but must run for Spark to commit its state.
            batch.write.save(format="noop", mode="append")
        elif transform:
            with _persisted(batch):
                table.upsert(transform(batch), label)
        else:
            table.upsert(batch, label)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_query(aggregates.sparkSession, writer, table.path, interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with with_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=join_path(path, "_checkpoint")
        )


@contextmanager
def _persisted(batch: DataFrame) -> Iterator[None]:
    """Eagerly persist a micro-batch so that repeated reads do not update the state store again."""
    batch.persist().count()
    try:
        yield
    finally:
        batch.unpersist()
