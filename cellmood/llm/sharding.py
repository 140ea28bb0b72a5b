"""Shuffle a table into training shards in two passes, using only built-in Spark functions.

The first pass partitions rows by a seeded hash into buckets that fit in task memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation
of the table (Rao, 1961; Sandelius, 1962), which is split into shards with equal row counts.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from cellmood.functions.expressions import lookup_by_index, quote
from cellmood.sources.storage import materialize, escape_glob

BUCKET_BYTES = 32 << 20
PLACEMENT_COLUMNS = ("shard", "slot")

# Per-field overhead in a Spark row, rounded up.
_FIELD_BYTES = 16

# Duplicate rows are regenerated in chunks of this size, which are distributed across tasks.
_COPIES_PER_RUN = 1_024

# Sort a bucket's entries deterministically, regardless of arrival order.
_SORTED_ENTRIES_EXPR = """array_sort(entries, (a, b) -> CASE
    WHEN a.draw != b.draw THEN if(a.draw < b.draw, -1, 1)
    WHEN to_json(a) = to_json(b) THEN 0
    ELSE if(to_json(a) < to_json(b), -1, 1) END)"""


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. The order depends on the rows and arguments, not on the
    input partitioning, so task retries are deterministic. Rows are bucketed by the id column
    ``key``, so duplicate texts or a dominant source cause no skew. Rows cross the network once.

    Any column may be null, and each duplicate row gets its own slot. Hot keys that would overflow
    a bucket, including null, are salted per row, even if all their rows are identical. Existing
    ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    df = df.drop(*PLACEMENT_COLUMNS)
    hashed_df = df.select(
        F.xxhash64(quote(key), F.lit(seed)).alias("draw"),
        F.struct(*map(quote, df.columns)).alias("record"),
        F.expr(" + ".join(map(_estimate_bytes, df.schema))).alias("n_bytes"),
    )
    sizes_df = materialize(hashed_df.drop("record"))
    total_bytes = sizes_df.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
    n_buckets = max(n_shards, math.ceil(total_bytes / bucket_bytes))

    salted_df = _salt_hot_keys(
        hashed_df.drop("n_bytes"), sizes_df, n_buckets, bucket_bytes
    )
    bucketed_df = salted_df.withColumn(
        "bucket", F.pmod("draw", F.lit(n_buckets)).cast("int")
    )
    counts = dict(bucketed_df.groupBy("bucket").count().collect())
    *offsets, n_rows = accumulate(
        (counts.get(index, 0) for index in range(n_buckets)), initial=0
    )

    # Spark seeds shuffle() per partition using the partition id, which here equals the bucket id.
    shuffled_df = (
        bucketed_df.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("draw", "record")).alias("entries"))
        .select(
            "bucket",
            F.posexplode(F.shuffle(F.expr(_SORTED_ENTRIES_EXPR), seed * n_buckets)),
        )
        .selectExpr(
            "col.record",
            f"bigint({lookup_by_index(offsets, 'bucket')}) + pos AS position",
        )
    )
    shard = f"position * {n_shards} DIV {max(n_rows, 1)}"
    shard_offset = f"(({shard}) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    return shuffled_df.selectExpr(
        "record.*", f"int({shard}) AS shard", f"position - {shard_offset} AS slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to the new directory ``path``, partitioned by ``shard``, and read them back.

    Each file contains a contiguous, sorted range of slots.
    """
    sorted_df = sharded_df.sortWithinPartitions(*PLACEMENT_COLUMNS)
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    stored_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        escape_glob(path)
    )
    return stored_df.select(*map(quote, sharded_df.columns))


def _salt_hot_keys(
    hashed_df: DataFrame, sizes_df: DataFrame, n_buckets: int, bucket_bytes: int
) -> DataFrame:
    """Assign per-row hashes to rows whose trial bucket exceeds twice ``bucket_bytes``.

    The trial bucketing uses a separate hash, so unsalted rows still spread over all final buckets.
    """
    trial_bucket = F.pmod(F.xxhash64("draw"), F.lit(n_buckets))
    bucket_sizes_df = sizes_df.groupBy(trial_bucket).agg(
        F.sum("n_bytes").alias("n_bytes")
    )
    skewed_buckets = dict(
        bucket_sizes_df.filter(F.col("n_bytes") > 2 * bucket_bytes).collect()
    )
    if not skewed_buckets:
        return hashed_df
    is_hot = trial_bucket.isin(list(skewed_buckets))
    n_tasks = math.ceil(sum(skewed_buckets.values()) / bucket_bytes)
    return hashed_df.filter(~is_hot).unionByName(
        _assign_row_hashes(hashed_df.filter(is_hot), n_tasks)
    )


def _assign_row_hashes(hashed_df: DataFrame, n_tasks: int) -> DataFrame:
    """Rehash rows by content and copy number. Duplicates are counted map-side, then regenerated."""
    # JSON delimits the fields; the cast preserves what JSON loses: microseconds and invalid UTF-8.
    content_hash = F.expr("sha2(concat(to_json(record), string(record)), 256)").alias(
        "content"
    )
    counts_df = hashed_df.groupBy("draw", content_hash).agg(
        F.first("record").alias("record"), F.count("*").alias("n_copies")
    )
    chunks_df = materialize(counts_df).selectExpr(
        "*", f"explode(sequence(0, n_copies - 1, {_COPIES_PER_RUN}L)) AS start"
    )
    copies_df = chunks_df.repartition(n_tasks, "content", "start").selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_COPIES_PER_RUN}, n_copies) - 1)) AS copy_no",
    )
    return copies_df.select(
        F.xxhash64("draw", "content", "copy_no").alias("draw"), "record"
    )


def _estimate_bytes(field: StructField) -> str:
    """Build a SQL expression that estimates a field's in-memory size in bytes."""
    column = quote(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"bigint(coalesce(octet_length({column}), 0)) + {_FIELD_BYTES}"
    if isinstance(field.dataType, AtomicType):
        return f"bigint({_FIELD_BYTES})"
    return f"2 * bigint(coalesce(octet_length(string({column})), 0)) + {_FIELD_BYTES}"
