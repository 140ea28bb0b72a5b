"""Read the corpus tables and draw deterministic samples for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.sources.storage import join_path, materialize, escape_glob

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a folder of tables."""
    return spark.read.parquet(escape_glob(join_path(folder, f"{name}.parquet")))


def sample_texts(docs: DataFrame, df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``df`` by a hash of ``doc_id`` and join their ``text``.

    Ids are prefiltered by a hash threshold before ranking, and only the sampled rows are
    broadcast. Duplicate ids resolve to the maximum row and text, so the row limit holds for any
    input. Only the texts of sampled duplicate ids are shuffled.
    """
    sample_key = (
        F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), F.lit(2**53))
        / 2**53
    )
    n_ids = df.agg(F.approx_count_distinct("doc_id")).first()[0]
    is_candidate = sample_key < (2 * max_rows + 100) / max(n_ids, 1)
    value_columns = [name for name in df.columns if name != "doc_id"]
    max_row = F.max(F.struct("doc_id", *value_columns)).alias("row")
    deduplicated = df.filter(is_candidate).groupBy("doc_id").agg(max_row)
    with_counts = deduplicated.join(
        docs.filter(is_candidate).groupBy("doc_id").count(), "doc_id"
    )
    sampled_rows = materialize(
        with_counts.orderBy(sample_key, "doc_id").limit(max_rows)
    )

    texts = docs.select("doc_id", F.col("text").cast("string"))
    sample = texts.join(F.broadcast(sampled_rows.filter("count = 1")), "doc_id").select(
        "row", "text"
    )
    duplicates = sampled_rows.filter("count > 1")
    if not duplicates.isEmpty():
        duplicate_texts = texts.join(F.broadcast(duplicates), "doc_id")
        sample = sample.unionByName(
            duplicate_texts.groupBy("row").agg(F.max("text").alias("text"))
        )
    return sample.select("row.*", "text")
