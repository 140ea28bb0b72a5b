"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Sketch every document in one pass. Identical shingle sets are deduplicated to the smallest id.
2. Build an inverted index of sketch values to find overlapping documents. Near-duplicates share
   most of their values, so each is indexed only under its rarest ones (prefix filtering).
   A document that shares only boilerplate appears in no posting list.
3. Pick each posting list's most representative member as its hub. The union of a hub's lists is
   its neighbourhood, whose links :mod:`cellmood.llm.neighbourhoods` estimates and then verifies
   on the full shingle sets.
4. Compute the groups as the connected components of those links.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmood.functions.expressions import lookup_by_index, quote
from cellmood.llm.batches import Columns, map_texts
from cellmood.llm.components import connected_components
from cellmood.llm.hashing import mix64
from cellmood.llm.neighbourhoods import BLOCK_DOCUMENTS, verify_links
from cellmood.llm.sketches import SimilarityParams, shingle_sets
from cellmood.operators.joins import join_lookup
from cellmood.sources.storage import materialize


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and only the document
    with that id is kept. Text is split on ASCII whitespace, and shingles are compared by their
    64-bit hashes. ``block_documents`` controls task size and does not affect the result.

    Rows with a null text, no words or a null id are never linked and always kept. Texts are never
    truncated. Each input row yields one output row. Rows that share an id are treated as one
    document with multiple texts, and duplicate rows are compared only once.
    """
    texts = docs.selectExpr("bigint(doc_id)", "string(text)")
    schema = "n_shingles long, fingerprint binary, sketch array<long>"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, similarity), schema)
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    non_blank_texts = texts.filter(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    duplicate_ids = materialize(
        valid_sketches.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    if not duplicate_ids.isEmpty():
        valid_sketches = materialize(_deduplicate_rows(valid_sketches, duplicate_ids))
        non_blank_texts = _deduplicate_rows(non_blank_texts, duplicate_ids)

    exact_duplicates = materialize(_find_exact_duplicates(valid_sketches))
    memberships = _build_memberships(
        valid_sketches.join(exact_duplicates, ["doc_id", "fingerprint"], "anti"),
        similarity,
    )
    links = verify_links(memberships, non_blank_texts, similarity, block_documents)
    components = connected_components(
        links.unionByName(exact_duplicates.drop("fingerprint"))
    )
    return sketches.join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns.

    Rows are also deduplicated by id, first within each task to reduce the shuffle. Rows with a
    null id are all kept and are not shuffled.
    """
    dropped_ids = (
        group_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct(*map(quote, docs.columns)).alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    first_per_id = (
        rows.filter("doc_id IS NOT NULL")
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
    )
    deduplicated = first_per_id.join(dropped_ids.distinct(), "doc_id", "anti").drop(
        "copy_no"
    )
    return deduplicated.unionByName(rows.filter("doc_id IS NULL")).select("row.*")


def _compute_sketches(similarity: SimilarityParams, texts: pa.StringArray) -> Columns:
    hash_sets = shingle_sets(texts, similarity.shingle_words)
    return {
        "n_shingles": [len(shingles) for shingles in hash_sets],
        "fingerprint": [
            hashes.sum().tobytes() + mix64(hashes).sum().tobytes()
            for hashes in hash_sets
        ],
        "sketch": [
            shingles[: similarity.sketch_size].view(np.int64) for shingles in hash_sets
        ],
    }


def _deduplicate_rows(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing only those whose id is in ``duplicate_ids``."""
    unique_id_rows, duplicate_id_rows = (
        df.join(duplicate_ids, "doc_id", how) for how in ("anti", "semi")
    )
    return unique_id_rows.unionByName(duplicate_id_rows.distinct())


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each duplicate shingle set's ``doc_id``, ``fingerprint`` and smallest id (``root``)."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("root"), F.max("doc_id")
    )
    duplicates = id_ranges.filter("root < `max(doc_id)`").select("fingerprint", "root")
    return join_lookup(fingerprints, materialize(duplicates), ["fingerprint"]).filter(
        "doc_id > root"
    )


def _build_memberships(sketches: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``n_shingles`` for each member of each neighbourhood.

    Both joins read materialized inputs, so adaptive query execution can split skewed posting lists.
    """
    sketch_values = sketches.selectExpr(
        "doc_id", "n_shingles", "explode(sketch) AS value"
    )
    value_counts = materialize(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value"))).alias(
        "shared"
    )
    overlapping_docs = (
        sketch_values.join(value_counts, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first)
    )

    n_values = f"int(least(n_shingles, {similarity.sketch_size}))"
    min_overlaps = similarity.min_overlap(
        np.arange(similarity.sketch_size + 1)
    ).tolist()
    prefix_length = (
        f"greatest(size(shared) - {lookup_by_index(min_overlaps, n_values)} + 1, 0)"
    )
    postings = materialize(
        overlapping_docs.selectExpr(
            "doc_id",
            "n_shingles",
            f"{n_values} - size(shared) AS n_private",
            f"explode(slice(shared.value, 1, {prefix_length})) AS value",
        )
    )
    hub_id = F.min(F.struct("n_private", "doc_id"))["doc_id"].alias("hub")
    posting_stats = postings.groupBy("value").agg(
        hub_id, F.count("*").alias("n_members")
    )
    hubs = materialize(posting_stats.filter("n_members > 1").select("value", "hub"))
    members = postings.join(hubs, "value").select("hub", "doc_id", "n_shingles")
    return materialize(members.distinct())
