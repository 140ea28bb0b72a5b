"""Verify near-duplicate links in neighbourhoods of any size without materializing all pairs.

A neighbourhood is a hub document plus the candidates that may match it or each other. It is
hash-partitioned into task-sized blocks. Each block is compared internally and against the hub, and
emits one link per member. This resolves small neighbourhoods and all near-duplicates of a hub.

In a multi-block neighbourhood, only members not connected to the hub need cross-block comparison.
Before that step, members with too many unshared shingles are pruned. The pruning loses no true
matches, and removes documents that share only a header or a passage.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmood.llm.hashing import HASH_DTYPE, run_starts
from cellmood.llm.sketches import SimilarityParams, cluster_block, shingle_sets
from cellmood.operators.joins import join_lookup
from cellmood.sources.storage import materialize

BLOCK_DOCUMENTS = 512

# Documents with more shingles than this take proportionally more slots in a block.
_SHINGLES_PER_SLOT = 1_024
_LINKS_SCHEMA = "hub long, doc_id long, root long, reaches_hub boolean"


def verify_links(
    memberships: DataFrame,
    texts: DataFrame,
    similarity: SimilarityParams,
    block_documents: int,
) -> DataFrame:
    """Return ``(doc_id, root)`` edges with the same connectivity as the full set of verified links.

    ``memberships`` has ``hub``, ``doc_id`` and ``n_shingles``; ``texts`` has each id's ``text``.
    """
    multi_block_hubs = materialize(
        _count_blocks(memberships, block_documents).filter("n_blocks > 1")
    )
    with_block_counts = join_lookup(
        memberships, multi_block_hubs, ["hub"], "left"
    ).fillna({"n_blocks": 1})
    members = materialize(with_block_counts.join(texts, "doc_id"))

    block_ids = F.when(F.col("doc_id") == F.col("hub"), _all_block_ids("n_blocks"))
    tiles = members.select(
        "*",
        F.explode(block_ids.otherwise(F.array(_block_id("n_blocks")))).alias("tile"),
        F.lit(True).alias("is_probe"),
    )
    link_tile = partial(_link_tile, similarity)
    links = materialize(_apply_per_tile(tiles, link_tile, _LINKS_SCHEMA))
    if not multi_block_hubs.isEmpty():
        unmatched = links.filter("NOT reaches_hub").select("hub", "doc_id")
        candidates = _filter_candidate_members(
            members.filter("n_blocks > 1"), unmatched, similarity
        )
        links = links.unionByName(
            _apply_per_tile(
                _build_cross_tiles(candidates, block_documents),
                link_tile,
                _LINKS_SCHEMA,
            )
        )
    return links.select("doc_id", "root")


def _filter_candidate_members(
    members: DataFrame, unmatched: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Keep members that share enough shingles with the rest of their neighbourhood.

    ``is_stray`` flags the ``unmatched`` members, which are not connected to their hub.
    """
    shingle_partitions = _apply_per_tile(
        members.withColumn("tile", _block_id("n_blocks")),
        partial(_partition_shingles, similarity),
        "hub long, tile long, shingles array<long>, holders array<long>",
    )
    unshared_counts = _apply_per_tile(
        shingle_partitions,
        _count_unshared_shingles,
        "hub long, doc_id long, n_private long",
    )
    member_stats = (
        unshared_counts.unionByName(
            unmatched.withColumn("is_stray", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("hub", "doc_id")
        .agg(F.sum("n_private").alias("n_private"), F.max("is_stray").alias("is_stray"))
    )
    defaults = {"n_private": 0, "is_stray": False}
    with_stats = members.join(member_stats, ["hub", "doc_id"], "left").fillna(defaults)
    is_candidate = (
        f"100 * (n_shingles - n_private) >= {similarity.min_percent} * n_shingles"
    )
    return materialize(with_stats.filter(is_candidate).drop("n_blocks"))


def _build_cross_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Pair each block of unmatched members with each block of its neighbourhood, one tile per pair."""
    probe_block_counts = _count_blocks(
        members.filter("is_stray"), block_documents
    ).toDF("hub", "n_probing")
    block_counts = materialize(
        probe_block_counts.join(_count_blocks(members, block_documents), "hub")
    )
    with_block_counts = join_lookup(members, block_counts, ["hub"])
    probes = with_block_counts.filter("is_stray").select(
        "*",
        _block_id("n_probing").alias("probing"),
        F.explode(_all_block_ids("n_blocks")).alias("probed"),
        F.lit(True).alias("is_probe"),
    )
    targets = with_block_counts.select(
        "*",
        F.explode(_all_block_ids("n_probing")).alias("probing"),
        _block_id("n_blocks").alias("probed"),
        F.lit(False).alias("is_probe"),
    )
    return probes.unionByName(targets).withColumn(
        "tile", F.expr("probing * n_blocks + probed")
    )


def _count_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    n_slots = F.greatest(F.col("n_shingles") / _SHINGLES_PER_SLOT, F.lit(1))
    return members.groupBy("hub").agg(
        F.ceil(F.sum(n_slots) / block_documents).alias("n_blocks")
    )


def _block_id(n_blocks_column: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks_column)


def _all_block_ids(n_blocks_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_column) - 1)


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply(tile: pa.Table) -> pa.Table:
        return func(tile)

    return df.groupBy("hub", "tile").applyInArrow(apply, schema)


def _get_tile_shingle_sets(
    tile: pa.Table, similarity: SimilarityParams
) -> list[np.ndarray]:
    return shingle_sets(
        tile["text"].combine_chunks().cast(pa.string()), similarity.shingle_words
    )


def _link_tile(similarity: SimilarityParams, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("doc_id")
    hubs = tile["hub"].to_numpy()
    ids = tile["doc_id"].to_numpy()
    roots = cluster_block(
        _get_tile_shingle_sets(tile, similarity),
        tile["is_probe"].to_numpy(),
        similarity,
    )
    reaches_hub = np.isin(roots, roots[ids == hubs])
    return pa.table(
        {"hub": hubs, "doc_id": ids, "root": ids[roots], "reaches_hub": reaches_hub}
    )


def _partition_shingles(similarity: SimilarityParams, block: pa.Table) -> pa.Table:
    """Hash-partition a block's shingles, with their document ids, into ``n_blocks`` tiles."""
    hash_sets = _get_tile_shingle_sets(block, similarity)
    shingles = np.concatenate(hash_sets)
    doc_ids = np.repeat(
        block["doc_id"].to_numpy(), [len(hashes) for hashes in hash_sets]
    )
    tiles = (shingles % HASH_DTYPE(block["n_blocks"][0].as_py())).view(np.int64)
    order = np.lexsort((shingles, tiles))
    # Two occurrences prove a shingle is shared; drop the rest so common shingles do not cause skew.
    keep_mask = np.ones(len(order), bool)
    keep_mask[2:] = shingles[order[2:]] != shingles[order[:-2]]
    order = order[keep_mask]
    starts = run_starts(tiles[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.table(
        {
            "hub": np.full(len(starts), block["hub"][0].as_py()),
            "tile": tiles[order[starts]],
            "shingles": pa.ListArray.from_arrays(
                offsets, shingles[order].view(np.int64)
            ),
            "holders": pa.ListArray.from_arrays(offsets, doc_ids[order]),
        }
    )


def _count_unshared_shingles(parcels: pa.Table) -> pa.Table:
    shingles, doc_ids = (
        parcels[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "holders")
    )
    _, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    unique_ids, n_unshared = np.unique(
        doc_ids[first_indices[counts == 1]], return_counts=True
    )
    hubs = np.full(len(unique_ids), parcels["hub"][0].as_py())
    return pa.table({"hub": hubs, "doc_id": unique_ids, "n_private": n_unshared})
