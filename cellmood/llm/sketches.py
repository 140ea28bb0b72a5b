"""Shingle sets, bottom-k sketches, and pairwise comparison within a bounded block of documents.

A single hash function maps each shingle to 64 bits. A set is stored as a sorted array of hashes,
and its sketch is the k smallest of them (Broder, 1997).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmood.llm.hashing import (
    mix64,
    positions_within_groups,
    run_starts,
    window_hashes,
)
from cellmood.llm.words import NOT_WHITESPACE, Words

# Approximate number of elements per working array when comparing a chunk of pairs.
_CHUNK_CELLS = 1 << 19


@dataclass(frozen=True)
class SimilarityParams:
    """Parameters for matching documents whose Jaccard similarity is at least ``min_percent``.

    Sketches are only used to prune candidate pairs. The false negative probability is below
    ``max_miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    max_miss_chance: float = 1e-7

    @cached_property
    def _min_full_overlap(self) -> int:
        k, t = self.sketch_size, self.min_percent / 100
        binomial_cdf = accumulate(
            comb(k, n) * t**n * (1 - t) ** (k - n) for n in range(k)
        )
        return max(sum(prob <= self.max_miss_chance for prob in binomial_cdf), 1)

    def min_overlap(self, sketch_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of values a candidate pair must share, per sketch size."""
        return np.minimum(
            -(-sketch_sizes * self.min_percent // 100), self._min_full_overlap
        )


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's distinct shingle hashes. A short text is one shingle."""
    words = Words.split(pc.ascii_lower(texts), NOT_WHITESPACE)
    shingles = mix64(window_hashes(words.hashes, width))
    sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            sorted_hashes = np.sort(shingles[start : start + count - width + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(
                mix64(window_hashes(words.hashes[start : start + count], max(count, 1)))
            )
    return sets


def cluster_block(
    sets: list[np.ndarray], is_probe: np.ndarray, similarity: SimilarityParams
) -> np.ndarray:
    """Label each non-empty set with the smallest index in its connected component.

    An edge must include a probe and pass three increasingly expensive checks: sketch overlap, the
    union sketch estimate, and exact Jaccard similarity. Already connected pairs are skipped.
    """
    k = similarity.sketch_size
    sizes = np.array([len(shingles) for shingles in sets])
    sketch_sizes = np.minimum(sizes, k)
    ranks, sketch_bitmaps = _build_inverted_index([shingles[:k] for shingles in sets])
    postings = np.unpackbits(sketch_bitmaps.view(np.uint8), axis=1).astype(np.float32)
    overlaps = postings @ postings.T
    is_candidate = overlaps >= similarity.min_overlap(
        np.maximum.outer(sketch_sizes, sketch_sizes)
    )
    left, right = np.nonzero(
        np.triu(is_candidate & np.logical_or.outer(is_probe, is_probe), 1)
    )

    roots = np.arange(len(sets))
    if not len(left):
        return roots
    sketches = np.full((len(sets), k), len(ranks), np.int32)
    sketches[np.repeat(roots, sketch_sizes), positions_within_groups(sketch_sizes)] = (
        ranks
    )
    _, set_bitmaps = _build_inverted_index(sets)
    chunk_size = max(_CHUNK_CELLS // max(2 * k, set_bitmaps.shape[1]), 1)
    for start in range(0, len(left), chunk_size):
        a = left[start : start + chunk_size]
        b = right[start : start + chunk_size]
        a, b = np.compress(roots[a] != roots[b], [a, b], axis=1)
        sketch_overlaps, union_sizes = _union_sketch(
            sketches[a], sketches[b], padding=len(ranks)
        )
        a, b = np.compress(
            sketch_overlaps >= similarity.min_overlap(union_sizes), [a, b], axis=1
        )
        n_common = np.bitwise_count(set_bitmaps[a] & set_bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        is_match = 100 * n_common >= similarity.min_percent * (
            sizes[a] + sizes[b] - n_common
        )
        roots = _union_roots(roots, a[is_match], b[is_match])
    return roots


def _build_inverted_index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of every value and, per set, a bitmap of values shared with others."""
    _, ranks, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    is_shared = counts[ranks] > 1
    columns = (np.cumsum(counts > 1) - 1)[ranks[is_shared]]
    bitmaps = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    flat_indices = set_ids[is_shared] * bitmaps.shape[1] + (columns >> 6)
    np.add.at(
        bitmaps.reshape(-1),
        flat_indices,
        np.uint64(1) << (columns & 63).astype(np.uint64),
    )
    return ranks, bitmaps


def _union_sketch(
    a: np.ndarray, b: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared values in each pair's union sketch, and that sketch's size."""
    merged = np.sort(np.concatenate([a, b], axis=1), axis=1)
    is_first = np.diff(merged, axis=1, prepend=-1) != 0
    in_sketch = (np.cumsum(is_first, axis=1, dtype=np.int32) <= a.shape[1]) & (
        merged != padding
    )
    return (in_sketch & ~is_first).sum(axis=1), (in_sketch & is_first).sum(axis=1)


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
