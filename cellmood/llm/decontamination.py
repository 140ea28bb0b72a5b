"""Detect benchmark items in documents, including copies with different numbers, names or units.

Items and documents are canonicalized into templates, whose token windows are hash-joined. Matching
windows align an item's slots with a document's. A re-parameterised copy fills them consistently:
original values map one-to-one to their replacements.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmood.functions.expressions import quote
from cellmood.llm.batches import Columns, map_texts, distribute_package
from cellmood.llm.canonical import LITERAL, Tokens, canonicalize
from cellmood.llm.hashing import HashIndex, run_starts, window_hashes
from cellmood.sources.storage import materialize

# A block's index is about 15 times the size of its items.
BLOCK_BYTES = 8 << 20

_MATCH_TYPE = """struct<
    contaminated: boolean, coverage: double, n_same: long, slot_consistency: double,
    n_changed: long, negated_item_id: long>"""


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    Tokens match within a shared window of ``window`` tokens with at least ``min_literals`` literal
    words. A shorter item is a single window. A document is contaminated if it contains
    ``min_quoted`` consecutive item tokens verbatim, or if it covers ``min_coverage`` of the item
    with a slot consistency of at least ``min_consistency``.
    """

    window: int = 8
    min_literals: int = 4
    min_quoted: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8


class ContaminationMatch(NamedTuple):
    """Overlap metrics for one document and item. Stronger matches compare greater."""

    contaminated: bool
    coverage: float
    n_same: int
    slot_consistency: float
    n_changed: int
    negated_item_id: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, ``contaminated`` and the best-matching item for each document.

    A match has ``item_id``, the fraction of item tokens matched (``coverage``), the counts of
    unchanged tokens (``n_same``) and substituted slots (``n_changed``), and ``slot_consistency``.
    Ties go to the smallest id. If no window matches, id and consistency are null and the rest 0.

    ``benchmark`` has ``item_id`` and ``text``. It is broadcast in blocks of about ``block_bytes``,
    with one pass over the documents per block, so documents are never shuffled.

    Null or empty documents and items never match. A null item id is treated as -1. Texts are never
    truncated. Each input row yields one output row, including duplicates and rows with a null id.
    Result columns replace ``keep`` columns of the same name.
    """
    result_exprs = {
        "contaminated": "coalesce(leak.contaminated, false)",
        "item_id": "~leak.negated_item_id",
        "coverage": "coalesce(leak.coverage, 0)",
        "n_same": "coalesce(leak.n_same, 0)",
        "n_changed": "coalesce(leak.n_changed, 0)",
        "slot_consistency": "leak.slot_consistency",
    }
    keep_struct = F.struct(
        *(quote(name) for name in keep if name not in result_exprs)
    ).alias("kept")
    df = docs.select(keep_struct, "text", F.lit(None).cast(_MATCH_TYPE).alias("leak"))

    distribute_package(docs.sparkSession)
    blocks = _split_benchmark(benchmark, block_bytes)
    for block in blocks:
        is_last = block is blocks[-1]
        items = block.toArrow().sort_by("item_id")
        canonical_forms = canonicalize(items["text"].combine_chunks().cast(pa.string()))
        indexes = [
            ItemIndex(tokens, items["item_id"].to_pylist(), criteria)
            for tokens in canonical_forms
        ]
        find_matches = partial(
            _find_best_matches, docs.sparkSession.sparkContext.broadcast(indexes)
        )
        passthrough_columns = ["kept", "leak"] if is_last else ["kept", "leak", "text"]
        df = map_texts(df, find_matches, f"found {_MATCH_TYPE}", passthrough_columns)
        df = df.withColumn("leak", F.greatest("leak", "found"))
        df = df if is_last else materialize(df)
    return df.selectExpr(
        "kept.*", *(f"{expr} AS {name}" for name, expr in result_exprs.items())
    )


class ItemIndex:
    """Hash index of the token windows in one canonical form of a block of benchmark items."""

    def __init__(
        self, items: Tokens, item_ids: Sequence[int], criteria: ContaminationCriteria
    ) -> None:
        self._items = items
        self._item_ids = item_ids
        self._criteria = criteria
        starts = np.arange(len(items.symbols))
        item_indices = items.text_of(starts)
        widths = np.minimum(np.diff(items.bounds), criteria.window)[item_indices]
        in_bounds = starts + widths <= items.bounds[item_indices + 1]
        starts = starts[in_bounds]
        widths = widths[in_bounds]
        literal_prefix_sums = np.concatenate([[0], np.cumsum(items.kinds == LITERAL)])
        n_literals = literal_prefix_sums[starts + widths] - literal_prefix_sums[starts]
        has_min_literals = n_literals >= criteria.min_literals
        self._windows = {}
        for width in np.unique(widths[has_min_literals]).tolist():
            window_starts = starts[has_min_literals & (widths == width)]
            hashes = window_hashes(items.symbols, width)[window_starts]
            self._windows[width] = (
                window_starts,
                HashIndex(np.unique(hashes)),
                HashIndex(hashes),
            )

    def leaks(self, texts: Tokens) -> Iterator[tuple[int, ContaminationMatch]]:
        """Yield the text index and match for each text and item that share a window."""
        for width, (starts, distinct_index, index) in self._windows.items():
            hashes = window_hashes(texts.symbols, width)
            hits, _ = distinct_index.join(hashes)
            hits = hits[texts.text_of(hits) == texts.text_of(hits + width - 1)]
            for text_idx, hit_indices in _group_indices_by_key(texts.text_of(hits)):
                probe_indices, window_indices = index.join(hashes[hits[hit_indices]])
                text_starts = hits[hit_indices][probe_indices]
                item_starts = starts[window_indices]
                for item_idx, pairs in _group_indices_by_key(
                    self._items.text_of(item_starts)
                ):
                    yield text_idx, self._weigh(
                        item_idx, item_starts[pairs], texts, text_starts[pairs], width
                    )

    def _weigh(
        self,
        item_idx: int,
        item_starts: np.ndarray,
        texts: Tokens,
        text_starts: np.ndarray,
        width: int,
    ) -> ContaminationMatch:
        """Score a match, aligning each matched item token by the offset most windows share."""
        _, offset_ids, offset_counts = np.unique(
            text_starts - item_starts, return_inverse=True, return_counts=True
        )
        order = np.lexsort((offset_ids, -offset_counts[offset_ids]))
        steps = np.arange(width)
        item_positions, first_indices = np.unique(
            np.add.outer(item_starts[order], steps), return_index=True
        )
        text_positions = np.add.outer(text_starts[order], steps).ravel()[first_indices]

        item_values = self._items.values[item_positions]
        text_values = texts.values[text_positions]
        is_slot = self._items.kinds[item_positions] != LITERAL
        consistency = _slot_consistency(
            item_values[is_slot].tolist(), text_values[is_slot].tolist()
        )
        n_same = int(np.count_nonzero(item_values == text_values))
        n_changed = len(item_positions) - n_same
        coverage = len(item_positions) / int(
            self._items.bounds[item_idx + 1] - self._items.bounds[item_idx]
        )
        criteria = self._criteria
        is_quoted = (
            _longest_run(item_positions[item_values == text_values])
            >= criteria.min_quoted
        )
        is_template_match = (
            coverage >= criteria.min_coverage
            and consistency >= criteria.min_consistency
        )
        return ContaminationMatch(
            contaminated=is_quoted or is_template_match,
            coverage=coverage,
            n_same=n_same,
            slot_consistency=consistency,
            n_changed=n_changed,
            negated_item_id=~self._item_ids[item_idx],
        )


def _longest_run(positions: np.ndarray) -> int:
    """Return the length of the longest run of consecutive integers in an ascending array."""
    starts = run_starts(positions - np.arange(len(positions)))
    return int(np.diff(starts, append=len(positions)).max(initial=0))


def _slot_consistency(item_values: list[int], text_values: list[int]) -> float:
    """Return the fraction of slots that follow a one-to-one value mapping, or 1 with no slots.

    The mapping is built greedily, starting with the most frequent pair.
    """
    mapped_sources = set()
    mapped_targets = set()
    n_consistent = 0
    for (source, target), n_slots in Counter(
        zip(item_values, text_values)
    ).most_common():
        if source not in mapped_sources and target not in mapped_targets:
            mapped_sources.add(source)
            mapped_targets.add(target)
            n_consistent += n_slots
    return n_consistent / len(item_values) if item_values else 1.0


def _find_best_matches(indexes: Broadcast, texts: pa.StringArray) -> Columns:
    best_matches: list[ContaminationMatch | None] = [None] * len(texts)
    for index, tokens in zip(indexes.value, canonicalize(texts)):
        for text_idx, match in index.leaks(tokens):
            best_matches[text_idx] = max(best_matches[text_idx] or match, match)
    return {"found": best_matches}


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate items by text and hash-partition them into blocks of about ``block_bytes``."""
    items = (
        benchmark.filter("text != ''")
        .groupBy("text")
        .agg(F.min(F.expr("coalesce(bigint(item_id), -1)")).alias("item_id"))
    )
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    return [
        items.filter(f"pmod(xxhash64(text), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    ]
