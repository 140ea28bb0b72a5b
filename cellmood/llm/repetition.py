"""Quality filters based on repetition within a document.

The metrics and thresholds follow the repetition filters of Rae et al., "Scaling Language Models"
(2021), table A1. Lines and n-grams are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmood.llm.batches import Columns, map_texts
from cellmood.llm.hashing import (
    HASH_DTYPE,
    extend_rolling_hashes,
    hash_spans,
    mix64,
    run_starts,
)
from cellmood.llm.words import NOT_WHITESPACE, Words, byte_class, byte_mask

TOP_WIDTHS = range(2, 5)
COVERAGE_WIDTHS = range(5, 11)

# A document is flagged as repetitive if any metric exceeds its threshold.
THRESHOLDS = MappingProxyType(
    {
        "dup_line_share": 0.30,
        "dup_line_char_share": 0.20,
        "top_2gram_char_share": 0.20,
        "top_3gram_char_share": 0.18,
        "top_4gram_char_share": 0.16,
        "dup_5gram_char_share": 0.15,
        "dup_6gram_char_share": 0.14,
        "dup_7gram_char_share": 0.13,
        "dup_8gram_char_share": 0.12,
        "dup_9gram_char_share": 0.11,
        "dup_10gram_char_share": 0.10,
    }
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = byte_class(b"#*$%&|<>")
_LINE_FEED = byte_class(b"\n")


def measure_repetition(
    docs: DataFrame, limits: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Compute repetition metrics for each document.

    The output has ``doc_id``, the :data:`COUNT_COLUMNS`, the metrics in :data:`THRESHOLDS` and
    ``repetitive``. Words are delimited by ASCII whitespace, and character counts include only code
    points within words. Blank lines are ignored.

    - ``dup_line_*``: fraction of lines that duplicate an earlier line, by count and by characters.
    - ``dup_<n>gram_char_share``: fraction of characters in previously seen n-grams, counting each
      character once.
    - ``top_<n>gram_char_share``: largest fraction of characters in the repeats of a single n-gram.
    - ``n_repeat_words``: number of words in any repeated 3-gram, including first occurrences.
    - ``repetitive``: whether any metric exceeds its threshold in ``limits``.

    Null or empty texts have all-zero metrics and are not repetitive. Long texts are never
    truncated. Returns one row per input row, including duplicates and rows with a null id.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{n} double" for n in THRESHOLDS),
        ]
    )
    exceeds_threshold = (F.col(name) > threshold for name, threshold in limits.items())
    metrics = map_texts(docs, _compute_metrics, schema)
    return metrics.withColumn(
        "repetitive", reduce(or_, exceeds_threshold, F.lit(False))
    )


@dataclass(frozen=True)
class _Repeats:
    """Items whose key occurs more than once, in input order."""

    items: np.ndarray
    is_first: np.ndarray
    n_occurrences: np.ndarray

    @classmethod
    def among(
        cls, items: np.ndarray, keys: np.ndarray
    ) -> tuple["_Repeats", np.ndarray]:
        """Return the items with duplicate keys, along with those keys."""
        order = np.argsort(keys)
        equals_previous = keys[order[1:]] == keys[order[:-1]]
        is_repeated = np.zeros(len(keys), bool)
        is_repeated[1:] = equals_previous
        is_repeated[:-1] |= equals_previous
        order = order[is_repeated]
        group_starts = run_starts(keys[order])
        counts = np.diff(group_starts, append=len(order))
        is_first = order == np.repeat(np.minimum.reduceat(order, group_starts), counts)
        input_order = np.argsort(order)
        indices = order[input_order]
        return (
            cls(
                items[indices],
                is_first[input_order],
                np.repeat(counts, counts)[input_order],
            ),
            keys[indices],
        )


def _compute_metrics(texts: pa.StringArray) -> Columns:
    words = Words.split(texts, NOT_WHITESPACE)
    cumulative_chars = np.concatenate([[0], np.cumsum(words.lengths)])
    word_chars = np.diff(cumulative_chars[words.bounds])
    n_lines, n_dup_lines, dup_line_chars = _count_lines(words, cumulative_chars)
    columns = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.total(
            words.text_at(np.flatnonzero(byte_mask(words.data, _SYMBOLS)))
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
    }
    char_counts = {"dup_line": dup_line_chars}
    for width, repeats in _find_repeated_ngrams(words):
        if width == 3:
            starts, stops = _covered_ranges(repeats.items, width)
            columns["n_repeat_words"] = words.total(
                words.text_of[starts], stops - starts
            )
        if width in TOP_WIDTHS:
            starts = repeats.items[repeats.is_first]
            lengths = cumulative_chars[starts + width] - cumulative_chars[starts]
            repeated_chars = lengths * (repeats.n_occurrences[repeats.is_first] - 1)
            max_repeated_chars = np.zeros(words.n_texts, np.int64)
            np.maximum.at(max_repeated_chars, words.text_of[starts], repeated_chars)
            char_counts[f"top_{width}gram"] = np.minimum(max_repeated_chars, word_chars)
        else:
            starts, stops = _covered_ranges(repeats.items[~repeats.is_first], width)
            lengths = cumulative_chars[stops] - cumulative_chars[starts]
            char_counts[f"dup_{width}gram"] = words.total(
                words.text_of[starts], lengths
            )
    shares = {
        f"{name}_char_share": n / np.maximum(word_chars, 1)
        for name, n in char_counts.items()
    }
    return columns | shares


def _find_repeated_ngrams(words: Words) -> Iterator[tuple[int, _Repeats]]:
    """Yield each n-gram width with the start indices of the n-grams repeated within a text.

    An n-gram can only repeat if its (n - 1)-word prefix does, so only those rolling hashes are
    extended. Hashes are seeded with the text index to prevent matches across texts in a batch.
    """
    starts = np.arange(len(words.starts))
    keys = extend_rolling_hashes(mix64(words.text_of.astype(HASH_DTYPE)), words.hashes)
    text_ends = words.bounds[1:]
    for width in (*TOP_WIDTHS, *COVERAGE_WIDTHS):
        in_bounds = starts + width <= text_ends[words.text_of[starts]]
        starts = starts[in_bounds]
        repeats, keys = _Repeats.among(
            starts,
            extend_rolling_hashes(keys[in_bounds], words.hashes[starts + width - 1]),
        )
        starts = repeats.items
        yield width, repeats


def _covered_ranges(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping word ranges covering the windows at ``starts`` (sorted ascending)."""
    stops = starts + width
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    return starts, stops


def _count_lines(words: Words, cumulative_chars: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return per-text counts of non-blank lines, duplicate lines and duplicate-line characters."""
    offsets = np.concatenate(
        [[0], np.flatnonzero(byte_mask(words.data, _LINE_FEED)) + 1]
    )
    lengths = np.diff(cumulative_chars[np.searchsorted(words.starts, offsets)])
    starts = offsets[:-1][lengths > 0]
    ends = offsets[1:][lengths > 0]
    lengths = lengths[lengths > 0]
    text_indices = words.text_at(starts)
    keys = extend_rolling_hashes(
        mix64(text_indices.astype(HASH_DTYPE)), hash_spans(words.data, starts, ends)
    )
    repeats, _ = _Repeats.among(np.arange(len(keys)), keys)
    dup_lines = repeats.items[~repeats.is_first]
    return (
        words.total(text_indices),
        words.total(text_indices[dup_lines]),
        words.total(text_indices[dup_lines], lengths[dup_lines]),
    )
