"""Extract hashed words and stems from texts, and select the terms that predict a label."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmood.llm.batches import distribute_package, iter_text_slices
from cellmood.llm.hashing import (
    GOLDEN_GAMMA,
    HASH_DTYPE,
    HashIndex,
    sliding_uint64_view,
    mix64,
    run_starts,
)
from cellmood.llm.words import (
    NOT_PUNCTUATION,
    Words,
    replace_unicode_symbols,
    hash_words,
)

# Stem lengths in bytes. A stem is a prefix that a word shares with its inflections and compounds.
STEM_BYTES = (4, 5, 6, 7)

# A term is recurring in a text if it reaches both this count and this fraction of the words. That
# rarely happens by chance, so the text is weighted as MIN_RECURRING_COUNT texts.
MIN_RECURRING_COUNT = 3
MIN_RECURRING_SHARE = 0.005

# A vocabulary entry: the term hash, and whether it only matches texts where the term is recurring.
ENTRY_DTYPE = np.dtype([("term", HASH_DTYPE), ("recurring", bool)])


@dataclass(frozen=True)
class Terms:
    """A batch of texts with their lowercased words and stems."""

    texts: pa.StringArray

    @cached_property
    def words(self) -> Words:
        """The lowercased alphanumeric tokens."""
        return Words.split(
            pc.utf8_lower(replace_unicode_symbols(self.texts)), NOT_PUNCTUATION
        )

    @cached_property
    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """The word index and term hash of each term occurrence."""
        words = self.words
        prefixes = sliding_uint64_view(words.data)[words.starts]
        lengths = words.ends - words.starts
        word_indices = [np.arange(len(prefixes))]
        hashes = [words.hashes]
        for n_bytes in STEM_BYTES:
            word_indices.append(np.flatnonzero(lengths >= n_bytes))
            hashes.append(
                mix64(
                    (prefixes[word_indices[-1]] << HASH_DTYPE(64 - 8 * n_bytes))
                    + GOLDEN_GAMMA
                )
            )
        return np.concatenate(word_indices), np.concatenate(hashes)


class Vocabulary:
    """An index of :data:`ENTRY_DTYPE` entries to match against texts."""

    def __init__(self, entries: np.ndarray) -> None:
        self._index = HashIndex(entries["term"])
        self._must_recur = entries["recurring"]

    def find(self, terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's word index, entry index and whether it passes the recurrence check."""
        (word_indices, hashes), words = terms.occurrences, terms.words
        matches, entry_ids = self._index.join(hashes)
        text_ids = words.text_of[word_indices[matches]]
        pair_keys = text_ids << 32 | entry_ids
        _, inverse, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        is_valid = ~self._must_recur[entry_ids] | _is_recurring(
            counts[inverse], words.counts[text_ids]
        )
        return word_indices[matches], entry_ids, is_valid

    def present(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, entry index) pairs of all valid matches."""
        word_indices, entry_ids, is_valid = self.find(terms)
        pair_keys = terms.words.text_of[word_indices] << 32 | entry_ids
        return np.divmod(np.unique(pair_keys[is_valid]), 1 << 32)

    def listed(self, terms: Terms) -> pa.ListArray:
        """Return the indices of the matching entries for each text."""
        text_ids, entry_ids = self.present(terms)
        offsets = np.searchsorted(text_ids, np.arange(len(terms.texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, entry_ids.astype(np.int32))


def word_entries(words: Iterable[str]) -> np.ndarray:
    """Build vocabulary entries that match any occurrence of the given words."""
    return np.array(
        [(term, False) for term in hash_words(map(str.lower, words))], ENTRY_DTYPE
    )


def select_predictive_terms(
    examples: DataFrame,
    max_terms: int,
    min_precision: float = 0.5,
    min_llr: float = 8.0,
) -> np.ndarray:
    """Select the vocabulary entries that best predict a high ``target`` (0 to 1) from ``text``.

    A term's precision is the mean target of the texts containing it. Terms are ranked by the
    log-likelihood ratio (LLR) of that mean against the overall mean, highest first.
    """
    distribute_package(examples.sparkSession)
    base_rate = examples.agg(F.avg("target")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return np.zeros(0, ENTRY_DTYPE)
    partial_stats_df = examples.select(
        F.col("target").cast("double"), "text"
    ).mapInArrow(
        _compute_term_stats,
        "term long, recurring boolean, n_texts long, positive double",
    )
    stats_df = partial_stats_df.groupBy("term", "recurring").agg(
        F.sum("n_texts").alias("n"),
        F.expr("round(sum(positive) / sum(n_texts), 9) AS p"),
    )
    llr_parts = (
        f"p * ln(p / {base_rate}D)",
        f"(1 - p) * ln((1 - p) / {1 - base_rate}D)",
    )
    llr = F.expr(f"round(n * ({llr_parts[0]} + coalesce({llr_parts[1]}, 0)), 6)")
    meets_precision = F.col("p") >= max(min_precision, base_rate)
    predictive_df = stats_df.filter(meets_precision & (llr >= min_llr))
    top_df = predictive_df.orderBy(llr.desc(), "term", "recurring").limit(max_terms)
    return np.array(
        [(row.term % 2**64, row.recurring) for row in top_df.collect()], ENTRY_DTYPE
    )


def _is_recurring(n_occurrences: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return n_occurrences >= np.maximum(
        MIN_RECURRING_COUNT, MIN_RECURRING_SHARE * n_words
    )


def _compute_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        terms = Terms(texts)
        word_indices, hashes = terms.occurrences
        text_ids = terms.words.text_of[word_indices]
        pair_keys = hashes + mix64(text_ids.astype(HASH_DTYPE))
        order = np.argsort(pair_keys)
        starts = run_starts(pair_keys[order])
        hashes = hashes[order[starts]]
        text_ids = text_ids[order[starts]]
        is_recurring = _is_recurring(
            np.diff(starts, append=len(order)), terms.words.counts[text_ids]
        )
        targets = rows["target"].to_numpy()[text_ids]
        yield _aggregate_by_term(hashes, targets, recurring=False)
        yield _aggregate_by_term(
            hashes[is_recurring], targets[is_recurring], recurring=True
        )


def _aggregate_by_term(
    hashes: np.ndarray, targets: np.ndarray, recurring: bool
) -> pa.RecordBatch:
    order = np.argsort(hashes)
    weight = MIN_RECURRING_COUNT if recurring else 1
    starts = run_starts(hashes[order])
    return pa.record_batch(
        {
            "term": hashes[order[starts]].view(np.int64),
            "recurring": np.full(len(starts), recurring),
            "n_texts": weight * np.diff(starts, append=len(order)),
            "positive": weight * np.add.reduceat(targets[order], starts),
        }
    )
