"""PII detection using regex patterns and a character-level BiLSTM-CRF.

The tagger processes every character. Texts are split into overlapping windows and decoded in
large batches. Overlapping predictions are then resolved per text by selecting the set of
non-overlapping spans with the highest total score.
"""

import io
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.llm.batches import Columns, map_texts
from cellmood.llm.bilstm_crf import OUTSIDE_TAG, BiLstmCrf
from cellmood.llm.pii_examples import SPANS_TYPE
from cellmood.llm.pii_patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    is_plausible,
    pattern_spans,
)
from cellmood.sources.storage import read_file, write_file

# Any span of up to OVERLAP_CHARS - 2 characters fits in some window without touching its edges.
WINDOW_CHARS = 448
OVERLAP_CHARS = 64
_WINDOWS_PER_BATCH = 1_024

# Each group of characters maps to one symbol. Symbol 0 is padding and 1 is out-of-vocabulary.
_CHAR_GROUPS = (
    string.digits,
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    *"@.-+_,:/",
    "([{<",
    ")]}>",
    " \t\xa0",
    "\n\r",
    "!\"#$%&'*;=?\\^`|~",
)
_CHAR_TO_SYMBOL = np.array(
    [
        next((n for n, g in enumerate(_CHAR_GROUPS, 2) if chr(code) in g), 1)
        for code in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingParams:
    """Network and training hyperparameters. Training uses at most ``max_examples`` texts."""

    max_examples: int = 8_000
    example_chars: int = 72
    n_inputs: int = 8
    n_hidden: int = 12
    n_steps: int = 400
    batch_size: int = 32
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    """A sequence tagger for the PII kinds in ``KINDS``."""

    network: BiLstmCrf

    @classmethod
    def fit(
        cls, examples: DataFrame, params: TrainingParams = TrainingParams()
    ) -> "Tagger":
        """Train on short texts, such as sentences, from the ``text`` and ``spans`` columns.

        The result is independent of partitioning. Null texts are skipped, and null spans are
        treated as empty. With no training examples, the tagger predicts no spans.
        """
        sampled_rows = (
            examples.filter("text IS NOT NULL")
            .select("text", "spans")
            .orderBy(F.xxhash64("text", F.lit(params.seed)), "text", "spans")
            .limit(params.max_examples)
            .collect()
        )
        rng = np.random.default_rng(params.seed)
        sizes = len(_CHAR_GROUPS) + 2, len(KINDS), params.n_inputs, params.n_hidden
        network = BiLstmCrf.untrained(*sizes, rng)
        if not sampled_rows:
            network.weights["emission"][...] = 0
            return cls(network)
        width = params.example_chars
        crops = [
            _crop_example(text, spans or [], width, rng) for text, spans in sampled_rows
        ]
        symbols, tags = (np.stack(arrays, axis=1) for arrays in zip(*crops))
        network.train(symbols, tags, params.n_steps, params.batch_size, rng)
        return cls(network)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a tagger from weights written by :meth:`save`."""
        return cls(BiLstmCrf(dict(np.load(io.BytesIO(read_file(spark, path))))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to a new ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez(buffer, **self.network.weights)
        write_file(spark, path, buffer.getvalue())

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's sorted, non-overlapping spans that pass the plausibility checks."""
        candidates: list[dict[Span, float]] = [{} for _ in texts]
        for text_index, span, score in self._window_spans(texts):
            if is_plausible(texts[text_index], span):
                candidates[text_index][span] = max(
                    candidates[text_index].get(span, 0.0), score
                )
        return [resolve_overlaps(span_scores) for span_scores in candidates]

    def _window_spans(self, texts: Sequence[str]) -> Iterator[tuple[int, Span, float]]:
        """Yield ``(text_index, span, score)`` for the predictions in each window.

        Spans that touch a window boundary inside the text are skipped, as they may be truncated.
        """
        encoded = [_encode(text) for text in texts]
        windows = [
            (text_index, offset)
            for text_index, text in enumerate(texts)
            for offset in range(
                0,
                max(len(text) - OVERLAP_CHARS, bool(text)),
                WINDOW_CHARS - OVERLAP_CHARS,
            )
        ]
        n_batches = -(-len(windows) // _WINDOWS_PER_BATCH)
        for batch in (
            windows[batch_index::n_batches] for batch_index in range(n_batches)
        ):
            symbols = np.zeros((len(batch), WINDOW_CHARS), np.uint8)
            for row, (text_index, offset) in zip(symbols, batch):
                window_symbols = encoded[text_index][offset : offset + WINDOW_CHARS]
                row[: len(window_symbols)] = window_symbols
            tags, emissions = self.network.decode(np.ascontiguousarray(symbols.T))
            for window_index, kind, start, end, score in _decode_spans(tags, emissions):
                text_index, offset = batch[window_index]
                length = len(texts[text_index])
                is_truncated = (start == 0 and offset > 0) or (
                    end == WINDOW_CHARS and offset + end < length
                )
                if not is_truncated and offset + start < length:
                    yield text_index, Span(
                        kind, offset + start, min(offset + end, length)
                    ), score


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII and return ``doc_id``, ``pattern_spans`` and ``spans`` for each document.

    ``pattern_spans`` contains the pattern matches; ``spans`` also includes the tagger's predictions.
    Both are arrays of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), sorted
    by kind in ``KINDS`` order and then by start. A prediction that overlaps a pattern match is
    dropped, and its uncovered ranges are re-tagged separately in case they contain adjacent PII.

    Null or empty texts have no spans, and long texts are never truncated. Returns one row per input
    row, including duplicates and rows with a null id.
    """
    schema = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return map_texts(docs, partial(_detect_spans, tagger), schema, slice_bytes=1 << 22)


def resolve_overlaps(span_scores: dict[Span, float]) -> list[Span]:
    """Select non-overlapping spans with the highest total score (weighted interval scheduling)."""
    spans = sorted(span_scores, key=lambda span: (span.end, span))
    ends = [span.end for span in spans]
    totals = [0.0]
    for span in spans:
        totals.append(
            max(totals[-1], totals[bisect_right(ends, span.start)] + span_scores[span])
        )
    selected, n_remaining = [], len(spans)
    while n_remaining:
        if totals[n_remaining] > totals[n_remaining - 1]:
            selected.append(spans[n_remaining - 1])
            n_remaining = bisect_right(ends, selected[-1].start)
        else:
            n_remaining -= 1
    return selected[::-1]


def _detect_spans(tagger: Tagger, texts: pa.StringArray) -> Columns:
    strings = texts.to_pylist()
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    matches = [
        pattern_spans(text) if may_match else []
        for text, may_match in zip(strings, prefilter_mask)
    ]
    coverage = list(map(_coverage_mask, strings, matches))
    tagged = tagger.tag(strings)
    uncovered = [
        (i, *bounds)
        for i, spans in enumerate(tagged)
        for bounds in _find_uncovered_ranges(coverage[i], spans)
    ]
    retagged = tagger.tag([strings[i][start:end] for i, start, end in uncovered])
    for (i, offset, _), relative_spans in zip(uncovered, retagged):
        absolute_spans = (
            Span(kind, offset + start, offset + end)
            for kind, start, end in relative_spans
        )
        tagged[i] += [span for span in absolute_spans if is_plausible(strings[i], span)]
    return {
        "pattern_spans": matches,
        "spans": list(map(_merge_spans, coverage, matches, tagged)),
    }


def _coverage_mask(text: str, spans: list[Span]) -> np.ndarray:
    is_covered = np.zeros(len(text), bool)
    for span in spans:
        is_covered[span.start : span.end] = True
    return is_covered


def _find_uncovered_ranges(
    is_taken: np.ndarray, tagged: list[Span]
) -> Iterator[list[int]]:
    """Yield ``[start, end]`` for each uncovered range of the spans that overlap ``is_taken``."""
    for _, start, end in tagged:
        if is_taken[start:end].any():
            boundaries = np.flatnonzero(
                np.diff(is_taken[start:end], prepend=True, append=True)
            )
            yield from (start + boundaries).reshape(-1, 2).tolist()


def _merge_spans(
    is_taken: np.ndarray, certain: list[Span], tagged: list[Span]
) -> list[Span]:
    new_spans = [span for span in tagged if not is_taken[span.start : span.end].any()]
    return sorted(
        certain + new_spans, key=lambda span: (KINDS.index(span.kind), span.start)
    )


def _encode(text: str) -> np.ndarray:
    return _CHAR_TO_SYMBOL.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def _decode_spans(tags: np.ndarray, emissions: np.ndarray) -> Iterator[tuple]:
    """Decode BIO tags into ``(window_index, kind, start, end, score)`` tuples.

    The score is the softplus of the span's total emission margin over the outside tag.
    """
    for start, window_index in np.argwhere(tags & 1).tolist():
        begin_tag = int(tags[start, window_index])
        end = start + 1
        while end < len(tags) and tags[end, window_index] == begin_tag + 1:
            end += 1
        scores = emissions[start:end, :, window_index]
        margins = (
            scores[np.arange(end - start), tags[start:end, window_index]]
            - scores[:, OUTSIDE_TAG]
        )
        yield window_index, KINDS[begin_tag // 2], start, end, float(
            np.logaddexp(0, margins.sum())
        )


def _crop_example(
    text: str, spans: Sequence[Span], width: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and BIO tags for a ``width``-character crop, around a random span if any."""
    symbols, tags = np.zeros((2, len(text) + width), np.intp)
    symbols[: len(text)] = _encode(text)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
    _, start, end = (
        spans[rng.integers(len(spans))] if spans else (None, *[len(text) // 2] * 2)
    )
    offset = rng.integers(min(max(end + 2 - width, 0), start), start + 1)
    tags = tags[offset : offset + width]
    is_span_start = (tags != OUTSIDE_TAG) & (np.diff(tags, prepend=OUTSIDE_TAG) != 0)
    return symbols[offset : offset + width], tags - is_span_start
