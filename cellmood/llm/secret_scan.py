"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Three regexes match well-known credential formats. Other long tokens go through the tests in
:mod:`cellmood.llm.randomness` and are reported as ``random`` if too random to be an identifier.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellmood.functions.expressions import literal, struct_of
from cellmood.llm.randomness import (
    NOT_ENCODED,
    run_randomness_tests,
    benjamini_hochberg,
    let,
)
from cellmood.operators.frames import project, with_columns

ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"
PLACEHOLDER = "[SECRET]"

_TEXT = "coalesce(string(text), '')"


@dataclass(frozen=True)
class Thresholds:
    """Significance thresholds for flagging a token as a secret in the randomness tests.

    ``false_discovery_rate`` bounds the expected share of ordinary identifiers among a document's
    ``random`` findings. Tokens with ``p_random`` below ``patterned_below`` count as dummy values.
    """

    false_discovery_rate: float = 0.05
    patterned_below: float = 1e-4


def scan_secrets(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` spans, per document.

    Offsets are zero-based code points, and the end is exclusive. Spans are sorted by start, then
    by kind: ``assign``, ``access``, ``hex``, ``random``. Spans of different kinds may overlap, but
    a random token contained in a pattern match is not reported again.

    The false discovery rate is controlled per document, with tokens weighted by length. Longer
    texts therefore need stronger evidence per token, and longer tokens get a looser threshold.

    Null or empty text yields no secrets, and long text is never truncated. Each input row produces
    one output row, including duplicates and rows with a null id.
    """
    return project(
        docs.select("doc_id", "text"),
        ["doc_id"],
        {"secrets": _find_secret_spans(thresholds)},
    )


def redact_secrets(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Replace each secret in ``text`` with :data:`PLACEHOLDER`, merging overlapping spans.

    All rows and other columns are preserved, and null text stays null.
    """
    # The first span of an overlapping group emits the preceding text; the rest only extend its end.
    preceding_text = "substr(text, done.at + 1, span.start - done.at)"
    merge_expr = struct_of(
        {
            "at": "greatest(done.at, span.end)",
            "parts": f"if(span.start < done.at, done.parts, array_append(done.parts, {preceding_text}))",
        }
    )
    initial = struct_of({"at": "0", "parts": "CAST(array() AS array<string>)"})
    parts = "array_append(done.parts, substr(text, done.at + 1))"
    redacted = f"""aggregate({_find_secret_spans(thresholds)}, {initial}, (done, span) -> {merge_expr},
        done -> if(done.at = 0, text, array_join({parts}, {literal(PLACEHOLDER)})))"""
    return with_columns(docs, {"text": redacted})


def _find_secret_spans(thresholds: Thresholds) -> str:
    value = f"regexp_extract(hit.found, {literal(ASSIGNMENT)}, 2)"
    matches = (
        f"filter({_locate_matches(ASSIGNMENT)}, hit -> length({value}) >= {MIN_ASSIGNED_CHARS})",
        f"if(contains({_TEXT}, 'AKIA'), {_locate_matches(ACCESS_KEY)}, array())",
        _locate_matches(HEX_RUN),
    )
    pattern_spans = ", ".join(
        _to_ranked_spans(expr, rank) for rank, expr in enumerate(matches)
    )
    is_covered = (
        "exists(known, span -> span.start <= hit.start AND hit.end <= span.end)"
    )
    random_tokens = (
        f"filter({_find_random_tokens(thresholds)}, hit -> NOT {is_covered})"
    )
    kinds = ", ".join(map(literal, (*PATTERN_KINDS, RANDOM)))
    span = struct_of(
        {"kind": f"array({kinds})[s.rank]", "start": "s.start", "end": "s.end"}
    )
    sorted_spans = (
        f"sort_array(concat(known, {_to_ranked_spans(random_tokens, len(matches))}))"
    )
    return let(
        {"known": f"concat({pattern_spans})"}, f"transform({sorted_spans}, s -> {span})"
    )


def _find_random_tokens(thresholds: Thresholds) -> str:
    is_encoded = f"NOT {{}} RLIKE {literal(NOT_ENCODED)}".format
    tokens = f"filter({_locate_matches(TOKEN, is_encoded('piece'))}, hit -> {is_encoded('hit.found')})"
    is_patterned = f"tests.p_random < {literal(thresholds.patterned_below)}"
    result_fields = {
        "start": "hit.start",
        "end": "hit.end",
        "weight": "double(length(hit.found))",
        "p": f"if(tests.encoding IS NULL OR {is_patterned}, 1, tests.p_ordinary)",
    }
    result = let({"tests": run_randomness_tests("hit.found")}, struct_of(result_fields))
    scored_tokens = f"transform({tokens}, hit -> {result})"
    return benjamini_hochberg(scored_tokens, thresholds.false_discovery_rate)


def _locate_matches(pattern: str, predicate: str = "true") -> str:
    """Build a SQL expression for the ``start``, ``end`` and ``found`` text of every match.

    The result is empty unless some match, bound as ``piece``, satisfies ``predicate``. Spark has no
    function for all match offsets, so they are computed as prefix sums of match and gap lengths.
    """
    bindings = {
        "gaps": f"split({_TEXT}, {literal(pattern)})",
        "strides": "transform(pieces, (piece, i) -> length(gaps[i]) + length(piece))",
        "ends": _prefix_sums("strides"),
    }
    match = struct_of(
        {"start": "ends[i] - length(piece)", "end": "ends[i]", "found": "piece"}
    )
    matches = let(bindings, f"transform(pieces, (piece, i) -> {match})")
    return let(
        {"pieces": f"regexp_extract_all({_TEXT}, {literal(pattern)}, 0)"},
        f"if(exists(pieces, piece -> {predicate}), {matches}, array())",
    )


def _prefix_sums(values: str) -> str:
    """Build a SQL expression for the prefix sums of a non-empty array (Hillis-Steele scan)."""
    strides = f"transform(sequence(0, int(log2(size({values})))), e -> shiftleft(1, e))"
    scan_step = (
        "transform(sums, (total, i) -> total + if(i < reach, 0, sums[i - reach]))"
    )
    return f"aggregate({strides}, {values}, (sums, reach) -> {scan_step})"


def _to_ranked_spans(matches: str, rank: int) -> str:
    span = struct_of({"start": "hit.start", "rank": str(rank), "end": "hit.end"})
    return f"transform({matches}, hit -> {span})"
