"""Synthetic training data for the PII tagger, generated from an unlabelled corpus.

Corpus snippets are labelled using the regex patterns. Synthetic PII is then injected, covering
formats the patterns miss, along with unlabelled hard negatives such as dates and prices.
"""

import random
import re
import string
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cellmood.llm.batches import Columns, map_texts
from cellmood.llm.corpus import sample_texts
from cellmood.llm.pii_patterns import Span, pattern_spans

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Placeholders: # is a digit, N a number up to 255, H a hex digit, W a word, T a top-level
# domain, and A and D are obfuscated forms of "@" and ".".
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W@W-W.T",
        "WAWDT",
        "W.WAWDT",
        "W##AW.T",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
    "ssn": ("###-##-####",),
}
HARD_NEGATIVE_FORMATS = (
    "20##-0#-1#",
    "##.##.19##",
    "##/##/20##",
    "##:##:##",
    "19##-20##",
    "#.#",
    "#.##.#",
    "$#,###.##",
    "##,###,###",
    "N",
    "####",
    "#######",
    "##%",
    "H" * 18,
    "H" * 32,
    "at W. W",
    "at the W",
    "@W",
    "www.W.T",
)
_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "H": "0123456789abcdef",
    "N": tuple(map(str, range(256))),
    "T": ("com", "org", "net", "edu", "de", "fr", "io"),
    "A": (" [at] ", "[at]", " (at) ", "(at)"),
    "D": (" [dot] ", "[dot]", " (dot) ", "(dot)"),
}
_CONTEXT_CHARS = 120


def generate_labelled_snippets(
    docs: DataFrame, max_documents: int = 1_000, per_document: int = 8, seed: int = 0
) -> DataFrame:
    """Generate ``per_document`` rows of ``text`` and ``spans`` for each sampled document.

    At most ``max_documents`` documents are sampled.
    """
    sample = sample_texts(docs, docs.select("doc_id"), max_documents, seed)
    schema = f"snippets array<struct<text: string, spans: {SPANS_TYPE}>>"
    snippets = map_texts(
        sample, partial(_make_snippet_batch, per_document, seed), schema
    )
    return snippets.selectExpr("inline(snippets)")


def make_snippet(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Return a random snippet and its spans, usually with synthetic PII inserted in the middle."""
    start = rng.randrange(max(len(text) - _CONTEXT_CHARS, 0) + 1)
    words = text[start : start + _CONTEXT_CHARS].split(" ")
    prefix = " ".join(words[: len(words) // 2]) + rng.choice(
        [" ", " ", " ", ": ", "\n"]
    )
    suffix = rng.choice([" ", " ", ". ", ", ", ".\n"]) + " ".join(
        words[len(words) // 2 :]
    )
    prefix, suffix = (
        context if rng.random() < 0.9 else "" for context in (prefix, suffix)
    )

    kind = rng.choice([*PII_FORMATS, "email", "phone", None, None, None, None])
    value = _fill_format(
        rng.choice(
            PII_FORMATS[kind] if kind else (*HARD_NEGATIVE_FORMATS, "W", "W", "W")
        ),
        words,
        rng,
    )
    end = len(prefix) + len(value)
    spans = pattern_spans(prefix) + ([Span(kind, len(prefix), end)] if kind else [])
    spans += [
        Span(span.kind, end + span.start, end + span.end)
        for span in pattern_spans(suffix)
    ]
    return prefix + value + suffix, spans


def _make_snippet_batch(per_document: int, seed: int, texts: pa.StringArray) -> Columns:
    snippets = []
    for text in texts.to_pylist():
        rng = random.Random(zlib.crc32(text.encode()) + seed)
        snippets.append([make_snippet(text, rng) for _ in range(per_document)])
    return {"snippets": snippets}


def _fill_format(template: str, context_words: list[str], rng: random.Random) -> str:
    def sample_word() -> str:
        context_word = re.sub("[^a-z]", "", rng.choice(context_words).lower())[:10]
        synthetic_word = "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))
        )
        return context_word if context_word and rng.random() < 0.5 else synthetic_word

    parts = (
        (
            sample_word()
            if char == "W"
            else rng.choice(_PLACEHOLDER_VALUES.get(char, char))
        )
        for char in template
    )
    return "".join(parts)
