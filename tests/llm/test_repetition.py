"""Test repetition metrics against a reference implementation that compares n-grams directly."""

import random
import re
from collections import Counter

import pytest

from cellmood.llm.repetition import COVERAGE_WIDTHS, TOP_WIDTHS, measure_repetition
from tests.llm.samples import collect_sorted_by_id, create_documents_df, generate_text


def reference_repetition_ratios(text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text)
    char_counts = {}
    for width in (*TOP_WIDTHS, *COVERAGE_WIDTHS):
        ngrams = list(zip(*(words[shift:] for shift in range(width))))
        if width in TOP_WIDTHS:
            duplicate_chars = [
                (n - 1) * len("".join(ngram)) for ngram, n in Counter(ngrams).items()
            ]
            char_counts[f"top_{width}gram"] = min(
                max(duplicate_chars, default=0), len("".join(words))
            )
        else:
            duplicate_starts = [
                start for start, ngram in enumerate(ngrams) if ngram in ngrams[:start]
            ]
            covered_indices = {
                start + offset for start in duplicate_starts for offset in range(width)
            }
            char_counts[f"dup_{width}gram"] = sum(
                len(words[i]) for i in covered_indices
            )
    lines = [line for line in text.split("\n") if tokenize(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    char_counts["dup_line"] = len("".join(tokenize(" ".join(duplicate_lines))))
    ratios = {
        f"{name}_char_share": n / max(len("".join(words)), 1)
        for name, n in char_counts.items()
    }
    return ratios | {"dup_line_share": len(duplicate_lines) / max(len(lines), 1)}


def test_repetition_ratios_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "é😀 ", "a\n", "a b c d e f ", "\n", "long-word\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    for text, row in zip(
        texts,
        collect_sorted_by_id(measure_repetition(create_documents_df(spark, texts))),
    ):
        expected = reference_repetition_ratios(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_flags_only_highly_repetitive_texts(spark):
    body = "\n".join(generate_text(30, seed) for seed in range(10))
    phrase = generate_text(12, 99)
    texts = [
        body,
        body,
        f"{phrase}\n{body}\n{phrase}",
        body + f" {phrase}" * 8,
        "spam\n" * 9,
    ]
    rows = collect_sorted_by_id(
        measure_repetition(create_documents_df(spark, texts).coalesce(1))
    )
    assert [row["repetitive"] for row in rows] == [False, False, False, True, True]
