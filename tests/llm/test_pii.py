"""Test PII patterns and the BiLSTM-CRF against reference results, and the tagger on unseen text.

All personal data in this module is synthetic.
"""

import hashlib
import random
import re
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from cellmood.llm.bilstm_crf import BiLstmCrf
from cellmood.llm.pii import WINDOW_CHARS, Tagger, find_pii, resolve_overlaps
from cellmood.llm.pii_examples import generate_labelled_snippets, make_snippet
from cellmood.llm.pii_patterns import Span, is_plausible, passes_luhn, pattern_spans
from cellmood.llm.queries import pii_findings
from tests.llm.samples import collect_sorted_by_id, create_documents_df, generate_text

RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"..@-+ (_aé1",
        "00",
        ".25",
        "256",
        "b.c",
        "4111 1111 ",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(5_000)]
    assert list(map(pattern_spans, texts)) == list(map(plain_spans, texts))
    assert {span.kind for text in texts for span in pattern_spans(text)} == set(RULES)
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")


def test_report_lists_pattern_spans_without_false_positives(spark, tiny_dir):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(texts, collect_sorted_by_id(pii_findings(spark, tiny_dir))):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in plain_spans(text)
        )
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [
            expected_spans.count(kind) for kind in RULES
        ]
        assert row["spans"] == expected_spans


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = BiLstmCrf.untrained(4, 1, 3, 2, rng).weights
    return BiLstmCrf(
        {name: rng.normal(size=values.shape) for name, values in weights.items()}
    )


def test_gradients_match_finite_differences(network):
    symbols = np.array([[0, 1, 2, 3, 1], [3, 3, 0, 1, 2]]).T
    tags = np.array([[0, 1, 2, 0, 1], [1, 2, 2, 1, 0]]).T
    loss, gradients = network.loss_and_gradients(symbols, tags)
    for name, values in network.weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                network.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-7
            values[index] -= 1e-7
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, abs=1e-5
            ), name


@pytest.mark.parametrize("outside_bias", [0, 1, 2, 4])
def test_decode_returns_most_likely_tag_sequence(network, outside_bias):
    network.weights["emission"][:, 0, -1] += outside_bias
    for symbols in np.random.default_rng(1).integers(4, size=(4, 4, 1)):
        losses = {
            tags: network.loss_and_gradients(symbols, np.array([tags]).T)[0]
            for tags in product(range(3), repeat=4)
        }
        assert np.exp(-np.array(list(losses.values()))).sum() == pytest.approx(1)
        assert tuple(network.decode(symbols)[0][:, 0]) == min(losses, key=losses.get)


def test_tagger_precision_and_recall_on_unseen_text(tagger):
    rng = random.Random(7)
    texts, spans = zip(
        *(make_snippet(generate_text(40, seed), rng) for seed in range(2_000))
    )
    injected = [(n, span) for n, doc_spans in enumerate(spans) for span in doc_spans]
    expected = {(n, span) for n, span in injected if is_plausible(texts[n], span)}
    predicted = {
        (n, span) for n, doc_spans in enumerate(tagger.tag(texts)) for span in doc_spans
    }
    assert len(predicted & expected) > 0.93 * len(expected)
    assert len(predicted & expected) > 0.97 * len(predicted)


def test_span_is_detected_once_across_window_boundaries(spark, tagger):
    phone = "(212) 555-0147"
    filler = generate_text(400, 1)
    starts = range(WINDOW_CHARS - 100, WINDOW_CHARS + 10)
    texts = [
        f"{filler[: start - 1]} {phone} or pat@example.org {filler}" for start in starts
    ]
    for start, row in zip(
        starts,
        collect_sorted_by_id(find_pii(create_documents_df(spark, texts), tagger)),
    ):
        assert [tuple(span.values()) for span in row["spans"]] == [
            ("email", start + 18, start + 33),
            ("phone", start, start + 14),
        ]
        assert row["pattern_spans"] == row["spans"][:1]


def test_resolve_overlaps_selects_highest_scoring_disjoint_spans():
    rng = random.Random(0)
    for _ in range(50):
        starts = sorted(rng.sample(range(20), 7))
        scores = {
            Span("ip", start, start + rng.randint(1, 6)): rng.random()
            for start in starts
        }
        subsets = (subset for n in range(8) for subset in combinations(scores, n))
        disjoint = [
            list(s) for s in subsets if all(a.end <= b.start for a, b in pairwise(s))
        ]
        assert resolve_overlaps(scores) == max(
            disjoint, key=lambda spans: sum(map(scores.get, spans))
        )


def test_reloaded_tagger_matches_original_and_untrained_tagger_finds_no_spans(
    spark, tagger, tmp_path
):
    texts = ["write to pat [at] example [dot] org or ring 212-555-0147"]
    tagger.save(spark, str(tmp_path / "tagger.npz"))
    assert (
        Tagger.load(spark, str(tmp_path / "tagger.npz")).tag(texts)
        == tagger.tag(texts)
        != [[]]
    )
    assert Tagger.fit(generate_labelled_snippets(create_documents_df(spark, []))).tag(
        texts
    ) == [[]]
