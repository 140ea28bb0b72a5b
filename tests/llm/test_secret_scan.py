"""Check secret spans against Python regexes and the randomness tests against known tokens.

All credentials in this module are fake.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from cellmood.llm.queries import secret_findings
from cellmood.llm.randomness import (
    run_randomness_tests,
    benjamini_hochberg,
    normal_upper_tail,
)
from cellmood.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.samples import collect_sorted_by_id, create_documents_df

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        ": ",
        "=",
        "'",
        " ",
        "😀",
        "AKIA",
        "Z7" * 6,
        "0a" * 7,
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [
        ("f" * 24 + " ") * 3_000
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts, collect_sorted_by_id(secret_findings(spark, str(tmp_path)))
    ):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
            for match in filter(is_valid, re.finditer(pattern, text))
        )
        expected_spans = [span for *_, span in spans]
        counts = Counter(span.partition(":")[0] for span in expected_spans)
        assert [row[f"n_{kind}"] for kind in RULES] == [counts[kind] for kind in RULES]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_detects_random_keys_but_not_identifiers(spark):
    rng = random.Random(1)
    base32 = string.ascii_uppercase + "234567"
    alphabets = [BASE62, BASE62 + "+/", BASE62 + "-_", base32, BASE62[:16]]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(60)
    ]
    nouns = "user account session manager factory request handler buffer index table value".split()
    suffixes = ["2", "64", ""]
    identifiers = [
        "".join(map(str.title, rng.sample(nouns, 4))) + rng.choice(suffixes)
        for _ in keys
    ]
    non_secrets = [
        BASE62,
        "DEADBEEF01" * 4,
        "Ab1" * 12,
        "src/main/java/org/Example2/Main",
        "1" * 22,
    ]
    rows = collect_sorted_by_id(
        scan_secrets(
            create_documents_df(
                spark, [f"é {token}." for token in keys + identifiers + non_secrets]
            )
        )
    )
    findings = [row["secrets"] for row in rows]
    assert findings[:300].count([{"kind": "random", "start": 2, "end": 42}]) >= 285
    assert sum(map(bool, findings[300:600])) <= 6
    assert not any(findings[600:])


def test_tokens_with_unknown_encoding_do_not_affect_other_tokens(spark):
    texts = [
        f"UserAccountManagerFactory2 {'see/a_b-c+d/Other_Path-2 ' * n}"
        for n in (0, 500)
    ]
    assert [
        row["secrets"]
        for row in collect_sorted_by_id(scan_secrets(create_documents_df(spark, texts)))
    ] == [[], []]


def test_randomness_statistics_match_reference_formulas(spark):
    token = "q7Zp0LmXa81bTTk9Rr3cWv5N"
    result = spark.sql(
        f"SELECT {run_randomness_tests('t')} FROM VALUES ('{token}') AS v(t)"
    ).first()[0]
    symbols = np.array([BASE62.index(character) for character in token])
    expected = len(token) / 62
    centred = symbols - symbols.mean()
    chi_squared = (
        (np.bincount(symbols, minlength=62) - expected) ** 2 / expected
    ).sum()
    assert result.encoding == "base62"
    assert result.chi_squared == pytest.approx(chi_squared)
    assert result.n_runs == 1 + np.count_nonzero(
        np.diff(np.digitize(symbols, [10, 36]))
    )
    serial_correlation = centred @ np.roll(centred, 1) / (centred @ centred)
    assert result.serial_correlation == pytest.approx(serial_correlation)
    for z, tail in (
        spark.range(-4, 9).selectExpr("id", normal_upper_tail("double(id)")).collect()
    ):
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=0.003)


def test_benjamini_hochberg_applies_weighted_step_up_procedure(spark):
    def get_significant_p_values(*hypotheses):
        structs_sql = ", ".join(
            f"named_struct('p', {p}D, 'weight', {weight}D)" for p, weight in hypotheses
        )
        return spark.sql(
            f"SELECT {benjamini_hochberg(f'array({structs_sql})', 0.05)}.p"
        ).first()[0]

    assert get_significant_p_values((0.03, 1), (0.04, 1)) == [0.03, 0.04]
    assert get_significant_p_values((0.03, 1), (0.9, 1)) == []
    assert get_significant_p_values((0.03, 3), (0.9, 1)) == [0.03]


def test_redaction_merges_overlapping_secrets(spark):
    texts = [
        f"😀 token={'0a' * 12}xyz, then AKIA{'Z7' * 8}",
        "0a" * 12,
        "clean",
        "",
        None,
    ]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            redact_secrets(create_documents_df(spark, texts))
        )
    ] == [
        "😀 [SECRET], then [SECRET]",
        "[SECRET]",
        *texts[2:],
    ]
