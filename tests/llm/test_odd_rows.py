"""Test each per-row operator with nulls, duplicates, column name collisions and empty input."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from cellmood.llm.decontamination import find_contamination
from cellmood.llm.licenses import scan_licenses
from cellmood.llm.near_duplicates import group_near_duplicates
from cellmood.llm.pii import find_pii
from cellmood.llm.repetition import measure_repetition
from cellmood.llm.secret_scan import scan_secrets
from cellmood.llm.tokenization import encode_documents
from cellmood.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

# Expected output of each operator for null or empty text.
EMPTY_TEXT_RESULTS = {
    "pii": {"pattern_spans": [], "spans": []},
    "near_duplicates": {"n_shingles": 0, "kept": True},
    "repetition": {"n_words": 0, "dup_5gram_char_share": 0, "repetitive": False},
    "toxicity": {"score": 0},
    "secrets": {"secrets": []},
    "decontamination": {"contaminated": False, "item_id": None, "coverage": 0},
    "licenses": {"n_words": 0, "matches": [], "score": 0},
    "tokens": {"n_tokens": 0, "token_ids": [], "round_trips": True},
}


@pytest.fixture(scope="module")
def operators(spark, tagger, piece_model):
    benchmark_df = create_documents_df(
        spark, [None, "", generate_text(20, 0)], [1, 2, None]
    ).toDF("item_id", "text")
    return {
        "pii": partial(find_pii, tagger=tagger),
        "near_duplicates": group_near_duplicates,
        "repetition": measure_repetition,
        "toxicity": partial(
            score_toxicity, model=fit_toxicity(create_documents_df(spark, []))
        ),
        "secrets": scan_secrets,
        "decontamination": partial(find_contamination, benchmark=benchmark_df),
        "licenses": scan_licenses,
        "tokens": partial(encode_documents, model=piece_model),
    }


@pytest.mark.parametrize("name", EMPTY_TEXT_RESULTS)
def test_operator_handles_edge_case_rows(spark, operators, name):
    empty_result_df = operators[name](create_documents_df(spark, []))
    assert empty_result_df.count() == 0

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, 1),
        "said twice",
        "said twice",
        "no id",
    ]
    docs_df = create_documents_df(
        spark, texts, [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None]
    )
    colliding_columns = {
        *empty_result_df.columns,
        "row",
        "root",
        "value",
        "leak",
        "kept",
        "n",
        "hit",
    } - {"doc_id"}
    result_df = operators[name](
        docs_df.withColumns({column: F.lit("extra") for column in colliding_columns})
    )
    rows = collect_sorted_by_id(result_df)

    assert result_df.dtypes == empty_result_df.dtypes
    assert [row["doc_id"] for row in rows] == [
        row["doc_id"] for row in collect_sorted_by_id(docs_df)
    ]
    assert rows[-2] == rows[-3]
    for row in rows[:2]:
        assert {
            key: row[key] for key in EMPTY_TEXT_RESULTS[name]
        } == EMPTY_TEXT_RESULTS[name]
