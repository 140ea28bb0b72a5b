"""Tests for size-limited sampling of model training data."""

from cellmood.llm.corpus import sample_texts
from tests.llm.samples import create_documents_df


def test_duplicate_rows_do_not_change_sample(spark):
    docs_df = create_documents_df(spark, [f"text {i}" for i in range(500)])
    expected, actual = (
        sorted(sample_texts(df, df.select("doc_id"), 40, seed=3).collect())
        for df in (docs_df, docs_df.unionByName(docs_df))
    )
    assert len(expected) == 40
    assert expected == actual


def test_skewed_id_does_not_shrink_sample_or_exceed_limit(spark):
    docs_df = spark.range(20_000).selectExpr(
        "if(id < 50, id, 0) AS doc_id", "string(id) AS text"
    )
    sample = dict(sample_texts(docs_df, docs_df.select("doc_id"), 60, seed=0).collect())
    assert sample == {0: "9999", **{doc_id: str(doc_id) for doc_id in range(1, 50)}}
