"""Compare corpus queries with their reference SQL on the columns that the SQL can compute."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellmood.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, replace_random_words, generate_text

STATEMENTS = {
    "repetition_counts": queries.repetition_quality,
    "shingle_components": queries.near_duplicate_groups,
    "payload_revisits": queries.archived_pages,
    "license_phrases": queries.license_labels,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO\twords",
        "CC-BY-NC cc by nc; under the MIT license, Apache License (version 2) cc by",
        "nc under the mit licenseé",
        "a b a b a b\n\n \na b a b a b\r\na b a b a b\n#*<>",
        *(
            replace_random_words(generate_text(120, 1), n_edits, n_edits)
            for n_edits in range(6)
        ),
        *["é" * 50, "e" * 99] * 3,
    ]
    ids = pa.array(range(len(texts), 0, -1))
    corpus_dir = tmp_path_factory.mktemp("corpus")
    urls = [None if i % 3 else "http://example.com/a b" for i in range(len(texts))]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": urls, "html": texts}),
        corpus_dir / "pages.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, folder):
    sf_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        statement = (
            Path(queries.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = STATEMENTS[name](spark, sf_dir).toArrow()
    assert_same_rows(actual.select(range(expected.num_columns)), expected)
