"""End-to-end pipeline tests using synthetic documents that exercise every stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cellmood.llm.corpus import DOCUMENT_COLUMNS
from cellmood.llm.tokenization import decode_documents
from cellmood.sources.storage import latest_output_path
from tests.llm.samples import collect_sorted_by_id, replace_random_words, generate_text

BENCHMARK_ITEM = generate_text(25, 1_000)


def write_corpus(corpus_dir, rows):
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    extra_columns = dict.fromkeys(
        ["lang", "source", "score", "contaminated", "original"], nulls
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": nulls.cast(pa.int64()),
            **extra_columns,
        },
        "labels": {"doc_id": [0, 1, 1, 3, None], "toxic": [1, 0, 0, None, 1]},
        "benchmark": {"item_id": [1, 2], "text": [BENCHMARK_ITEM, None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, piece_model):
    texts = {
        n: generate_text(90, n) + " you stupid worthless scum" * (n % 10 == 0)
        for n in range(200)
    }
    texts |= {
        201: texts[1],
        202: replace_random_words(texts[2], 1, 0),
        203: f"{generate_text(50, 203)} {BENCHMARK_ITEM}",
    }
    texts |= {
        204: "its password=not-a-real-one here",
        205: None,
        206: "",
        207: generate_text(30_000, 207),
    }
    corpus_dir = write_corpus(
        tmp_path, [*texts.items(), (5, texts[5]), (None, "no id")]
    )
    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))

    expected_ids = {*texts, None}
    dropped_ids_by_stage = [set(range(0, 200, 10)), {201, 202}, {203}, set()]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage_df = spark.read.parquet(
            latest_output_path(spark, str(tmp_path / "out"), name)
        )
        expected_ids -= dropped_ids
        assert tuple(stage_df.columns) == DOCUMENT_COLUMNS
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == expected_ids
    assert stage_df.filter("n_chars IS NOT NULL").select(
        "doc_id", "n_chars"
    ).collect() == [(204, 17)]

    texts |= {204: "its [SECRET] here", 205: "", None: "no id"}
    decoded_rows = collect_sorted_by_id(decode_documents(tokens_df, piece_model))
    assert len(decoded_rows) == len(expected_ids)
    assert all(row["text"] == texts[row["doc_id"]] for row in decoded_rows)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
