"""Tests for benchmark contamination detection. The questions are synthetic."""

import pyarrow.parquet as pq

from cellmood.llm.decontamination import find_contamination
from cellmood.llm.queries import benchmark_contamination
from tests.llm.samples import collect_sorted_by_id, create_documents_df, generate_text

TRIP_TEMPLATE = (
    "{0} cycles {2} to the lake and then walks {3} with {1}. If {1} turns back after {3}, "
    "how far does {0} travel in total on that day?"
)
BENCHMARK_ITEMS = [
    TRIP_TEMPLATE.format("Alice", "Bob", "12 km", "3 km"),
    "Which river flows through the old town?",
    generate_text(60, 1),
]


def collect_contamination_results(spark, texts, items=BENCHMARK_ITEMS, **options):
    docs_df = create_documents_df(
        spark,
        [f"{generate_text(30, 2)}. {text} {generate_text(30, 3)}" for text in texts],
    )
    benchmark_df = create_documents_df(spark, items).toDF("item_id", "text")
    return collect_sorted_by_id(find_contamination(docs_df, benchmark_df, **options))


def test_detects_copies_and_template_variants(spark):
    texts = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0].upper(),
        TRIP_TEMPLATE.format("Mary Ann", "Chidi", "7.5 miles", "twenty five yards"),
        TRIP_TEMPLATE.format("Alice", "Bob", "1,200m", "90m"),
        "which river, flows through\nthe old town",
        " ".join(BENCHMARK_ITEMS[2].split()[20:33]),
    ]
    rows = collect_contamination_results(spark, texts)
    assert all(row["contaminated"] for row in rows)
    assert [row["item_id"] for row in rows] == [0, 0, 0, 0, 1, 2]
    assert [row["n_changed"] for row in rows] == [0, 0, 10, 6, 0, 0]


def test_inconsistent_slots_and_short_overlaps_are_not_flagged(spark):
    inconsistent_text = (
        "Dana cycles 1 m to the lake and then walks 2 miles with Eli. If Fay turns back after "
        "4 hours, how far does Gus travel in total on that day?"
    )
    rows = collect_contamination_results(
        spark,
        [inconsistent_text, " ".join(BENCHMARK_ITEMS[2].split()[:9]), "the old town"],
    )
    assert not any(row["contaminated"] for row in rows)
    assert [row["item_id"] for row in rows] == [0, 2, None]
    assert rows[0]["coverage"] == 1 and rows[0]["slot_consistency"] == 0.5


def test_block_size_does_not_affect_results_and_ties_use_smallest_id(spark):
    texts = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[1] + BENCHMARK_ITEMS[2][:120], "clean"]
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[1], BENCHMARK_ITEMS[1] + "!"]
    rows = collect_contamination_results(spark, texts, items)
    assert [row["item_id"] for row in rows] == [0, 1, 2, 1, None]
    assert collect_contamination_results(spark, texts, items, block_bytes=250) == rows
    assert not any(
        row["contaminated"] for row in collect_contamination_results(spark, texts, [])
    )


def test_sample_corpus_contamination_matches_substring_search(spark, small_dir):
    docs, items = (
        pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    passages = [item["text"].upper() for item in items]
    texts = {doc["doc_id"]: doc["text"].upper() for doc in docs}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(p in text for p in passages)
    }
    contaminated_rows = (
        benchmark_contamination(spark, small_dir).filter("contaminated").collect()
    )
    assert {row.doc_id for row in contaminated_rows} == expected_ids != set()
