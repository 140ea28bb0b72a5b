"""Test near-duplicate grouping against brute-force Jaccard comparison of shingle sets."""

import random
from itertools import combinations, pairwise

import pytest

from cellmood.llm.components import connected_components
from cellmood.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from cellmood.llm.sketches import SimilarityParams
from cellmood.operators.frames import create_report_df
from tests.llm.samples import (
    collect_sorted_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def reference_components(texts, width, threshold_pct):
    shingle_sets = [
        set(zip(*(text.split()[shift:] for shift in range(width)))) for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return find_component_roots(len(texts), edges)


@pytest.mark.parametrize("block_documents", [16, 512])
def test_dense_clusters_chains_and_boilerplate_match_brute_force(
    spark, as_on_a_cluster, block_documents
):
    texts = [replace_random_words(generate_text(150, 0), n % 6, n) for n in range(150)]
    texts += [replace_random_words(texts[n], 1, 1_000 + n) for n in range(4, 150, 6)]
    texts += [
        f"{generate_text(60, 1)} {generate_text(2 + n % 20, 100 + n)}"
        for n in range(100)
    ]
    texts.append(generate_text(1_500, 2))
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 30, 2_000 + step))
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), block_documents=block_documents
    )
    expected = reference_components(texts, 5, 80)
    assert [row["component_id"] for row in collect_sorted_by_id(groups_df)] == expected
    assert 20 < len(set(expected)) < 200


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for seed in range(60):
        words = [f"w{seed}x{n}" for n in range(200)]
        texts += [" ".join(words), " ".join(words[: 170 - seed % 2])]
    rows = collect_sorted_by_id(
        group_near_duplicates(
            create_documents_df(spark, texts), SimilarityParams(1, 85)
        )
    )
    assert [row["kept"] for row in rows] == [True, False, True, True] * 30


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(80, 1)
    docs_df = create_documents_df(
        spark, [text, text, text + " more", text, None, ""], [4, 4, 9, None, 1, 2]
    )
    rows = collect_sorted_by_id(
        drop_near_duplicates(docs_df.selectExpr("*", "doc_id AS kept", "7 AS copy_no"))
    )
    assert [(row["kept"], row["copy_no"]) for row in rows] == [
        (1, 7),
        (2, 7),
        (4, 7),
        (None, 7),
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *pairwise(random.Random(0).sample(range(60), 60)),
        *((99, n) for n in range(70, 99)),
    ]
    root_by_node = dict(
        connected_components(create_report_df(spark, edges, "a long, b long")).collect()
    )
    assert [
        root_by_node.get(node, node) for node in range(100)
    ] == find_component_roots(100, edges)


def test_deduplication_handles_heavily_duplicated_row_and_keeps_null_ids(spark):
    text = " ".join(f"word{n}" for n in range(60))
    other_docs_df = create_documents_df(
        spark, [text + " more", "something else entirely"], [1, 3]
    )
    duplicates_df = spark.range(150_000).selectExpr(
        "if(id < 100, NULL, 2L) AS doc_id", f"'{text}' AS text"
    )
    counts_df = (
        drop_near_duplicates(other_docs_df.unionByName(duplicates_df))
        .groupBy("doc_id")
        .count()
    )
    assert dict(counts_df.collect()) == {1: 1, 3: 1, None: 100}
