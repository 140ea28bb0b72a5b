from collections import Counter

import pytest
from cellmood.operators.splits import (
    assign_folds,
    assign_group_folds,
    assign_ordered_holdout,
    add_label_column,
    separate_splits,
    union_splits,
)
from tests.tables import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_splits_round_trip_through_union_by_name(spark):
    splits = {
        "a": make_df(spark, "x int, y int", (1, 2)),
        "b": make_df(spark, "y int", 3),
    }
    restored = separate_splits(union_splits(splits), splits)
    assert (collect_sorted_rows(restored["a"]), collect_sorted_rows(restored["b"])) == (
        [(1, 2)],
        [(None, 3)],
    )


def test_unlabelled_rows_are_dropped_or_count_as_class_0(spark):
    df = make_df(spark, "y double", 1.0, None)
    assert collect_sorted_rows(add_label_column(df, "y")) == [(1, 1, False)]
    assert collect_sorted_rows(add_label_column(df, "y", False)) == [
        (None, 0, True),
        (1, 1, False),
    ]


def test_holdout_and_fold_sizes_when_rows_do_not_divide_evenly(spark):
    folds_df = assign_folds(
        assign_ordered_holdout(spark.range(11), ["id"]), ["id"], seed=255
    )
    assert collect_sorted_rows(folds_df.filter("is_holdout"), "id", "fold") == [
        (8, None),
        (9, None),
        (10, None),
    ]
    sizes_df = folds_df.filter("NOT is_holdout").groupBy("fold").count()
    assert collect_sorted_rows(sizes_df) == [(1, 2), (2, 2), (3, 2), (4, 1), (5, 1)]


def test_folds_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    folds = collect_sorted_rows(assign_folds(df, ["id"], seed=1))
    assert collect_sorted_rows(assign_folds(df.repartition(3), ["id"], seed=1)) == folds
    assert collect_sorted_rows(assign_folds(df, ["id"], seed=2)) != folds
    for bucket_fn in (lambda key: key % 5, lambda key: key // 200):
        counts = Counter((bucket_fn(key), fold) for key, fold in folds)
        assert len(counts) == 25
        assert max(counts.values()) < 65


def test_group_fold_assignment_is_independent_of_other_rows(spark):
    df = spark.range(5000).selectExpr("id", "id DIV 2 AS owner")
    all_assignments = set(
        collect_sorted_rows(
            assign_group_folds(df, ["owner"], seed=255), "owner", "fold"
        )
    )
    subset_assignments = collect_sorted_rows(
        assign_group_folds(df.filter("id % 3 = 0"), ["owner"], 255), "owner", "fold"
    )
    assert len(all_assignments) == 2500
    assert all_assignments >= set(subset_assignments)
    sizes = Counter(fold for _, fold in all_assignments)
    assert sizes == {fold: pytest.approx(500, abs=100) for fold in range(1, 6)}
