import pytest

from cellmood.functions.numbers import is_number
from cellmood.operators.profiling import (
    approx_medians,
    approx_profile,
    audit_key,
    profile_columns,
)
from tests.tables import make_df, collect_sorted_rows


def test_profile_counts_raw_values(spark):
    df = make_df(
        spark, "x string, n int", *((x, 1) for x in (",5", "0,5", "", "", None))
    )
    assert collect_sorted_rows(profile_columns(df, {"x": is_number})) == [
        ("n", "int", 5, 5, 1, 0),
        ("x", "string", 5, 4, 4, 2),
    ]


def test_empty_table_profile_has_one_row_per_column(spark):
    empty_df = spark.range(0)
    assert collect_sorted_rows(profile_columns(empty_df)) == [
        ("id", "bigint", 0, 0, 0, 0)
    ]
    assert collect_sorted_rows(approx_profile(empty_df)) == [("id", 0, 0, 0)]
    assert collect_sorted_rows(approx_medians(empty_df, ["id"])) == [("id", 0, 0, None)]
    assert collect_sorted_rows(audit_key(empty_df, {"id": "id"})) == [
        (0, 0, 0, 0, 0, 0)
    ]


def test_approx_distinct_count_includes_empty_string(spark):
    df = make_df(
        spark, "x string, y int", ("", None), ("a", None), ("A", None), (None, None)
    )
    assert collect_sorted_rows(approx_profile(df)) == [("x", 4, 3, 3), ("y", 4, 0, 0)]


def test_approx_median_is_within_tolerance_on_large_input(spark, as_on_a_cluster):
    df = spark.range(0, 1_000_001, 1, 5).selectExpr("id", "int(NULL) AS empty")
    empty_stats, id_stats = collect_sorted_rows(approx_medians(df, df.columns))
    assert empty_stats == ("empty", 0, 1_000_001, None)
    assert id_stats == ("id", 1_000_001, 0, pytest.approx(500_000, abs=1_000))


def test_audit_key_treats_same_value_in_different_column_as_conflict(spark):
    duplicate_rows = [(1, "a", None)] * 3
    conflicting_rows = [(2, "a", None), (2, None, "a")]
    other_rows = [(3, "a", "b"), (None, "a", "b"), (None, "c", "d")]
    df = make_df(
        spark,
        "id int, x string, y string",
        *duplicate_rows,
        *conflicting_rows,
        *other_rows,
    )
    assert audit_key(df, {"id": "id"}).head().asDict() == {
        "n_rows": 8,
        "n_keyless": 2,
        "n_keys": 3,
        "n_repeated": 2,
        "n_conflicting": 1,
        "max_rows": 3,
    }
