import itertools
import random

import pytest
from pyspark.sql import functions as F

from cellmood.operators.ordering import (
    limit_rows,
    add_row_numbers,
    running_totals,
    top_rows,
)
from tests.tables import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_rows_are_numbered_across_partitions(spark):
    rows = [(n % 3, n) for n in random.Random(0).sample(range(5000), 2000)]
    numbered_df, n_rows = add_row_numbers(
        make_df(spark, "a int, b int", *rows), [F.desc("a"), "b"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert n_rows == len(rows)
    assert collect_sorted_rows(numbered_df, "row_no", "a", "b") == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


def test_running_totals_carry_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS n")
    cumulative_df, totals = running_totals(df, "id", {"so_far": "n"}, descending=True)
    expected = list(itertools.accumulate(n % 7 for n in reversed(range(500))))
    assert [
        total for _, _, total in reversed(collect_sorted_rows(cumulative_df))
    ] == expected
    assert totals == {"so_far": expected[-1]}


def test_add_row_numbers_handles_empty_input(spark):
    numbered_df, n_rows = add_row_numbers(spark.range(0), ["id"])
    assert (numbered_df.collect(), numbered_df.dtypes[-1], n_rows) == (
        [],
        ("row_no", "bigint"),
        0,
    )


def test_limits_respect_sort_order(spark):
    df = make_df(spark, "x int", 3, None, 1, 2)
    assert collect_sorted_rows(limit_rows(df, ["x"], 2)) == [(None,), (1,)]
    assert limit_rows(df, ["x"], None).count() == 4
    assert collect_sorted_rows(top_rows(df, [F.desc("x")], 2)) == [(1, 3), (2, 2)]
