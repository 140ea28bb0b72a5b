import math

import pytest

from cellmood.functions.dates import DAY_MONTH
from cellmood.operators.cleaning import (
    cast_int,
    extract_date_parts,
    fill_constant,
    parse_numbers,
)
from cellmood.operators.frames import select_measures
from cellmood.operators.imputation import fill_median, fill_mode
from cellmood.operators.scaling import Scaling, zscore
from tests.tables import make_df, collect_sorted_rows


def test_parse_numbers_handles_string_numeric_and_missing_columns(spark):
    df = make_df(spark, "a string, `b#1` double", ("1,5", 2.0), (None, math.nan))
    parsed_df = parse_numbers(df, ["a", "b#1", "absent"], fill=-1)
    assert collect_sorted_rows(parsed_df) == [(-1.0, -1.0), (1.5, 2.0)]


def test_fills_nulls_and_truncates_to_int(spark):
    filled_df = fill_constant(make_df(spark, "x double", 2.7, -2.7, None), {"x": 0.0})
    assert collect_sorted_rows(cast_int(filled_df, ["x"])) == [(-2,), (0,), (2,)]


def test_date_parts_replace_date_column(spark):
    parts_df = extract_date_parts(
        make_df(spark, "d string", "01.10", "29.02", "30.02"), {"d": DAY_MONTH}
    )
    assert parts_df.columns == ["d_month", "d_day"]
    assert collect_sorted_rows(parts_df) == [(None, None), (2, 29), (10, 1)]


def test_fill_mode_ignores_missing_dates_and_breaks_ties_by_smallest_value(spark):
    df = make_df(spark, "d string", "02.05", "01.05", "1.5", None, None, "n/a", "n/a")
    assert collect_sorted_rows(fill_mode(df, {"d": DAY_MONTH})) == [("01.05",)] * 5 + [
        ("02.05",),
        ("1.5",),
    ]


def test_date_mode_is_computed_per_split(spark):
    rows = [("a", "1.1"), ("a", None), ("b", "2.2"), ("b", None), ("c", "x")]
    filled_df = fill_mode(
        make_df(spark, "split string, d string", *rows), {"d": DAY_MONTH}, "split"
    )
    assert collect_sorted_rows(filled_df) == [
        ("a", "1.1"),
        ("a", "1.1"),
        ("b", "2.2"),
        ("b", "2.2"),
        ("c", None),
    ]


def test_fill_median_averages_two_middle_values(spark):
    df = make_df(spark, "x int, empty double", (1, None), (2, None), (None, None))
    assert collect_sorted_rows(fill_median(df, ["x", "empty"])) == [
        (1, None),
        (1.5, None),
        (2, None),
    ]
    assert (
        collect_sorted_rows(fill_median(df, ["empty"], default=0.0), "empty")
        == [(0,)] * 3
    )


def test_zscore_uses_sample_stddev_and_returns_null_for_constant_columns(spark):
    df = make_df(spark, "x double, same double", (1.0, 0.1), (2.0, 0.1), (3.0, 0.1))
    assert collect_sorted_rows(zscore(df, ["x", "same"])) == [
        (-1, None),
        (0, None),
        (1, None),
    ]


def test_saved_scaling_applies_to_new_data(spark, tmp_path):
    Scaling.fit(make_df(spark, "x int", 0, 2, 4), ["x"]).save(str(tmp_path / "scaling"))
    scaled_df = Scaling.load(spark, str(tmp_path / "scaling")).apply(
        make_df(spark, "x int", 10)
    )
    assert scaled_df.head().x == pytest.approx(4)


def test_select_measures_returns_numeric_non_id_columns(spark):
    df = make_df(
        spark, "sk_id long, sk_id_old long, name string, x double", (1, 2, "a", 3.0)
    )
    assert select_measures(df, "sk_id") == ["x"]
