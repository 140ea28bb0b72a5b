import pytest

from cellmood.operators import encoding
from cellmood.operators.encoding import (
    MAX_INLINE_CATEGORIES,
    CategoryCodes,
    label_encode,
)
from tests.tables import make_df, collect_sorted_rows


@pytest.fixture(
    autouse=True, params=[9999, 0], ids=["collected", "ranked on the cluster"]
)
def both_ways_to_fit(request, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_COLLECTED_VALUES", request.param)


def encode(spark, values):
    encoded_df, cardinalities = label_encode(
        make_df(spark, "nth int, x double", *enumerate(values)), ["x"]
    )
    assert encoded_df.dtypes == [("nth", "int"), ("x", "int")]
    return [code for _, code in collect_sorted_rows(encoded_df)], cardinalities["x"]


def test_imputes_median_and_assigns_codes_in_lexicographic_order(spark):
    assert encode(spark, [1.0, 2.0, 10.0, 10.0, None]) == ([0, 2, 1, 1, 3], 4)


def test_all_null_column_has_one_category(spark):
    assert encode(spark, [None, None]) == ([0, 0], 1)


@pytest.mark.parametrize(
    "values",
    [
        [
            -10.0,
            -2.0,
            -1.5,
            -1.0,
            -0.5,
            0.0,
            0.25,
            1.0,
            4 / 3,
            1.5,
            10.5,
            19.0,
            1e7,
            2147483647.0,
        ],
        [n / 2 for n in range(-40, 4 * MAX_INLINE_CATEGORIES)],
    ],
    ids=["looked up in the plan", "joined"],
)
def test_code_order_matches_sorted_decimal_strings(spark, as_on_a_cluster, values):
    sorted_strings = sorted(map(str, values))
    assert encode(spark, values) == (
        [sorted_strings.index(str(value)) for value in values],
        len(values),
    )


def test_saved_codes_impute_fitted_median_and_map_unseen_values_to_null(
    spark, tmp_path
):
    codes = CategoryCodes.fit(make_df(spark, "x int", 1, 2, 10), ["x", "absent"])
    codes.save(str(tmp_path / "codes"))
    new_df = make_df(spark, "nth int, x int", (0, 10), (1, None), (2, 7))
    encoded_df = CategoryCodes.load(spark, str(tmp_path / "codes")).apply(new_df)
    assert collect_sorted_rows(encoded_df) == [(0, 1), (1, 2), (2, None)]
