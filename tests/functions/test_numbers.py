import itertools
import math
import re

import pytest

from cellmood.functions import numbers
from cellmood.functions.expressions import lookup_by_key, literal, quote
from cellmood.functions.network import argmax_flag
from tests.tables import INVALID_NUMBERS, make_df


def evaluate(spark, expression, schema, *rows):
    return [
        row[0] for row in make_df(spark, schema, *rows).selectExpr(expression).collect()
    ]


def parse(spark, *texts):
    return evaluate(spark, numbers.parse_decimal_comma("text"), "text string", *texts)


def test_parses_supported_number_formats(spark):
    expected = {
        "1,5": 1.5,
        ",5": 0.5,
        "5,": 5.0,
        "-,5": -0.5,
        "+3.25": 3.25,
        " 1,2E-03  ": 0.0012,
        "0," + "3" * 40: 1 / 3,
        "1e-999": 0.0,
        "1,7976931348623157e308": 1.7976931348623157e308,
    }
    assert parse(spark, *expected) == list(expected.values())


def test_invalid_numbers_parse_to_null(spark):
    # Synthetic malformed values, many of which a plain cast would accept.
    texts = (
        None,
        *INVALID_NUMBERS,
        "inf",
        "0x1p3",
        "1f",
        "\t1",
        "1\n",
        "٣",
        "−1",
        "9" * 400,
        "1,2,3",
    )
    assert parse(spark, *texts) == [None] * len(texts)


def test_parser_matches_grammar_on_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *")
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("1,.+-e ", repeat=n)
    ]
    expected = [
        float(t.replace(",", ".")) if grammar.fullmatch(t) else None for t in texts
    ]
    assert parse(spark, *texts) == expected


def test_normalizes_negative_zero(spark):
    assert math.copysign(1, *parse(spark, "-0")) == 1


def test_truncates_toward_zero_within_64_bits(spark):
    values = (2.7, -2.7, 0.9, -(2.0**63), 2.0**63, 1e30)
    expected = [2, -2, 0, -(2**63), None, None]
    assert evaluate(spark, numbers.truncate("x"), "x double", *values) == expected


def test_rounding_removes_floating_point_error(spark):
    values = (
        0.1 + 0.2,
        -1.0000004,
        2.0000006,
        5e-7,
        -5e-7,
        1e305,
        123456789012.25,
        None,
    )
    expected = [0.3, -1.0, 2.000001, 1e-6, -1e-6, 1e305, 123456789012.25, None]
    assert evaluate(spark, numbers.rounded("x"), "x double", *values) == expected


def test_is_positive_ignores_floating_point_error(spark):
    values = (0.1 + 0.2 - 0.3, 4e-7, 5e-7, -1.0)
    expected = [False, False, True, False]
    assert evaluate(spark, numbers.is_positive("x"), "x double", *values) == expected


def test_safe_ratio_returns_zero_for_zero_divisor(spark):
    ratio = numbers.safe_ratio("a", "b")
    assert evaluate(spark, ratio, "a double, b double", (10.0, 4.0), (10.0, 0.0)) == [
        2.5,
        0.0,
    ]


def test_argmax_flag_marks_types_below_first_argmax(spark):
    flag = argmax_flag("kind", numbers.argmax(["0.1D", "0.3D", "0.1D + 0.2D"]))
    assert evaluate(spark, flag, "kind int", 1, 2, None) == [1.0, 0.0, 0.0]


def test_magnitude_buckets_preserve_order(spark):
    values = (-1e308, -2.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.1, 1e308)
    buckets = evaluate(spark, numbers.magnitude_bucket("x", 64), "x double", *values)
    assert buckets == sorted(set(buckets))


@pytest.mark.parametrize(
    "value", ["it's a \\ path", -3, 2**40, 0.1, -1e-7, math.inf, True, None]
)
def test_literals_round_trip_through_sql(spark, value):
    assert evaluate(spark, literal(value), "x int", 0) == [value]


def test_lookup_by_key_supports_quoted_column_names(spark):
    lookup = lookup_by_key({1: "one"}, quote("a.`#b"))
    assert evaluate(spark, lookup, "`a.``#b` int", 1, 2, None) == ["one", None, None]
