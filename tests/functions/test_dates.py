from datetime import datetime

import pytest

from cellmood.functions.dates import (
    COMPACT_DATE,
    DAY_MONTH,
    DAY_MONTH_TIME,
    DAY_MONTH_YEAR,
)
from tests.tables import make_df

DAYS_AND_MONTHS = [
    f"{day:0{width}}.{month:0{width}}"
    for day in range(33)
    for month in range(14)
    for width in (1, 2)
]


def read(spark, date_format, texts):
    field_exprs = (date_format.read(field, "text") for field in date_format.fields)
    return make_df(spark, "text string", *texts).selectExpr(*field_exprs).collect()


def parse_with_strptime(text, pattern, fields):
    try:
        return tuple(
            getattr(datetime.strptime(text, pattern), field) for field in fields
        )
    except ValueError:
        return (None,) * len(fields)


def test_dates_without_year_assume_leap_year(spark):
    expected = [
        parse_with_strptime(f"{t}.2000", "%d.%m.%Y", DAY_MONTH.fields)
        for t in DAYS_AND_MONTHS
    ]
    assert read(spark, DAY_MONTH, DAYS_AND_MONTHS) == expected


def test_two_digit_years_parse_as_2000s(spark):
    pairs = [(text, "23") for text in DAYS_AND_MONTHS] + [
        ("29.2", f"{y:02}") for y in range(100)
    ]
    expected = [
        parse_with_strptime(f"{t}.20{y}", "%d.%m.%Y", DAY_MONTH_YEAR.fields)
        for t, y in pairs
    ]
    assert (
        read(spark, DAY_MONTH_YEAR, [f"{text}.{year}" for text, year in pairs])
        == expected
    )


def test_validates_time_field_ranges(spark):
    times = ("0:0:0", "09:05:07", "23:59:59", "24:00:00", "1:60:00", "1:00:60", "1:00")
    texts = [f"{day} {time}" for day in ("29.02", "1.10", "31.04") for time in times]
    pattern = "%Y %d.%m %H:%M:%S"
    fields = DAY_MONTH_TIME.fields
    expected = [parse_with_strptime(f"2000 {text}", pattern, fields) for text in texts]
    assert read(spark, DAY_MONTH_TIME, texts) == expected


def test_compact_dates_apply_century_leap_year_rule(spark):
    years = (1900, 2000, 2023, 2024, 2100)
    texts = [
        f"{y}{m:02}{d:02}"
        for y in years
        for m in range(14)
        for d in (0, 1, 28, 29, 30, 31)
    ]
    expected = [
        parse_with_strptime(text, "%Y%m%d", COMPACT_DATE.fields) for text in texts
    ]
    assert read(spark, COMPACT_DATE, texts) == expected


@pytest.mark.parametrize(
    ("date_format", "text"),
    [
        (DAY_MONTH, "01.10"),
        (DAY_MONTH_YEAR, "1.10.24"),
        (DAY_MONTH_TIME, "1.10 2:03:04"),
        (COMPACT_DATE, "20241001"),
    ],
)
def test_only_space_padding_is_allowed(spark, date_format, text):
    invalid_texts = [f"{text}\n", f"\t{text}", f"{text}.", f"00{text}", "", None]
    unpadded, padded, *invalid_rows = read(
        spark, date_format, [text, f"  {text} ", *invalid_texts]
    )
    assert None not in unpadded
    assert padded == unpadded
    assert set(invalid_rows) == {(None,) * len(unpadded)}
