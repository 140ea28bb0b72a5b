import random
import statistics

import pytest

from cellmood.operators.entity_stats import (
    attach_entity_stats,
    entity_stats,
    statistic_names,
)
from cellmood.operators.rollups import (
    entity_mean_score,
    entity_period_rollup,
    session_daily_rollup,
)
from tests.tables import make_df, collect_sorted_rows


def reference_stats(values):
    mode = min(statistics.multimode(values))
    return (
        len(values),
        statistics.fmean(values),
        max(values),
        min(values),
        sum(values),
        mode,
    )


def test_rollup_ignores_null_values_and_drops_null_keys(spark):
    rows = [(1, 1, None), (1, 2, None), (1, None, None), (None, 5, 5.0)]
    df = make_df(spark, "id int, code int, x double", *rows)
    assert collect_sorted_rows(entity_period_rollup(df, ["id"], ["code"], ["x"])) == [
        (1, 1.5, 0)
    ]


def test_daily_rollup_keeps_only_positive_totals(spark):
    rows = [
        (1, 2.0),
        (1, 4.0),
        (1, -1.0),
        (2, 0.0),
        (3, 0.1),
        (3, 0.2),
        (3, -0.3),
        (4, -1.0),
    ]
    df = make_df(spark, "day int, x double", *rows)
    assert collect_sorted_rows(session_daily_rollup(df, ["day"], ["x"])) == [(1, 5)]


def test_mean_score_ignores_nulls(spark):
    df = make_df(
        spark, "id int, score double", (1, 0.25), (1, 0.75), (1, None), (2, None)
    )
    assert collect_sorted_rows(entity_mean_score(df, ["id"], "score")) == [
        (1, 2, 0.5),
        (2, 0, None),
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [(1, x) for x in (3, 3, 1, 1, 2, None, None, None)] + [(2, None)]
    stats_df = entity_stats(make_df(spark, "id int, x int", *rows), "id", prefix="all")
    assert stats_df.columns == ["id", *statistic_names(["x"], "all")]
    assert collect_sorted_rows(stats_df) == [
        (1, 5, 2, 3, 1, 10, 1),
        (2, 0, None, None, None, 0, None),
    ]


def test_entity_stats_match_reference_with_hot_key(spark, as_on_a_cluster):
    rng = random.Random(1)
    groups = {
        n: [rng.randrange(-9, 400) / 4 for _ in range(9 if n else 3000)]
        for n in range(300)
    }
    rows = [(entity, x) for entity, values in groups.items() for x in values]
    stats_df = entity_stats(make_df(spark, "id long, x double", *rows), "id")
    assert collect_sorted_rows(stats_df) == [
        (entity, *reference_stats(values)) for entity, values in groups.items()
    ]


def test_attached_modes_tolerate_floating_point_error(spark):
    rows = [(1, 0.1), (1, 0.3), (1, 0.1 + 0.2), (2, 5.0)]
    stats_df = attach_entity_stats(
        make_df(spark, "id int, x double", *rows), ["id"], ["x"]
    )
    expected = [pytest.approx((1, *reference_stats([0.1, 0.3, 0.3])))] * 3 + [
        (2, *reference_stats([5]))
    ]
    assert collect_sorted_rows(stats_df.drop("x")) == expected


def test_attached_means_reuse_sums_and_counts(spark, capsys):
    groups = [
        [0.1, 0.2, None, 0.4],
        [None],
        [1e308, 1e308],
        [float("nan"), 1.0],
        [-0.0],
        [5e-324],
    ]
    rows = [(entity, x) for entity, values in enumerate(groups) for x in values]
    stats_df = attach_entity_stats(
        make_df(spark, "id int, x double", *rows), ["id"], ["x"]
    )
    stats_df.explain("formatted")
    assert "avg(" not in capsys.readouterr().out
    means_df = stats_df.selectExpr(
        "string(_x_mean)", "string(avg(x) OVER (PARTITION BY id))"
    )
    assert [actual == expected for actual, expected in means_df.collect()] == [
        True
    ] * len(rows)
