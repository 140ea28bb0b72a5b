import numpy as np
import pandas as pd
import pytest

from cellmood.operators.correlation import correlation_matrix, top_target_correlations
from cellmood.operators.roc import (
    AUC_TOLERANCE,
    approx_column_aucs,
    column_aucs,
    roc_auc,
    roc_curve,
)
from tests.comparison import pairwise_auc
from tests.tables import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def five_cases(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 1), (None, 1), (0.5, None)]
    return make_df(spark, "score double, y int", *rows)


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 1500)
    signal = rng.normal(size=len(y)) + y
    columns = {
        "smooth": signal,
        "tied": -signal.round(),
        "narrow": 1e6 + signal.round(4),
        "constant": np.full(len(y), 0.1),
        "gappy": np.where(
            rng.random(len(y)) < 0.5, np.nan, signal + rng.normal(size=len(y))
        ),
    }
    return pd.DataFrame({"y": y, **columns})


def test_auc_gives_half_credit_for_tied_scores(five_cases):
    assert collect_sorted_rows(roc_auc(five_cases, "score", "y")) == [
        (3, 2, pytest.approx(7 / 12))
    ]


def test_roc_curve_has_one_point_per_distinct_score(five_cases):
    assert collect_sorted_rows(roc_curve(five_cases, "score", "y")) == [
        (1, 0.9, 1, 0, 1 / 3, 0),
        (2, 0.8, 2, 1, 2 / 3, 0.5),
        (3, 0.3, 2, 2, 2 / 3, 1),
        (4, 0.1, 3, 2, 1, 1),
    ]


def test_roc_metrics_are_null_when_class_is_missing(five_cases):
    positives_df = five_cases.where("y = 1")
    assert collect_sorted_rows(roc_auc(positives_df, "score", "y")) == [(3, 0, None)]
    assert (
        collect_sorted_rows(roc_curve(positives_df, "score", "y"), "fpr")
        == [(None,)] * 3
    )
    assert collect_sorted_rows(column_aucs(positives_df.limit(0), ["score"], "y")) == [
        ("score", 0, 0, None)
    ]


@pytest.mark.parametrize(
    ("measure", "error"), [(column_aucs, 1e-12), (approx_column_aucs, AUC_TOLERANCE)]
)
def test_aucs_match_pairwise_reference(spark, scores, measure, error):
    score_columns = list(scores)[1:]
    aucs_df = measure(spark.createDataFrame(scores), score_columns, "y")
    actual = dict(collect_sorted_rows(aucs_df, "column_name", "auc"))
    expected = {
        name: pairwise_auc(scores[name].dropna(), scores.y) for name in score_columns
    }
    assert actual == pytest.approx(expected, abs=error)


def test_correlations_match_pandas_across_batches(spark, scores):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        pairs = collect_sorted_rows(
            correlation_matrix(spark.createDataFrame(scores), list(scores))
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = scores.corr()
    assert len(pairs) == 15
    for a, b, n_rows, correlation in pairs:
        assert a < b
        assert n_rows == len(scores[[a, b]].dropna())
        assert correlation == (
            None if "constant" in (a, b) else pytest.approx(expected[a][b])
        )


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1e39, None, 1.0), (0.1, 1.0, 0.3), (0.2, 2.0, 0.3), (0.3, 3.0, 0.3)]
    df = make_df(spark, "a double, b double, c double", *rows).coalesce(1)
    ab, _, bc = collect_sorted_rows(correlation_matrix(df, df.columns))
    assert (ab, bc) == (("a", "b", 3, pytest.approx(1)), ("b", "c", 3, None))


def test_correlation_is_numerically_stable_with_extreme_unpaired_values(spark):
    rows = [*[(1e39, None)] * 9, (0.1, 1.0), (0.2, 2.0), (0.4, 4.0)]
    df = make_df(spark, "a double, b double", *rows).coalesce(1)
    assert collect_sorted_rows(correlation_matrix(df, df.columns)) == [
        ("a", "b", 3, pytest.approx(1))
    ]


def test_correlation_matrix_includes_all_pairs_for_empty_input(spark):
    df = make_df(spark, "a int, b int", (1, 2)).limit(0)
    assert collect_sorted_rows(correlation_matrix(df, ["b", "a"])) == [
        ("a", "b", 0, None)
    ]


def test_target_correlations_rank_by_signed_value_then_name(spark):
    rows = [(0, 1, 3, 9, 5), (0, 2, 6, 8, 5), (1, 4, 12, 1, 5), (None, 0, 7, 0, 6)]
    df = make_df(spark, "y int, up int, also_up int, down int, flat int", *rows)
    top_df = top_target_correlations(df, df.columns[1:], "y")
    assert collect_sorted_rows(top_df, "rank_no", "feature") == [
        (1, "also_up"),
        (2, "up"),
        (3, "down"),
    ]
