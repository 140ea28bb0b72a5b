import math

import numpy as np
import pandas as pd
import pytest

from cellmood.operators.medians import exact_medians
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("n_rows", [1, 2, 1000, 1001])
def test_exact_medians_match_pandas(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    pdf = pd.DataFrame(
        {
            "spread": rng.normal(size=n_rows) * 10.0 ** rng.integers(-200, 200, n_rows),
            "adjacent_doubles": 1 + rng.integers(0, 50, n_rows) * 2.0**-52,
            "nested_clusters": -1e6
            + rng.random(n_rows) * 10.0 ** rng.integers(-9, 3, n_rows),
            "mostly_zero": rng.choice([0.0, 0.0, 0.0, 7.5], n_rows),
            "two_halves": np.where(np.arange(n_rows) % 2, -1.0, 100.0),
        }
    )
    medians = exact_medians(spark.createDataFrame(pdf), list(pdf))
    assert medians == pdf.median().to_dict()


def test_weighted_median_matches_repeated_rows(spark):
    rng = np.random.default_rng(0)
    values = rng.random(200).round(3)
    weights = rng.integers(0, 9, 200)
    df = make_df(spark, "x double, times long", *zip(values.tolist(), weights.tolist()))
    assert exact_medians(df, ["x"], "times") == {"x": np.median(values.repeat(weights))}


def test_ignores_nulls_and_nans(spark):
    df = make_df(
        spark, "x double, y double", (1.0, None), (math.nan, None), (None, None)
    )
    assert exact_medians(df, ["x", "y"]) == {"x": 1.0, "y": None}
    assert exact_medians(df.limit(0), ["x"]) == {"x": None}
