from itertools import accumulate

from cellmood.models.boosting import BoostingParams, fit_boosted_trees
from cellmood.plans.modeling.training_set import TrainingSet
from tests.models.test_placement import SPACE, create_labelled_df


def test_staged_margins_are_exact_cumulative_sums_without_reaggregation(spark, capsys):
    df = create_labelled_df(spark, 300)
    vectors = TrainingSet(df, df, SPACE).labelled_vectors()
    model = fit_boosted_trees(
        vectors, SPACE, BoostingParams(rounds=3, features_per_split="all")
    )
    expected = [
        (row.label, round_no, margin)
        for row in model.route(vectors, ["label"]).collect()
        for round_no, margin in enumerate(accumulate(row["values"]), start=1)
    ]
    margins_df = model.staged_margins(vectors)
    assert sorted(map(tuple, margins_df.collect())) == sorted(expected)
    assert model.staged_margins(vectors.filter("sk_id < 0")).count() == 0
    margins_df.explain()
    assert "aggregate(" not in capsys.readouterr().out
