from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from cellmood.models.boosting import BoostedModel, BoostingParams, fit_boosted_trees
from cellmood.models.category_rates import CategoryRates
from cellmood.models.early_stopping import (
    find_stopping_point,
    staged_log_loss,
    evaluate_rounds,
)
from cellmood.models.ensemble import Ensemble, rank_importances
from cellmood.models.vectors import FeatureSpace, assemble_features, select_features
from tests.comparison import pairwise_auc
from tests.tables import make_df, collect_sorted_rows

PARAMS = BoostingParams(rounds=4, learning_rate=0.2, features_per_split="all")
SPACE = FeatureSpace(["signal", "kind", "noise", "constant"], {"kind": 12})


@pytest.fixture(scope="module")
def cases():
    """Generate labels from ``signal`` and the parity of ``kind``, which no threshold separates."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(900, 2)), columns=["signal", "noise"])
    pdf = pdf.assign(id=pdf.index, kind=rng.integers(0, 12, len(pdf)), constant=1.0)
    logits = pdf.signal + 3 * (pdf.kind % 2) - 2 + rng.logistic(size=len(pdf)) / 2
    return pdf.assign(label=(logits > 0).astype(int))


@pytest.fixture(scope="module")
def vectors(spark, cases):
    df = spark.createDataFrame(cases).selectExpr("*", "nullif(int(id % 6), 0) AS fold")
    return assemble_features(df.coalesce(2), SPACE, ["id", "label", "fold"])


@pytest.fixture(scope="module")
def model(vectors):
    return fit_boosted_trees(vectors.where("fold IS NOT NULL"), SPACE, PARAMS)


def predict_probabilities(model, vectors):
    return model.predict_probability(vectors).drop("features").toPandas()


@pytest.mark.parametrize(
    ("aucs", "n_rounds", "best_round"),
    [
        ([0.6, 0.7, 0.8], 3, 3),
        ([0.7, 0.7, 0.7, 0.9], 3, 1),
        ([0.7, 0.6, 0.8, 0.8, 0.1, 0.9], 5, 3),
        ([None] * 5, 3, 1),
    ],
)
def test_stops_early_without_strict_improvement_within_patience(
    aucs, n_rounds, best_round
):
    stopping_point = find_stopping_point(aucs, patience=2)
    assert (stopping_point.aucs, stopping_point.best_round) == (
        aucs[:n_rounds],
        best_round,
    )


def test_learns_numeric_and_unordered_categorical_features(model, vectors):
    holdout_pdf = predict_probabilities(model, vectors.where("fold IS NULL"))
    assert pairwise_auc(holdout_pdf.probability, holdout_pdf.label) > 0.9
    assert model.ranked_features()[:2] == ["kind", "signal"]
    assert model.importances()["constant"] == 0
    assert sum(model.importances().values()) == pytest.approx(100)


def test_truncated_model_matches_training_with_fewer_rounds(model, vectors):
    retrained = fit_boosted_trees(
        vectors.where("fold IS NOT NULL"), SPACE, replace(PARAMS, rounds=2)
    )
    truncated = model.first_rounds(2)
    pd.testing.assert_frame_equal(
        predict_probabilities(truncated, vectors),
        predict_probabilities(retrained, vectors),
    )
    assert truncated.importances() == pytest.approx(retrained.importances())


def test_staged_metrics_match_truncated_models(model, vectors):
    aucs = evaluate_rounds(model, vectors, patience=20).aucs
    losses = dict(staged_log_loss(model, vectors).collect())
    assert len(aucs) == len(losses) == PARAMS.rounds
    for round_no, loss in losses.items():
        scored_pdf = predict_probabilities(model.first_rounds(round_no), vectors)
        likelihood = scored_pdf.probability.where(
            scored_pdf.label == 1, 1 - scored_pdf.probability
        )
        assert loss == pytest.approx(-np.log(likelihood).mean())
        assert aucs[round_no - 1] == pytest.approx(
            pairwise_auc(scored_pdf.probability, scored_pdf.label)
        )


def test_save_and_load_preserves_predictions(spark, model, vectors, tmp_path):
    truncated = model.first_rounds(3)
    truncated.save(spark, str(tmp_path / "model"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model"))
    assert (loaded.space, loaded.n_rounds) == (SPACE, 3)
    pd.testing.assert_frame_equal(
        predict_probabilities(loaded, vectors),
        predict_probabilities(truncated, vectors),
    )


def test_fits_on_fewer_rows_than_categories_and_scores_unseen_categories(vectors):
    small_sample_model = fit_boosted_trees(vectors.where("id < 5"), SPACE, PARAMS)
    assert (
        predict_probabilities(small_sample_model, vectors)
        .probability.between(0, 1)
        .all()
    )
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_boosted_trees(vectors.limit(0), SPACE, PARAMS)


def test_holdout_labels_do_not_leak_into_training(vectors):
    params = replace(PARAMS, rounds=2)
    flipped_df = vectors.selectExpr(
        "fold", "features", "if(fold IS NULL, 1 - label, label) AS label"
    )
    baseline, flipped = (
        Ensemble.fit(df, SPACE, params) for df in (vectors, flipped_df)
    )
    assert collect_sorted_rows(
        baseline.predict(vectors, "mean")
    ) == collect_sorted_rows(flipped.predict(vectors, "mean"))
    assert flipped.mean_holdout_auc == pytest.approx(1 - baseline.mean_holdout_auc)


def test_learns_signal_in_rare_categories_of_high_cardinality_feature(spark):
    code_expr = "int(if(id < 30000, id % 300, 300 + id % 700))"
    df = spark.range(58_000).selectExpr("id AS sk_id", f"{code_expr} AS code")
    df = df.selectExpr("*", "int(code >= 300 AND xxhash64(code) > 0) AS label")
    space = FeatureSpace(["code"], {"code": 1_000})
    vectors = assemble_features(df, space, df.columns)
    model = fit_boosted_trees(vectors.where("sk_id < 57000"), space, PARAMS)
    holdout_pdf = predict_probabilities(model, vectors.where("sk_id >= 57000"))
    assert pairwise_auc(holdout_pdf.probability, holdout_pdf.label) > 0.99


def test_fit_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    space = FeatureSpace(["x", "y"])
    columns = [
        "id AS sk_id",
        "xxhash64(id, 1) / 9e18 AS x",
        "xxhash64(id, 2) / 9e18 AS y",
    ]
    predictions = []
    for n_cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        df = spark.range(0, 70_000, 1, n_cores).selectExpr(*columns)
        df = df.selectExpr("*", "int(x + y * y > xxhash64(sk_id) / 9e18) AS label")
        vectors = assemble_features(df, space, ["sk_id", "label"])
        predictions.append(
            predict_probabilities(fit_boosted_trees(vectors, space, PARAMS), vectors)
        )
    pd.testing.assert_frame_equal(*predictions, atol=1e-12, rtol=0)


def test_target_encoding_excludes_own_subscriber_label(spark):
    space = FeatureSpace(["code"], {"code": 3})
    df = spark.range(300).selectExpr(
        "id DIV 3 AS sk_id", "array(double(id % 3)) AS features"
    )

    def target_encode(label_expr):
        vectors = df.selectExpr("*", f"int({label_expr}) AS label")
        return (
            CategoryRates.fit(vectors, space, 1)
            .for_fitting(vectors, 1, "rates")
            .drop("label")
        )

    baseline_df = target_encode("sk_id % 2")
    flipped_df = target_encode("(sk_id % 2 = 1) != (sk_id = 8)")
    assert collect_sorted_rows(baseline_df.where("sk_id = 8")) == collect_sorted_rows(
        flipped_df.where("sk_id = 8")
    )
    assert collect_sorted_rows(baseline_df) != collect_sorted_rows(flipped_df)


def test_select_features_keeps_requested_order(cases, vectors):
    selected_df, space = select_features(vectors, SPACE, ["noise", "kind"])
    assert list(selected_df.head().features) == [cases.noise[0], cases.kind[0]]
    assert space == FeatureSpace(["noise", "kind"], {"kind": 12})


def test_features_rank_by_mean_importance_and_then_by_name(spark):
    rows = [
        (1, "z", 90.0),
        (1, "b", 10.0),
        (2, "a", 10.0),
        (2, "z", None),
        (3, "unused", 0.0),
    ]
    importances_df = make_df(
        spark, "fold int, feature string, importance double", *rows
    )
    top_df = rank_importances(importances_df, n_top=3)
    assert collect_sorted_rows(
        top_df, "rank_no", "feature", "importance_2", "importance_mean"
    ) == [
        (1, "z", 0, 18),
        (2, "a", 10, 2),
        (3, "b", 0, 2),
    ]
