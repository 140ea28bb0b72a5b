"""Cross-validation ensemble: one model per fold, evaluated on a shared holdout and averaged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.concurrency import run_concurrently
from cellmood.functions.expressions import literal
from cellmood.functions.numbers import sum_columns
from cellmood.models.boosting import BoostedModel, BoostingParams
from cellmood.models.early_stopping import fit_with_early_stopping
from cellmood.models.placement import fits_at_once
from cellmood.models.vectors import FEATURES, FeatureSpace
from cellmood.operators.frames import aggregate, create_report_df, with_columns
from cellmood.operators.ordering import top_rows
from cellmood.operators.roc import column_aucs
from cellmood.operators.splits import N_FOLDS
from cellmood.sources.storage import join_path, read_manifest, write_manifest

ALL_FOLDS = range(1, N_FOLDS + 1)
N_TOP_FEATURES = 100


def split_at_fold(vectors_df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Split into training (other folds) and validation (this fold) sets, excluding the holdout."""
    return vectors_df.filter(f"fold != {fold}"), vectors_df.filter(f"fold = {fold}")


def holdout_rows(vectors_df: DataFrame) -> DataFrame:
    """Return the holdout set: the rows not assigned to any fold."""
    return vectors_df.filter("fold IS NULL")


@dataclass(frozen=True)
class FoldModel:
    """A model trained with one fold reserved for early stopping. AUCs require both classes."""

    fold: int
    model: BoostedModel
    validation_auc: float | None
    holdout_auc: float | None

    @classmethod
    def fit(
        cls,
        vectors_df: DataFrame,
        space: FeatureSpace,
        params: BoostingParams,
        fold: int,
    ) -> FoldModel:
        """Fit on vectors with a ``fold`` column, which is null for holdout rows."""
        train_df, validation_df = split_at_fold(vectors_df, fold)
        model, early_stopping = fit_with_early_stopping(
            train_df, validation_df, space, params
        )
        holdout_df = model.predict_probability(holdout_rows(vectors_df))
        (holdout_metrics,) = column_aucs(holdout_df, ["probability"], "label").collect()
        return cls(fold, model, early_stopping.best_auc, holdout_metrics.auc)


@dataclass(frozen=True)
class Ensemble:
    """An ensemble with one model per cross-validation fold."""

    members: Sequence[FoldModel]

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, space: FeatureSpace, params: BoostingParams
    ) -> Ensemble:
        """Run one distributed fit per fold, excluding the holdout. Small fits run concurrently."""
        fit_jobs = (
            partial(FoldModel.fit, vectors_df, space, params, fold)
            for fold in ALL_FOLDS
        )
        return cls(
            run_concurrently(
                vectors_df.sparkSession, fit_jobs, fits_at_once(vectors_df)
            )
        )

    def save(self, path: str) -> None:
        """Save the models and their AUCs to a new directory."""
        spark = SparkSession.active()
        save_jobs = (
            partial(m.model.save, spark, join_path(path, f"fold-{m.fold}"))
            for m in self.members
        )
        run_concurrently(spark, save_jobs)
        aucs = [(m.fold, m.validation_auc, m.holdout_auc) for m in self.members]
        write_manifest(spark, path, aucs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load an ensemble written by :meth:`save`."""

        def load_fold(fold: int, *aucs: float | None) -> FoldModel:
            return FoldModel(
                fold, BoostedModel.load(spark, join_path(path, f"fold-{fold}")), *aucs
            )

        return cls(
            run_concurrently(
                spark, (partial(load_fold, *m) for m in read_manifest(spark, path))
            )
        )

    @property
    def space(self) -> FeatureSpace:
        """The feature space shared by all fold models."""
        return self.members[0].model.space

    @property
    def mean_holdout_auc(self) -> float | None:
        """The mean holdout AUC across folds, or None if the holdout is missing a class."""
        aucs = [member.holdout_auc for member in self.members]
        return None if None in aucs else fmean(aucs)

    def predict(self, vectors_df: DataFrame, output_col: str) -> DataFrame:
        """Replace features with ``probability_<fold>`` columns and their mean in ``output_col``."""
        probability_cols = [f"probability_{member.fold}" for member in self.members]
        for member, column in zip(self.members, probability_cols):
            vectors_df = member.model.predict_probability(vectors_df, column)
        mean_expr = f"{sum_columns(probability_cols)} / {len(probability_cols)}"
        return with_columns(vectors_df.drop(FEATURES), {output_col: mean_expr})

    def fold_aucs(self, spark: SparkSession) -> DataFrame:
        """Return one row per fold with its best round, its AUCs and the mean holdout AUC."""
        rows = [
            (m.fold, m.model.n_rounds, m.validation_auc, m.holdout_auc)
            for m in self.members
        ]
        schema = "fold int, best_round int, validation_auc double, holdout_auc double"
        mean_auc_expr = {
            "mean_holdout_auc": f"double({literal(self.mean_holdout_auc)})"
        }
        return with_columns(create_report_df(spark, rows, schema), mean_auc_expr)

    def fold_importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance per fold, as a percentage of that model's total gain."""
        rows = [
            (member.fold, feature, importance)
            for member in self.members
            for feature, importance in member.model.importances().items()
        ]
        return create_report_df(
            spark, rows, "fold int, feature string, importance double"
        )


def rank_importances(
    importances_df: DataFrame, n_top: int = N_TOP_FEATURES
) -> DataFrame:
    """Return the top features by mean importance across folds, breaking ties by name."""
    fold_exprs = {
        f"importance_{fold}": f"sum(if(fold = {fold}, coalesce(importance, 0), 0))"
        for fold in ALL_FOLDS
    }
    sum_expr = sum_columns(fold_exprs)
    per_feature_df = with_columns(
        aggregate(importances_df, ["feature"], fold_exprs),
        {"importance_sum": sum_expr, "importance_mean": f"{sum_expr} / {N_FOLDS}"},
    )
    return top_rows(per_feature_df, [F.desc("importance_mean"), "feature"], n_top)
