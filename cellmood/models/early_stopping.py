"""Early stopping on validation AUC.

MLlib can only stop on loss and has no patience setting. Since no round depends on a later one,
fitting all rounds and then truncating gives the same model as stopping during training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellmood.models.boosting import BoostedModel, BoostingParams, fit_boosted_trees
from cellmood.models.vectors import FeatureSpace
from cellmood.operators.frames import aggregate, with_columns
from cellmood.operators.roc import roc_auc


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The validation AUC of each round up to the stopping point, and the best round."""

    aucs: Sequence[float | None]
    best_round: int

    @property
    def best_auc(self) -> float | None:
        """The validation AUC at the best round, or None if the validation set lacks a class."""
        return self.aucs[self.best_round - 1]


def find_stopping_point(
    aucs: Sequence[float | None], patience: int
) -> EarlyStoppingResult:
    """Find the best round, stopping once the AUC has not improved for ``patience`` rounds."""
    best_index = 0
    for index, auc in enumerate(aucs):
        if auc is not None and auc > aucs[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return EarlyStoppingResult(aucs[: index + 1], best_index + 1)
    return EarlyStoppingResult(aucs, best_index + 1)


def evaluate_rounds(
    model: BoostedModel, validation_df: DataFrame, patience: int
) -> EarlyStoppingResult:
    """Compute the exact AUC after every round in one job, and apply the stopping rule."""
    auc_df = roc_auc(
        model.staged_margins(validation_df), "margin", "label", ["round_no"]
    )
    auc_by_round = {row.round_no: row.auc for row in auc_df.collect()}
    return find_stopping_point(
        [auc_by_round.get(index + 1) for index in range(model.n_rounds)], patience
    )


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    space: FeatureSpace,
    params: BoostingParams,
) -> tuple[BoostedModel, EarlyStoppingResult]:
    """Fit a model and truncate it to its best round."""
    model = fit_boosted_trees(train_df, space, params)
    result = evaluate_rounds(model, validation_df, params.patience)
    return model.first_rounds(result.best_round), result


def staged_log_loss(model: BoostedModel, vectors: DataFrame) -> DataFrame:
    """Return the mean log ``loss`` (natural logarithm) after each ``round_no``."""
    signed_margins = with_columns(
        model.staged_margins(vectors), {"z": "if(label = 1, -margin, margin)"}
    )
    return aggregate(
        signed_margins,
        ["round_no"],
        {"loss": "avg(greatest(z, 0) + log1p(exp(-abs(z))))"},
    )
