"""ROC curves and AUC. Labels are 0 and 1; rows with a missing score are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellmood.functions.expressions import lookup_by_index, literal, quote
from cellmood.functions.numbers import DECIMALS, magnitude_bucket
from cellmood.operators.frames import (
    Expressions,
    aggregate,
    map_positions_to_names,
    project,
    unpivot_columns,
    with_columns,
)
from cellmood.operators.ordering import running_totals
from cellmood.sources.storage import materialize

AUC_TOLERANCE = 0.009

_BUCKETS_PER_DOUBLING = 64
_CLASS_SIZES = ("n_positive", "n_negative")
_PAIRS = "(double(n_positive) * n_negative)"


def roc_curve(predictions: DataFrame, score: str, label: str) -> DataFrame:
    """Return one ROC point per distinct score, highest first. Thresholds are inclusive."""
    counts = _class_counts(predictions, score, label).withColumnRenamed(
        score, "threshold"
    )
    sum_exprs = {
        "point_no": "1",
        "true_positives": "n_positive",
        "false_positives": "n_negative",
    }
    points, totals = running_totals(counts, "threshold", sum_exprs, descending=True)
    return project(
        points,
        ["point_no", "threshold", "true_positives", "false_positives"],
        {
            "tpr": f"try_divide(true_positives, {totals['true_positives']})",
            "fpr": f"try_divide(false_positives, {totals['false_positives']})",
        },
    )


def roc_auc(
    predictions: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc`` per group, or null if a class is absent. Ties count as half.

    Distinct scores are range-partitioned. Concordant pairs are counted within each partition and
    then across partitions, so no task has to process a whole group.
    """
    counts = with_columns(
        _class_counts(predictions, score, label, by), {"wins": f"{_PAIRS} / 2"}
    )
    partitioned = counts.repartitionByRange(*map(quote, [*by, score]))
    partials = _merge_blocks(
        with_columns(partitioned, {"_range": "spark_partition_id()"}),
        [*by, "_range"],
        score,
    )
    return _with_auc(_merge_blocks(partials, by, "_range"), by)


def column_aucs(frame: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the exact AUC of each column used as a score, keyed by ``column_name``."""
    aucs = roc_auc(
        unpivot_columns(frame, columns, [label]), "value", label, ["position"]
    )
    return map_positions_to_names(aucs, columns, _CLASS_SIZES)


def approx_column_aucs(
    frame: DataFrame,
    columns: Sequence[str],
    label: str,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Estimate each column's AUC to within ``tolerance``, comparing values after rounding.

    One pass builds a class histogram per column. Pairs in a bucket with multiple distinct values
    are counted as ties, which bounds the error. Columns whose error bound exceeds the tolerance
    fall back to the exact computation.
    """
    histogram = _class_counts(
        with_columns(
            _unpivot_and_round(frame, columns, label),
            {"bucket": magnitude_bucket("value", _BUCKETS_PER_DOUBLING)},
        ),
        "bucket",
        label,
        ["position"],
        {"is_mixed": "min(value) < max(value)"},
    )
    buckets = with_columns(histogram, {"wins": f"{_PAIRS} / 2"})
    error_bound = {"guessed_wins": "sum(if(is_mixed, wins, 0))"}
    estimates = materialize(_merge_blocks(buckets, ["position"], "bucket", error_bound))

    exceeds_tolerance = f"guessed_wins > {literal(tolerance)} * {_PAIRS}"
    aucs = _with_auc(estimates.filter(f"NOT ({exceeds_tolerance})"), ["position"])
    imprecise = sorted(
        row.position for row in estimates.filter(exceeds_tolerance).collect()
    )
    if imprecise:
        unpivoted = _unpivot_and_round(
            frame, [columns[position] for position in imprecise], label
        )
        exact = roc_auc(unpivoted, "value", label, ["position"])
        aucs = aucs.unionByName(
            with_columns(exact, {"position": lookup_by_index(imprecise, "position")})
        )
    return map_positions_to_names(aucs, columns, _CLASS_SIZES)


def _unpivot_and_round(
    frame: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    unpivoted = unpivot_columns(frame, columns, [label])
    return with_columns(unpivoted, {"value": f"rint(value * 1E{DECIMALS}D)"})


def _class_counts(
    predictions: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    extra_aggs: Expressions | None = None,
) -> DataFrame:
    counts = {
        "n_positive": f"count_if({quote(label)} = 1)",
        "n_negative": f"count_if({quote(label)} = 0)",
    }
    valid = predictions.filter(
        f"{quote(label)} IN (0, 1) AND nanvl({quote(score)}, NULL) IS NOT NULL"
    )
    return aggregate(valid, [*by, score], {**counts, **(extra_aggs or {})})


def _merge_blocks(
    blocks: DataFrame,
    by: Sequence[str],
    order_by: str,
    extra_aggs: Expressions | None = None,
) -> DataFrame:
    """Merge adjacent score blocks. A block's positives also outrank all lower blocks' negatives."""
    partition_by = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    n_below = (
        f"sum(n_negative) OVER ({partition_by} ORDER BY {quote(order_by)}) - n_negative"
    )
    aggs = {
        **{name: f"coalesce(sum({name}), 0)" for name in _CLASS_SIZES},
        "wins": "sum(wins + double(n_positive) * n_below)",
    }
    return aggregate(
        with_columns(blocks, {"n_below": n_below}), by, {**aggs, **(extra_aggs or {})}
    )


def _with_auc(merged: DataFrame, by: Sequence[str]) -> DataFrame:
    return project(merged, [*by, *_CLASS_SIZES], {"auc": f"try_divide(wins, {_PAIRS})"})
