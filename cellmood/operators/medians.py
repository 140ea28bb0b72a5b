"""Exact medians of many columns, without a full sort or moving a whole column to one task.

Spark's built-in ``median`` holds every distinct value of a column in one task's memory. Here each
pass builds a small histogram per column with map-side aggregation, and the next pass refines the
bucket containing the median. Values of up to seven digits take two passes; arbitrary doubles take
at most five.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from cellmood.functions.expressions import lookup_by_index, quote
from cellmood.functions.numbers import magnitude_bucket
from cellmood.operators.frames import aggregate, project, unpivot_columns, with_columns

BUCKETS_PER_DOUBLING = 128
REFINEMENT_BUCKETS = 65_536


def exact_medians(
    frame: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float | None]:
    """Return each column's median (the mean of the middle pair), or None if it has no values.

    ``weight`` names an optional column of frequency weights.
    """
    weighted = project(frame, columns, {"_weight": quote(weight) if weight else "1"})
    return unpivoted_medians(
        unpivot_columns(weighted, columns, ["_weight"]), columns, "_weight"
    )


def unpivoted_medians(
    unpivoted: DataFrame, columns: Sequence[str], weight: str
) -> dict[str, float | None]:
    """Return the medians of columns already unpivoted into ``position`` and ``value``."""
    values = unpivoted.filter(
        f"value IS NOT NULL AND NOT isnan(value) AND {quote(weight)} > 0"
    )
    medians = dict.fromkeys(columns)
    bucketed = with_columns(
        values, {"bucket": magnitude_bucket("value", BUCKETS_PER_DOUBLING)}
    )
    while True:
        unresolved = {}
        for position, buckets in _find_median_buckets(bucketed, weight).items():
            first, last = buckets[0], buckets[-1]
            if first is not last:
                medians[columns[position]] = first.high / 2 + last.low / 2
            elif first.low == first.high:
                medians[columns[position]] = first.low
            else:
                unresolved[position] = first
        if not unresolved:
            return medians
        bucketed = _refine_buckets(values, unresolved)


def median_of_counts(counts: Mapping[float | None, int]) -> float | None:
    """Return the median of a small value-to-count mapping on the driver, ignoring None."""
    values = sorted(value for value in counts if value is not None)
    if not values:
        return None
    cumulative = list(accumulate(counts[value] for value in values))
    half = cumulative[-1] / 2
    return (
        values[bisect_left(cumulative, half)] / 2
        + values[bisect_right(cumulative, half)] / 2
    )


def _find_median_buckets(bucketed: DataFrame, weight: str) -> dict[int, list[Row]]:
    """Return the one or two buckets containing each column's middle pair, in ascending order."""
    histogram = aggregate(
        bucketed,
        ["position", "bucket"],
        {"n": f"sum({quote(weight)})", "low": "min(value)", "high": "max(value)"},
    )
    cumulative = with_columns(
        histogram,
        {
            "n_up_to": "sum(n) OVER (PARTITION BY position ORDER BY bucket)",
            "n_all": "sum(n) OVER (PARTITION BY position)",
        },
    )
    median_buckets = cumulative.filter(
        "2 * n_up_to >= n_all AND 2 * (n_up_to - n) <= n_all"
    )
    buckets_by_position = defaultdict(list)
    for row in sorted(median_buckets.collect(), key=lambda row: row.bucket):
        buckets_by_position[row.position].append(row)
    return buckets_by_position


def _refine_buckets(values: DataFrame, unresolved: Mapping[int, Row]) -> DataFrame:
    """Split each unresolved bucket into equal-width buckets, plus underflow and overflow."""
    ranges = [unresolved.get(position) for position in range(max(unresolved) + 1)]
    low = lookup_by_index((bucket and bucket.low for bucket in ranges), "position")
    high = lookup_by_index((bucket and bucket.high for bucket in ranges), "position")
    bucket_expr = f"""CASE WHEN value < low THEN -1
                     WHEN value > high THEN {REFINEMENT_BUCKETS + 1}
                     ELSE floor((value - low) / (high - low) * {REFINEMENT_BUCKETS}) END"""
    with_bounds = with_columns(values, {"low": low, "high": high}).filter(
        "low IS NOT NULL"
    )
    return with_columns(with_bounds, {"bucket": bucket_expr})
