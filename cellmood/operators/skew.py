"""Data skew utilities: hot key detection and task sizing by row count."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from cellmood.functions.expressions import lookup_by_index, literal, quote
from cellmood.operators.frames import (
    PARTITION_GROUP,
    aggregate,
    project,
    unpivot_columns,
    with_partition_group,
)

# A key is hot if it alone would fill two shuffle partitions, or has this fraction of the rows.
MAX_HOT_SHARE = 0.02
MIN_HOT_ROWS = 1_000

# A task's hash aggregates use about 100 MB for this many distinct groups.
GROUPS_PER_TASK = 500_000

# The smallest fraction that Spark's largest sketch can resolve; enough for 80,000 partitions.
_FINEST_SHARE = 2.5e-5


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Estimate which values of integer columns occur in at least ``min_support`` of the rows.

    One pass builds a fixed-size frequent-items sketch per column and partition group, and the
    top-k counts are then summed across groups; input rows are not shuffled. The frequency error is
    below a third of ``min_support``. The result has ``column_name``, ``key_value``, the column's
    exact ``n_values`` and ``approx_rows``.
    """
    prune_threshold = min_support / 5
    top_k = math.ceil(1 / prune_threshold)
    values = unpivot_columns(df, columns, as_type="bigint").filter("value IS NOT NULL")
    sketches = aggregate(
        with_partition_group(values),
        ["position", PARTITION_GROUP],
        {"n": "count(1)", "top": f"approx_top_k(value, {top_k}, {4 * top_k})"},
    )
    # Append each partition group's row count as a sentinel entry with a null item.
    entries = f"""array_append(
        filter(top, entry -> entry.count >= {literal(prune_threshold)} * n),
        named_struct('item', bigint(NULL), 'count', n))"""
    totals = aggregate(
        sketches.selectExpr("position", f"inline({entries}) AS (key_value, n)"),
        ["position", "key_value"],
        {"approx_rows": "sum(n)"},
    )
    estimates = totals.selectExpr(
        f"{lookup_by_index(columns, 'position')} AS column_name",
        "key_value",
        "max(if(key_value IS NULL, approx_rows, 0)) OVER (PARTITION BY position) AS n_values",
        "approx_rows",
    )
    is_frequent = f"approx_rows >= {literal(min_support)} * n_values"
    return estimates.filter(f"key_value IS NOT NULL AND {is_frequent}")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Hot key detector for one or more sets of key columns. Keys containing nulls are never hot.

    Detection runs lazily, in one pass for all key sets. Hot keys are identified by hash, and there
    are at most 50 or half the shuffle partition count, whichever is larger. Callers only use them
    to choose between equivalent plans, so estimation error cannot affect results.
    """

    def __init__(self, df: DataFrame, *key_sets: Sequence[str]) -> None:
        self._frame = df
        dtypes = dict(df.dtypes)
        self._hashes = {}
        for keys in key_sets:
            cast_keys = ", ".join(
                f"try_cast({quote(key)} AS {dtypes[key]})" for key in keys
            )
            self._hashes[tuple(keys)] = (
                f"if({has_null(keys)}, NULL, xxhash64({cast_keys}))"
            )

    def n_salts(self, keys: Sequence[str]) -> str | None:
        """Return SQL for the salt count of a row's key, or None if no key needs salting."""
        tiers = self._tiers[tuple(keys)]
        when_clauses = (
            f"WHEN {self._hashes[tuple(keys)]} IN ({', '.join(map(literal, hashes))}) THEN {n}"
            for n, hashes in tiers.items()
        )
        return f"CASE {' '.join(when_clauses)} ELSE 1 END" if tiers else None

    @cached_property
    def _tiers(self) -> dict[tuple[str, ...], dict[int, list[int]]]:
        """Hot key hashes by key set and salt count (a power of 4, >= 4 per partition filled)."""
        n_partitions = shuffle_partitions(self._frame)
        key_sets = {f"key_{index}": keys for index, keys in enumerate(self._hashes)}
        hashed = project(
            self._frame, (), {name: self._hashes[k] for name, k in key_sets.items()}
        )
        frequent = frequent_values(
            hashed, list(key_sets), hot_key_threshold(n_partitions)
        )
        tiers = {keys: defaultdict(list) for keys in self._hashes}
        for name, key_hash, n_values, n_rows in sorted(frequent.collect()):
            if n_rows >= MIN_HOT_ROWS:
                exponent = max(
                    math.ceil(math.log(4 * n_partitions * n_rows / n_values, 4)), 1
                )
                tiers[key_sets[name]][4**exponent].append(key_hash)
        return tiers


def hot_key_threshold(n_partitions: int) -> float:
    """Return the minimum fraction of rows for a key to be considered hot."""
    return min(max(2 / n_partitions, _FINEST_SHARE), MAX_HOT_SHARE)


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching rows with a hot key, or None if there are no hot keys."""
    n_salts = HotKeys(df, keys).n_salts(keys)
    return n_salts and f"({n_salts} > 1)"


def grouping_task_count(df: DataFrame, groups_per_row: int = 1) -> int:
    """Return the number of tasks needed to aggregate a DataFrame in bounded memory.

    Adaptive query execution sizes tasks by compressed bytes, a poor proxy for group cardinality.
    """
    n_tasks = math.ceil(df.count() * groups_per_row / GROUPS_PER_TASK)
    return max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)


def aggregate_per_entity(
    rows: DataFrame,
    key: str,
    agg_fn: Callable[[DataFrame], DataFrame],
    n_tasks: int,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply aggregations that all group by ``key``, handling hot keys separately.

    Non-hot rows are shuffled once, unaggregated, into ``n_tasks`` partitions. Hot keys are first
    aggregated map-side. ``source`` optionally supplies the raw rows for cheaper hot key detection.
    """
    is_hot = hot_key_condition(rows if source is None else source, [key])
    non_hot_rows = rows.filter(f"NOT {is_hot}") if is_hot else rows
    aggregated = agg_fn(non_hot_rows.repartition(n_tasks, quote(key)))
    return aggregated.unionByName(agg_fn(rows.filter(is_hot))) if is_hot else aggregated


def has_null(keys: Sequence[str]) -> str:
    """Return a SQL predicate that is true if any key column is null."""
    return f"({' OR '.join(f'{quote(key)} IS NULL' for key in keys)})"
