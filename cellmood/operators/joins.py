"""Skew-resistant equi-joins. Null keys never match.

Adaptive query execution (AQE) cannot split a skewed partition on the right side of a left join,
when the other input is aggregated, or when the next step reuses the join's partitioning. These
joins therefore detect hot keys and salt them: one side's rows for a hot key are distributed across
salts, and the other side's are replicated for each salt. Broadcasts always follow a size check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cellmood.functions.expressions import quote
from cellmood.operators.frames import aggregate, project, union_all, with_columns
from cellmood.operators.skew import HotKeys, has_null, shuffle_partitions

# Maximum replication factor per side when a key may be hot on both sides.
MAX_SALTS_PER_SIDE = 32

# Maximum matches per row in a broadcast join before repartitioning is worth the shuffle.
MAX_FAN_OUT = 64


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner- or left-join facts to a lookup table with few rows per key.

    A lookup under Spark's broadcast threshold needs no shuffle, so hot key detection is skipped.
    Pass the hot keys of the facts' source table as ``hot`` to avoid recomputation.
    """
    _check_join_type(how)
    if is_broadcastable(lookup):
        return facts.join(lookup, list(keys), how)
    n_salts = (hot or HotKeys(facts, keys)).n_salts(keys)
    if n_salts is None and how == "inner":
        return facts.join(lookup, list(keys))
    last_key_is_numeric = isinstance(facts.schema[keys[-1]].dataType, NumericType)
    if n_salts is None and len(keys) > 1 and last_key_is_numeric:
        return _left_join_with_null_skew(facts, lookup, keys)
    facts, lookup = _add_salt(facts, lookup, keys, n_salts or "1", "_salt")
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


def join_one_to_many(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner- or left-join parents (few per key) to any number of children in at most two passes.

    ``hot`` optionally supplies the hot keys of ``children``.
    """
    _check_join_type(how)
    columns = [
        *parents.columns,
        *(name for name in children.columns if name not in keys),
    ]
    if how == "inner":
        return project(join_lookup(children, parents, keys, hot=hot), columns)
    if is_broadcastable(parents):
        unmatched = parents.join(
            project(children, keys).distinct(), list(keys), "left_anti"
        )
        return project(
            union_all([children.join(parents, list(keys)), unmatched]), columns
        )
    n_salts = (hot or HotKeys(children, keys)).n_salts(keys)
    if n_salts is None:
        return project(parents.join(children, list(keys), "left"), columns)
    flagged = with_columns(children, {"_is_child": "true"})
    flagged, parents = _add_salt(flagged, parents, keys, n_salts, "_salt")
    # A hot key always has children, so unmatched replicas of its parent must be dropped.
    joined = parents.join(flagged, [*keys, "_salt"], "left")
    return project(joined.filter(f"_is_child OR {n_salts} = 1"), columns)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames, either or both of which may have hot keys."""
    columns = list(dict.fromkeys([*keys, *left.columns, *right.columns]))
    for build_side, stream_side in ((left, right), (right, left)):
        if is_broadcastable(build_side):
            key_counts = aggregate(build_side, keys, {"_n": "count(1)"})
            if not key_counts.filter(f"_n > {MAX_FAN_OUT}").isEmpty():
                stream_side = stream_side.repartition(shuffle_partitions(stream_side))
            return project(
                stream_side.join(F.broadcast(build_side), list(keys)), columns
            )
    n_left_salts, n_right_salts = (
        f"least({HotKeys(side, keys).n_salts(keys) or 1}, {MAX_SALTS_PER_SIDE})"
        for side in (left, right)
    )
    left, right = _add_salt(left, right, keys, n_left_salts, "_left_salt")
    right, left = _add_salt(right, left, keys, n_right_salts, "_right_salt")
    return project(left.join(right, [*keys, "_left_salt", "_right_salt"]), columns)


def _left_join_with_null_skew(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join, distributing null-key rows without a salt to preserve the lookup's partitioning.

    A row whose first key is null never matches, so its last key can safely hold any value.
    """
    first_key, last_key = keys[0], keys[-1]
    key_exprs = {
        "_first": quote(first_key),
        "_last": quote(last_key),
        first_key: f"if({has_null(keys)}, NULL, {quote(first_key)})",
        last_key: f"if({has_null(keys)}, spark_partition_id(), {quote(last_key)})",
    }
    joined = with_columns(facts, key_exprs).join(lookup, list(keys), "left")
    return with_columns(joined, {first_key: "_first", last_key: "_last"}).drop(
        "_first", "_last"
    )


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    n_salts: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides. Null-key rows never match, so they can take any salt.

    The salt is derived from the partition ID. Unlike a hash, it can separate identical rows, and
    unlike a random value, it is stable across task retries.
    """
    salt_expr = f"spark_partition_id() % if({has_null(keys)}, {2**31 - 1}, {n_salts})"
    return (
        skewed.selectExpr("*", f"{salt_expr} AS {salt_col}"),
        replicated.selectExpr(
            "*", f"explode(sequence(0, {n_salts} - 1)) AS {salt_col}"
        ),
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within spark.sql.autoBroadcastJoinThreshold."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size
        <= df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )


def _check_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"The join type must be 'inner' or 'left', not {how!r}")
