"""Exact and approximate profiling of a table's columns and keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cellmood.functions.expressions import (
    lookup_by_key,
    literal,
    quote,
    explode_records,
)
from cellmood.operators.frames import (
    PARTITION_GROUP,
    Expressions,
    aggregate,
    map_positions_to_names,
    project,
    unpivot_columns,
    with_partition_group,
)

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a 0.8% standard error.
SKETCH_BITS = 14

# A KLL sketch of this size estimates the median with a normalized rank error below 0.02%, at 99%
# confidence.
QUANTILE_SKETCH_SIZE = 16_384


def profile_columns(
    df: DataFrame, validators: Mapping[str, Callable[[str], str]] | None = None
) -> DataFrame:
    """Return each column's data type and exact row, non-null, distinct and malformed counts.

    Null counts as one distinct value. ``validators`` maps string columns to format checks,
    which run once per distinct value.
    """
    columns = df.columns
    checks = [
        f"WHEN position = {columns.index(name)} THEN NOT ({validator('value')})"
        for name, validator in (validators or {}).items()
    ]
    is_malformed = f"CASE WHEN value IS NULL THEN false {' '.join(checks)} END"
    unpivoted = unpivot_columns(df, columns, as_type="string")
    counts = {
        "n_rows": "sum(n)",
        "n_filled": "sum(n) FILTER (WHERE value IS NOT NULL)",
        "n_distinct": "count(1)",
        "n_unreadable": f"sum(n) FILTER (WHERE {is_malformed})",
    }
    value_counts = aggregate(unpivoted, ["position", "value"], {"n": "count(1)"})
    profile = map_positions_to_names(
        aggregate(value_counts, ["position"], counts), columns, counts
    )
    data_type = lookup_by_key(dict(df.dtypes), "column_name")
    return profile.selectExpr("column_name", f"{data_type} AS data_type", *counts)


def approx_profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and non-null counts and estimated cardinality in one pass.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    partial_aggs = {"n_rows": "count(1)"}
    merge_aggs = {"n_rows": "coalesce(sum(n_rows), 0)"}
    records = []
    for index, name in enumerate(df.columns):
        non_null_col = f"filled_{index}"
        sketch_col = f"sketch_{index}"
        hash_expr = f"if({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))"
        partial_aggs[non_null_col] = f"count({quote(name)})"
        partial_aggs[sketch_col] = f"hll_sketch_agg({hash_expr}, {SKETCH_BITS})"
        merge_aggs[non_null_col] = f"coalesce(sum({non_null_col}), 0)"
        merge_aggs[sketch_col] = f"hll_union_agg({sketch_col})"
        records.append(
            {
                "column_name": literal(name),
                "n_rows": "n_rows",
                "n_filled": non_null_col,
                "approx_distinct": f"hll_sketch_estimate({sketch_col})",
            }
        )
    partials = aggregate(with_partition_group(df), [PARTITION_GROUP], partial_aggs)
    return aggregate(partials, (), merge_aggs).selectExpr(explode_records(records))


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact counts and approximate median (an observed value) in one pass."""
    counts = {"n_values": "count(value)", "n_missing": "count_if(value IS NULL)"}
    sketch = {"sketch": f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})"}
    unpivoted = with_partition_group(unpivot_columns(df, columns))
    partials = aggregate(unpivoted, ["position", PARTITION_GROUP], counts | sketch)
    merge_aggs = {name: f"sum({name})" for name in counts}
    merge_aggs[
        "approx_median"
    ] = f"""CASE WHEN sum(n_values) > 0 THEN kll_sketch_get_quantile_double(
        kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}), 0.5D) END"""
    return map_positions_to_names(
        aggregate(partials, ["position"], merge_aggs), columns, counts
    )


def audit_key(df: DataFrame, key: Expressions) -> DataFrame:
    """Return a single row with counts of null, duplicate and conflicting keys.

    A key conflicts if its rows differ in any column. Rows are compared by a 64-bit fingerprint,
    so the size of the single shuffle does not depend on the table's width.
    """
    # xxhash64 skips nulls, so pair each value with a null flag to preserve its position.
    hash_inputs = ", ".join(
        f"{quote(name)}, {quote(name)} IS NULL" for name in df.columns
    )
    keyed = project(df, (), {**key, "_fingerprint": f"xxhash64({hash_inputs})"})
    key_stats = aggregate(
        keyed,
        key,
        {"_n": "count(1)", "_conflicts": "min(_fingerprint) < max(_fingerprint)"},
    )
    key_not_null = " AND ".join(f"{quote(name)} IS NOT NULL" for name in key)
    aggs = {
        "n_rows": "sum(_n)",
        "n_keyless": f"sum(_n) FILTER (WHERE NOT ({key_not_null}))",
        "n_keys": f"count_if({key_not_null})",
        "n_repeated": f"count_if({key_not_null} AND _n > 1)",
        "n_conflicting": f"count_if({key_not_null} AND _conflicts)",
        "max_rows": f"max(_n) FILTER (WHERE {key_not_null})",
    }
    return aggregate(
        key_stats, (), {name: f"coalesce({expr}, 0)" for name, expr in aggs.items()}
    )
