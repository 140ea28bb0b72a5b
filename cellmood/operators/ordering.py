"""Row numbers and running totals over a global order, without a single-partition window.

Rows are range-partitioned and accumulated within each partition, then offset by the totals of the
preceding partitions. Range boundaries are sampled, so the partitioned rows are materialized before
being read twice. Only one row of totals per partition is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmood.functions.expressions import lookup_by_index, quote
from cellmood.operators.frames import aggregate, project, with_columns
from cellmood.sources.storage import materialize

Order = Sequence[str | Column]

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def limit_rows(df: DataFrame, order_by: Order, n_rows: int | None) -> DataFrame:
    """Return the first ``n_rows`` rows in the given order, or ``df`` unchanged for None."""
    return df if n_rows is None else df.orderBy(*order_by).limit(n_rows)


def top_rows(df: DataFrame, order_by: Order, n_rows: int) -> DataFrame:
    """Return the top ``n_rows`` rows with ``rank_no`` first. The limit runs before the window."""
    rank_no = F.row_number().over(Window.orderBy(*order_by)).alias("rank_no")
    return limit_rows(df, order_by, n_rows).select(rank_no, "*")


def add_row_numbers(
    df: DataFrame, order_by: Order, name: str = "row_no"
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at 1; also return the row count."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        with_columns(
            partitioned, {"_range": "spark_partition_id()", "_row": _ROW_IN_PARTITION}
        )
    )
    offsets = _range_offsets(materialized, {name: "count(1)"})[name]
    row_no = f"{lookup_by_index(offsets, '_range')} + _row + 1"
    return project(materialized, df.columns, {name: row_no}), offsets[-1]


def running_totals(
    df: DataFrame, order_by: str, totals: Mapping[str, str], descending: bool = False
) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums of integer expressions, ordered by a column of unique values.

    ``totals`` maps each output column to the expression to sum. Also returns the grand totals.
    """
    sort_order = df[quote(order_by)].desc() if descending else df[quote(order_by)].asc()
    partitioned = df.repartitionByRange(sort_order)
    materialized = materialize(
        with_columns(partitioned, {"_range": "spark_partition_id()"})
    )
    offsets = _range_offsets(
        materialized, {name: f"sum({expr})" for name, expr in totals.items()}
    )
    window = f"PARTITION BY _range ORDER BY {quote(order_by)} {'DESC' if descending else 'ASC'}"
    running = {
        name: f"{lookup_by_index(offsets[name], '_range')} + sum({expr}) OVER ({window})"
        for name, expr in totals.items()
    }
    return project(materialized, df.columns, running), {
        name: offsets[name][-1] for name in totals
    }


def _range_offsets(df: DataFrame, totals: Mapping[str, str]) -> dict[str, list[int]]:
    """For each total, return every partition's starting offset, followed by the grand total."""
    ranges = {row["_range"]: row for row in aggregate(df, ["_range"], totals).collect()}
    indexes = range(max(ranges, default=-1) + 1)
    return {
        name: list(
            accumulate(
                (ranges[i][name] if i in ranges else 0 for i in indexes), initial=0
            )
        )
        for name in totals
    }
