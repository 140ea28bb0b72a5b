"""Project, aggregate and reshape wide DataFrames using named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from cellmood.functions.expressions import (
    array_of,
    lookup_by_index,
    literal,
    quote,
    struct_of,
)

Expressions = Mapping[str, str]

PARTITION_GROUP = "_branch"
N_PARTITION_GROUPS = 256


def project(
    frame: DataFrame, keep_cols: Iterable[str], exprs: Expressions | None = None
) -> DataFrame:
    """Select ``keep_cols``, followed by the derived columns in ``exprs``."""
    return frame.selectExpr(*map(quote, keep_cols), *_aliased(exprs or {}))


def with_columns(frame: DataFrame, exprs: Expressions) -> DataFrame:
    """Add or replace columns in one projection. Expressions resolve against the input columns."""
    select_exprs = {name: quote(name) for name in frame.columns}
    select_exprs.update(zip(exprs, _aliased(exprs)))
    return frame.selectExpr(*select_exprs.values())


def aggregate(
    frame: DataFrame, keys: Iterable[str], aggregates: Expressions
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return frame.groupBy(*map(quote, keys)).agg(*map(F.expr, _aliased(aggregates)))


def summary_rows(
    frame: DataFrame, row_exprs: Iterable[Expressions], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and set of aggregates in ``row_exprs``, computed in one pass."""
    summary_df = aggregate(
        frame, keys, {"records": array_of(map(struct_of, row_exprs))}
    )
    return summary_df.selectExpr(*map(quote, keys), "inline(records)")


def with_partition_group(frame: DataFrame) -> DataFrame:
    """Add a :data:`PARTITION_GROUP` column that assigns partitions to a fixed number of groups.

    Pre-aggregating by group avoids merging the sketches of all partitions in a single task.
    """
    return frame.selectExpr(
        "*", f"spark_partition_id() % {N_PARTITION_GROUPS} AS {PARTITION_GROUP}"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending ``tag_col`` with each row's source name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quote(tag_col)}", "*")
        for name, df in dfs.items()
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of results, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def select_measures(frame: DataFrame, key: str) -> list[str]:
    """Return the numeric column names, excluding ID columns whose name contains ``key``."""
    numeric_cols = (
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if key not in name]


def unpivot_columns(
    frame: DataFrame,
    columns: Sequence[str],
    keep_cols: Iterable[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot to long format: ``keep_cols``, the source column's ``position`` and its ``value``.

    Grouping by position replaces hundreds of per-column aggregates and keeps generated code small.
    """
    values = array_of(f"CAST({quote(name)} AS {as_type})" for name in columns)
    return frame.selectExpr(
        *map(quote, keep_cols), f"posexplode({values}) AS (position, value)"
    )


def map_positions_to_names(
    stats_df: DataFrame, columns: Sequence[str], count_cols: Iterable[str] = ()
) -> DataFrame:
    """Replace ``position`` with the corresponding ``column_name`` in per-column statistics.

    A column without statistics still gets a row, with 0 in ``count_cols`` and null elsewhere.
    """
    positions_df = stats_df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS position"
    )
    select_exprs = {"column_name": lookup_by_index(columns, "position")}
    select_exprs.update(
        {name: quote(name) for name in stats_df.columns if name != "position"}
    )
    select_exprs.update({name: f"coalesce({quote(name)}, 0)" for name in count_cols})
    return project(positions_df.join(stats_df, "position", "left"), (), select_exprs)


def _aliased(exprs: Expressions) -> list[str]:
    return [f"{expr} AS {quote(name)}" for name, expr in exprs.items()]
