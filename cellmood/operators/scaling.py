"""Z-score standardization of measures to mean 0 and sample standard deviation 1."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellmood.functions.expressions import literal, quote
from cellmood.operators.cleaning import present
from cellmood.operators.frames import (
    aggregate,
    map_positions_to_names,
    unpivot_columns,
    with_columns,
)
from cellmood.sources.storage import escape_glob, write_table

_MOMENTS_SCHEMA = "column_name string, mean double, deviation double"


@dataclass(frozen=True)
class Scaling:
    """Standard scaler holding each column's mean and standard deviation (null if constant)."""

    moments: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Fit all columns in one pass, evaluated lazily when the scaler is applied or saved."""
        columns = present(df, columns)
        moments = aggregate(
            unpivot_columns(df, columns),
            ["position"],
            {
                "mean": "avg(value)",
                "deviation": "CASE WHEN min(value) < max(value) THEN stddev_samp(value) END",
            },
        )
        return cls(map_positions_to_names(moments, columns))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each value in the fitted columns with its z-score."""
        zscore_exprs = {
            name: f"try_divide(double({quote(name)}) - {literal(mean)}, {literal(stddev)})"
            for name, mean, stddev in self.moments.collect()
            if name in df.columns
        }
        return with_columns(df, zscore_exprs)

    def save(self, path: str) -> None:
        """Save the scaler to a new directory."""
        write_table(self.moments, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaling:
        """Load a scaler written by :meth:`save`."""
        return cls(spark.read.schema(_MOMENTS_SCHEMA).parquet(escape_glob(path)))


def zscore(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit and apply a standard scaler to the given columns. Constant columns become null."""
    return Scaling.fit(df, columns).apply(df)
