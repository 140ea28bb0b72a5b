"""Label encoding with consecutive codes, in lexicographic order of the values' decimal strings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellmood.functions.expressions import (
    lookup_by_index,
    lookup_by_key,
    literal,
    quote,
)
from cellmood.functions.numbers import finite_or_null
from cellmood.operators.cleaning import fill_constant, present
from cellmood.operators.frames import (
    aggregate,
    project,
    create_report_df,
    unpivot_columns,
    with_columns,
)
from cellmood.operators.joins import join_lookup
from cellmood.operators.medians import median_of_counts, unpivoted_medians
from cellmood.operators.ordering import add_row_numbers
from cellmood.sources.storage import (
    materialize,
    read_manifest,
    escape_glob,
    write_manifest,
    write_table,
)

MAX_COLLECTED_VALUES = 2_000

# Columns above this cardinality are encoded with a join instead of an inline lookup expression.
MAX_INLINE_CATEGORIES = 512

_DICTIONARY_SCHEMA = "column_name string, value double, code int"


@dataclass(frozen=True)
class CategoryCodes:
    """A fitted label encoder: each column's median and cardinality, plus the code lookup table."""

    medians: dict[str, float | None]
    sizes: dict[str, int]
    dictionary: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryCodes:
        """Impute nulls with the exact median, then index each column's distinct values from 0.

        Values sort lexicographically: ``1.0``, ``10.0``, ``2.0``. The input is first aggregated to
        value counts. Small results (typically a few hundred rows) are collected to the driver;
        larger ones are ranked on the cluster.
        """
        columns = present(df, columns)
        long_df = with_columns(
            unpivot_columns(df, columns), {"value": finite_or_null("value")}
        )
        counts_df = aggregate(long_df, ["position", "value"], {"n": "count(1)"})
        count_rows = counts_df.take(MAX_COLLECTED_VALUES + 1)
        if len(count_rows) <= MAX_COLLECTED_VALUES:
            return cls._from_few(df.sparkSession, count_rows, columns)
        return cls._from_many(materialize(counts_df), columns)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace values with their codes. Values not seen during fitting become null."""
        imputed = {
            name: f"coalesce(nanvl(double({quote(name)}), NULL), {literal(self.medians[name])})"
            for name in present(df, self.sizes)
        }
        inline_maps = {
            name: {} for name in imputed if self.sizes[name] <= MAX_INLINE_CATEGORIES
        }
        for row in self.dictionary.filter(
            F.col("column_name").isin(list(inline_maps))
        ).collect():
            inline_maps[row.column_name][row.value] = row.code
        lookups = {
            n: f"int({lookup_by_key(codes, imputed[n])})"
            for n, codes in inline_maps.items()
        }

        encoded_df = with_columns(df, {**imputed, **lookups})
        for name in imputed:
            if name not in inline_maps:
                encoded_df = self._join_codes(encoded_df, name)
        return encoded_df

    def encode_fitted(self, df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Encode the DataFrame used for fitting and return it with each column's cardinality.

        Codes are never null: an all-null column is encoded as the single category 0.
        """
        empty_col_defaults = {name: 0 for name, size in self.sizes.items() if size == 0}
        cardinalities = {name: max(size, 1) for name, size in self.sizes.items()}
        return fill_constant(self.apply(df), empty_col_defaults), cardinalities

    def save(self, path: str) -> None:
        """Save the encoder to a new directory."""
        write_table(self.dictionary, path)
        manifest = {"medians": self.medians, "sizes": self.sizes}
        write_manifest(self.dictionary.sparkSession, path, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryCodes:
        """Load an encoder written by :meth:`save`."""
        manifest = read_manifest(spark, path)
        dictionary_df = spark.read.schema(_DICTIONARY_SCHEMA).parquet(escape_glob(path))
        return cls(**manifest, dictionary=dictionary_df)

    @classmethod
    def _from_few(
        cls, spark: SparkSession, counts: list[Row], columns: list[str]
    ) -> CategoryCodes:
        medians, sizes, entries = {}, {}, []
        for position, name in enumerate(columns):
            value_counts = {
                row.value: row.n for row in counts if row.position == position
            }
            medians[name] = median_of_counts(value_counts)
            imputed = {
                medians[name] if value is None else value for value in value_counts
            } - {None}
            sorted_values = sorted(
                imputed, key=partial(np.format_float_positional, trim="0")
            )
            sizes[name] = len(sorted_values)
            entries += [(name, value, code) for code, value in enumerate(sorted_values)]
        return cls(medians, sizes, create_report_df(spark, entries, _DICTIONARY_SCHEMA))

    @classmethod
    def _from_many(cls, counts: DataFrame, columns: list[str]) -> CategoryCodes:
        """Rank lexicographically on the cluster: by integer part as a string, then by magnitude."""
        medians = unpivoted_medians(counts, columns, "n")
        median_expr = lookup_by_index(medians.values(), "position")
        imputed_df = project(
            counts, ["position"], {"value": f"coalesce(value, {median_expr})"}
        )
        values_df = with_columns(
            imputed_df.filter("value IS NOT NULL").distinct(),
            {
                "whole": "if(value < 0, '-', '') || floor(abs(value))",
                "magnitude": "abs(value)",
            },
        )
        ranked_df, _ = add_row_numbers(values_df, ["position", "whole", "magnitude"])

        size_by_position = dict(ranked_df.groupBy("position").count().collect())
        sizes = {
            name: size_by_position.get(position, 0)
            for position, name in enumerate(columns)
        }
        offset_expr = lookup_by_index(accumulate(sizes.values(), initial=1), "position")
        dictionary_df = ranked_df.selectExpr(
            f"{lookup_by_index(columns, 'position')} AS column_name",
            "value",
            f"int(row_no - {offset_expr}) AS code",
        )
        return cls(medians, sizes, dictionary_df)

    def _join_codes(self, df: DataFrame, name: str) -> DataFrame:
        entries_df = self.dictionary.filter(f"column_name = {literal(name)}")
        lookup_df = project(entries_df, (), {name: "value", "_code": "code"})
        joined_df = join_lookup(df, lookup_df, [name], "left")
        return project(with_columns(joined_df, {name: "_code"}), df.columns)


def label_encode(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Fit a label encoder on ``df`` and apply it with :meth:`CategoryCodes.encode_fitted`."""
    return CategoryCodes.fit(df, columns).encode_fitted(df)
