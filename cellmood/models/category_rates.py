"""Ordered target encoding for categorical features of any cardinality (Prokhorenkova et al., 2018).

Each category code is replaced by its smoothed positive rate in the training data. To prevent target
leakage, subscribers are hashed into ordered blocks, and each training row is encoded using only the
earlier blocks. Rows being scored are encoded using all blocks.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from cellmood.columns import SUBSCRIBER
from cellmood.functions.expressions import array_of, literal, explode_records
from cellmood.models.vectors import FEATURES, FeatureSpace
from cellmood.operators.frames import aggregate, project, create_report_df, with_columns
from cellmood.operators.joins import is_broadcastable, join_lookup
from cellmood.operators.label_rates import PRIOR_RATE, smoothed_rate
from cellmood.operators.splits import seeded_hash
from cellmood.sources.storage import materialize, escape_glob, write_table

N_BLOCKS = 16

# Above this cardinality, a feature's rates are joined in instead of inlined in the query plan.
MAX_INLINE_LEVELS = 512

_SCHEMA = "position int, code int, rates array<double>"


def group_key_column(vectors: DataFrame) -> str:
    """Return the column that groups rows sharing a label: subscriber if present, else features."""
    return SUBSCRIBER if SUBSCRIBER in vectors.columns else FEATURES


@dataclass(frozen=True)
class CategoryRates:
    """Cumulative target ``rates`` over 0 to all blocks, by feature ``position`` and ``code``."""

    space: FeatureSpace
    table: DataFrame

    @classmethod
    def fit(cls, vectors: DataFrame, space: FeatureSpace, seed: int) -> CategoryRates:
        """Compute the smoothed target rates of every category in the training data."""
        codes = [
            {"position": str(position), "code": f"int({FEATURES}[{position}])"}
            for position in _level_counts(space)
        ]
        if not codes:
            return cls(space, create_report_df(vectors.sparkSession, [], _SCHEMA))
        block_expr = f"{_owner_block_expr(vectors, seed)} AS block"
        exploded = vectors.selectExpr("label", block_expr, explode_records(codes))
        category_keys = ["position", "code"]
        counts = aggregate(
            exploded, [*category_keys, "block"], {"n": "count(1)", "p": "sum(label)"}
        )
        rates = (
            smoothed_rate(f"sum(if(block < {n}, p, 0))", f"sum(if(block < {n}, n, 0))")
            for n in range(N_BLOCKS + 1)
        )
        return cls(
            space,
            materialize(aggregate(counts, category_keys, {"rates": array_of(rates)})),
        )

    @property
    def keeps_layout(self) -> bool:
        """Whether encoding preserves partitioning, because the rates are inlined or broadcast."""
        is_inline = all(
            n <= MAX_INLINE_LEVELS for n in _level_counts(self.space).values()
        )
        return is_inline or is_broadcastable(self.table)

    def for_fitting(self, vectors: DataFrame, seed: int, name: str) -> DataFrame:
        """Add encoded training features as column ``name``, using only earlier blocks' rates."""
        return self._encode(vectors, _owner_block_expr(vectors, seed), name)

    def for_scoring(self, vectors: DataFrame, name: str) -> DataFrame:
        """Add encoded scoring features as column ``name``. Null or unseen codes default to 0.5."""
        return self._encode(vectors, str(N_BLOCKS), name)

    def save(self, path: str) -> None:
        """Save the rates to a new directory."""
        write_table(self.table, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, space: FeatureSpace) -> CategoryRates:
        """Load rates written by :meth:`save`."""
        return cls(space, spark.read.schema(_SCHEMA).parquet(escape_glob(path)))

    @cached_property
    def _constants(self) -> dict[int, str]:
        """A SQL expression for each low-cardinality feature's rates, indexed by code and block."""
        cardinalities = {
            pos: n
            for pos, n in _level_counts(self.space).items()
            if n <= MAX_INLINE_LEVELS
        }
        rows = (
            self.table.filter(
                self.table["position"].isin(list(cardinalities))
            ).collect()
            if cardinalities
            else []
        )
        lookup = {(position, code): rates for position, code, rates in rows}
        rates_json = {
            pos: json.dumps([lookup.get((pos, c)) for c in range(n)])
            for pos, n in cardinalities.items()
        }
        return {
            pos: f"from_json('{text}', 'array<array<double>>')"
            for pos, text in rates_json.items()
        }

    def _encode(self, vectors: DataFrame, block_expr: str, name: str) -> DataFrame:
        df, rates = vectors, {}
        for position in _level_counts(self.space):
            code = f"int({FEATURES}[{position}])"
            if position in self._constants:
                rate = f"get({self._constants[position]}, {code})[{block_expr}]"
            else:
                rate = f"_rate_{position}"
                joined = self._join(with_columns(df, {"_code": code}), position)
                df = with_columns(joined, {rate: f"_rates[{block_expr}]"}).drop(
                    "_rates"
                )
            rates[position] = rate
        return project(
            df,
            vectors.columns,
            {name: _replace_with_rates(rates, len(self.space.names))},
        )

    def _join(self, rows: DataFrame, position: int) -> DataFrame:
        entries = self.table.filter(f"position = {position}")
        rates = project(entries, (), {"_code": "code", "_rates": "rates"})
        join = DataFrame.join if rows.isStreaming else join_lookup
        return join(rows, rates, ["_code"], "left")


def _replace_with_rates(rates: dict[int, str], n_features: int) -> str:
    """Build a SQL expression that replaces the features at the given positions with their rates.

    Adjacent features form one segment, and ``transform`` keeps the lookups out of codegen. Without
    this, generated methods exceed the JVM's JIT size limit and copy features in interpreted mode.
    """
    segments = []
    for is_categorical, group in groupby(range(n_features), rates.__contains__):
        positions = list(group)
        if is_categorical:
            rates_expr = array_of(rates[position] for position in positions)
            segments.append(
                f"transform({rates_expr}, rate -> coalesce(rate, {literal(PRIOR_RATE)}))"
            )
        else:
            segments.append(f"slice({FEATURES}, {positions[0] + 1}, {len(positions)})")
    return f"concat({', '.join(segments)})"


def _level_counts(space: FeatureSpace) -> dict[int, int]:
    return {
        pos: space.levels[name]
        for pos, name in enumerate(space.names)
        if name in space.levels
    }


def _owner_block_expr(vectors: DataFrame, seed: int) -> str:
    return f"int(pmod({seeded_hash(seed, [group_key_column(vectors)])}, {N_BLOCKS}))"
