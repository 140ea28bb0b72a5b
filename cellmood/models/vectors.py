"""Assemble feature matrix columns into a single array column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cellmood.functions.expressions import array_of, quote
from cellmood.operators.frames import project, with_columns

FEATURES = "features"


@dataclass(frozen=True)
class FeatureSpace:
    """A model's ordered feature names and the cardinality of each categorical feature."""

    names: list[str]
    levels: dict[str, int] = field(default_factory=dict)

    def only(self, names: Sequence[str]) -> FeatureSpace:
        """Return the feature space restricted to ``names``, in the given order."""
        return FeatureSpace(
            list(names), {n: self.levels[n] for n in names if n in self.levels}
        )


def assemble_features(
    df: DataFrame, space: FeatureSpace, keep_cols: Iterable[str]
) -> DataFrame:
    """Select ``keep_cols`` and a ``features`` array. Only categorical features may be null."""
    return project(
        df, keep_cols, {FEATURES: array_of(f"double({quote(n)})" for n in space.names)}
    )


def select_features(
    vectors_df: DataFrame, space: FeatureSpace, names: Sequence[str]
) -> tuple[DataFrame, FeatureSpace]:
    """Restrict assembled vectors and their feature space to the named features."""
    if list(names) == space.names:
        return vectors_df, space.only(names)
    # One expression per feature would exceed the JVM's method size limit for compilation.
    indices = array_of(str(space.names.index(name)) for name in names)
    subset_expr = f"transform({indices}, at -> {FEATURES}[at])"
    return with_columns(vectors_df, {FEATURES: subset_expr}), space.only(names)
