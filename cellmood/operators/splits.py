"""Train/test splits, labels, holdout sets and cross-validation folds.

Assignments depend on row keys and the seed, never on input order or partitioning, so they are
deterministic across reruns and task retries.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cellmood.columns import SPLIT
from cellmood.functions.expressions import literal, quote
from cellmood.operators.frames import union_tagged, with_columns
from cellmood.operators.ordering import add_row_numbers

DEFAULT_SEED = 255
N_FOLDS = 5
HOLDOUT_PERCENT = 20


def seeded_hash(seed: int, keys: Iterable[str]) -> str:
    """Return SQL for a deterministic 64-bit hash of the seed and key columns."""
    return f"xxhash64(bigint({seed}), {', '.join(map(quote, keys))})"


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, tagging each with its name in a ``split`` column."""
    return union_tagged(splits, SPLIT)


def separate_splits(df: DataFrame, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return one DataFrame per named split; the inverse of :func:`union_splits`."""
    return {name: df.filter(f"{SPLIT} = {literal(name)}").drop(SPLIT) for name in names}


def add_label_column(
    df: DataFrame, label: str, drop_unlabelled: bool = True
) -> DataFrame:
    """Add an integer ``label`` column.

    Unlabelled rows are dropped if ``drop_unlabelled`` is set. Otherwise they default to class 0
    and are flagged in ``label_filled``.
    """
    is_missing = f"{quote(label)} IS NULL"
    filtered = df.filter(f"NOT {is_missing}") if drop_unlabelled else df
    return with_columns(
        filtered,
        {"label": f"coalesce(int({quote(label)}), 0)", "label_filled": is_missing},
    )


def assign_ordered_holdout(
    df: DataFrame, keys: Sequence[str], percent: int = HOLDOUT_PERCENT
) -> DataFrame:
    """Add ``row_no`` in key order and flag the last ``percent`` (rounded up) as ``is_holdout``."""
    numbered, n_rows = add_row_numbers(df, keys)
    n_train = n_rows * (100 - percent) // 100
    return with_columns(numbered, {"is_holdout": f"row_no > {n_train}"})


def assign_folds(
    df: DataFrame, keys: Sequence[str], seed: int, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign ``fold`` 1 to ``n_folds`` round-robin in hash order; sizes differ by at most one.

    If an ``is_holdout`` column exists, holdout rows sort last and get a null fold.
    """
    is_holdout = "is_holdout" if "is_holdout" in df.columns else "false"
    hashed = with_columns(
        df, {"_held_out": is_holdout, "_draw": seeded_hash(seed, keys)}
    )
    numbered, _ = add_row_numbers(hashed, ["_held_out", "_draw", *keys], "_place")
    fold_expr = f"CASE WHEN NOT _held_out THEN int((_place - 1) % {n_folds} + 1) END"
    return with_columns(numbered, {"fold": fold_expr}).drop(
        "_held_out", "_draw", "_place"
    )


def assign_group_folds(
    df: DataFrame, group_keys: Sequence[str], seed: int, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign each group a ``fold`` by hash, independently of other groups and without a shuffle."""
    return with_columns(
        df, {"fold": f"int(pmod({seeded_hash(seed, group_keys)}, {n_folds}) + 1)"}
    )
