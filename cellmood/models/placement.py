"""Deterministic partitioning of training data, and concurrency limits for model fitting.

MLlib samples rows by position to choose its bins, so partitioning and row order must not depend on
the input layout or the cluster. A row's partition is determined by its key alone. Filtering before
or after partitioning therefore gives the same result, and all folds can share one checkpoint.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmood.columns import MONTH
from cellmood.models.category_rates import group_key_column
from cellmood.models.vectors import FEATURES
from cellmood.operators.cleaning import present
from cellmood.operators.frames import union_all
from cellmood.sources.storage import checkpoint
from cellmood.sweeping import run_cleanup, sweeping

# Every task sends a histogram for each node of each tree, so avoid tiny or unnecessary tasks.
# The upper bound corresponds to about 300 MB of binned rows in MLlib's cache.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 250_000
MIN_TASKS = 2
SOFT_MAX_TASKS = 512

# Each batch of partitions (wave) is on disk twice, as shuffle files and as a checkpoint.
# This fraction gives both batches the same peak disk usage.
FIRST_WAVE_SHARE = 2 / 3
MIN_TASKS_FOR_WAVES = 4

# Marks a DataFrame as partitioned for training. Filters and projections preserve the partitioning
# and row order; any other transformation must drop this column.
PARTITION_KEY = "_place"

_TASK = "_task"


def training_task_count(n_rows: int) -> int:
    """Return the number of tasks to use when training on ``n_rows`` rows."""
    n_small_tasks = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), SOFT_MAX_TASKS)
    return max(MIN_TASKS, n_small_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def partition_for_training(
    vectors_df: DataFrame,
    n_tasks: int,
    features: str = FEATURES,
    marks: DataFrame | None = None,
    in_waves: bool = False,
) -> DataFrame:
    """Checkpoint labelled vectors in ``n_tasks`` sorted partitions, with one ``features`` column.

    Checkpointing also truncates the lineage, keeping it out of hundreds of training iterations.

    ``marks`` is co-partitioned and inner-joined on the key, so wide rows are shuffled only once.

    ``in_waves`` writes the same layout in two batches, using a third less disk at the cost of a
    second scan. The first batch is checkpointed and its shuffle files freed before the second runs.
    """
    key_cols = [group_key_column(vectors_df), *present(vectors_df, [MONTH])]
    key_hash = F.xxhash64(*key_cols).alias(PARTITION_KEY, metadata={"n_tasks": n_tasks})
    other_cols = (
        c for c in vectors_df.columns if c not in (PARTITION_KEY, FEATURES, features)
    )
    keyed_df = vectors_df.select(*other_cols, features, key_hash)

    def checkpoint_partitions(tasks: range) -> DataFrame:
        repartition = partial(_select_partitions, tasks=tasks, n_tasks=n_tasks)
        df = repartition(keyed_df)
        if marks is not None:
            df = _join_copartitioned(
                df, repartition(marks.select("*", key_hash)), key_cols
            )
        return checkpoint(
            df.drop(_TASK).sortWithinPartitions(PARTITION_KEY, "label", features)
        )

    with sweeping(vectors_df.sparkSession, n_tasks):
        if not in_waves or n_tasks < MIN_TASKS_FOR_WAVES:
            return checkpoint_partitions(range(n_tasks))
        first_batch_size = round(n_tasks * FIRST_WAVE_SHARE)
        batch_dfs = []
        for tasks in (range(first_batch_size), range(first_batch_size, n_tasks)):
            batch_dfs.append(checkpoint_partitions(tasks))
            run_cleanup(vectors_df.sparkSession)
        return union_all(batch_dfs)


def is_partitioned_for_training(df: DataFrame, n_tasks: int) -> bool:
    """Check whether the rows come from :func:`partition_for_training` with the same ``n_tasks``."""
    return (
        PARTITION_KEY in df.columns
        and df.schema[PARTITION_KEY].metadata.get("n_tasks") == n_tasks
    )


def fits_at_once(vectors_df: DataFrame) -> int:
    """Return how many fits can run concurrently on this data before their caches spill to disk."""
    n_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores * MAX_ROWS_PER_TASK // max(vectors_df.count(), 1), 1)


def _select_partitions(rows: DataFrame, tasks: range, n_tasks: int) -> DataFrame:
    """Hash-partition into ``n_tasks`` partitions and keep only those in ``tasks``, in order."""
    if len(tasks) == n_tasks:
        return rows.repartition(n_tasks, PARTITION_KEY)
    indexed_df = rows.withColumn(
        _TASK, F.pmod(F.hash(PARTITION_KEY), F.lit(n_tasks)) - tasks.start
    )
    selected_df = indexed_df.filter(F.col(_TASK).between(0, len(tasks) - 1))
    return selected_df.repartitionById(len(tasks), _TASK)


def _join_copartitioned(
    partitioned_df: DataFrame, marks: DataFrame, key: list[str]
) -> DataFrame:
    """Join on the key hash. Range predicates resolve hash collisions without another shuffle."""
    aliases = {name: f"_{name}" for name in key}
    renamed_df = marks.withColumnsRenamed(aliases).hint("shuffle_hash")
    joined_df = partitioned_df.join(
        renamed_df, present(partitioned_df, [PARTITION_KEY, _TASK])
    )
    key_conditions = (
        f"{name} BETWEEN {alias} AND {alias}" for name, alias in aliases.items()
    )
    return joined_df.filter(" AND ".join(key_conditions)).drop(*aliases.values())
