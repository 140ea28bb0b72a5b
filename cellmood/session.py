"""Spark session configuration. Settings never affect results, and jobs restore any they change."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whole-stage codegen for a wide table exceeds HotSpot's 8,000-byte JIT limit, so the code runs
# interpreted. Per-expression codegen splits the code into small methods.
CODEGEN_CONFIG = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "24",
}

DEFAULT_CONFIG = {
    **CODEGEN_CONFIG,
    # Numeric strings are expensive to parse for their size on disk, so split small files too.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state is never evicted, so keep it on executor disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings that only take effect when a session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # One feature build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Training vectors are checkpointed; clean them up once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Per session: the number of active `with_small_methods` callers and the config keys they set.
_defaults_ref_counts: dict[SparkSession, tuple[int, list[str]]] = {}
_DEFAULTS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cellmood").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULT_CONFIG
) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def with_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults. A streaming query keeps the settings it started with."""
    applied_keys = apply_defaults(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def with_small_methods(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`CODEGEN_CONFIG` for unset keys until the last concurrent caller exits."""
    with _DEFAULTS_LOCK:
        ref_count, applied_keys = _defaults_ref_counts.get(spark) or (
            0,
            apply_defaults(spark, CODEGEN_CONFIG),
        )
        _defaults_ref_counts[spark] = ref_count + 1, applied_keys
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            ref_count, applied_keys = _defaults_ref_counts.pop(spark)
            if ref_count > 1:
                _defaults_ref_counts[spark] = ref_count - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)
