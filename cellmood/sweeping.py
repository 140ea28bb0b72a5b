"""Trigger shuffle file cleanup during long-running jobs.

Spark deletes a shuffle's files once the driver JVM has garbage-collected the last reference to it.
The driver rarely runs GC while waiting for executors, and Spark forces it only every 30 minutes.
"""

import gc
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SECONDS_BETWEEN_SWEEPS = 30

# Workloads with fewer tasks leave too little shuffle data to justify a GC pause.
MIN_SWEPT_TASKS = 3

# Python notifies the JVM of released object references once per second.
_RELEASE_SECONDS = 1.5

_POLL_SECONDS = 0.5
_CLEANUP_LOCK = threading.Lock()
_last_sweep = time.monotonic()


@contextmanager
def sweeping(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Run periodic shuffle cleanup in this context. Files a DataFrame still references are kept."""
    if n_tasks < MIN_SWEPT_TASKS:
        yield
        return
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            _run_cleanup_if_due(spark)

    _run_cleanup_if_due(spark)
    cleanup_thread = threading.Thread(target=run_cleanup_loop, daemon=True)
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()


def run_cleanup(spark: SparkSession) -> None:
    """Trigger shuffle cleanup now, including for DataFrames that were just released."""
    gc.collect()
    time.sleep(_RELEASE_SECONDS)
    spark._jvm.System.gc()


def _run_cleanup_if_due(spark: SparkSession) -> None:
    """Trigger GC if the cleanup interval has elapsed. Concurrent contexts share one schedule."""
    global _last_sweep
    with _CLEANUP_LOCK:
        if time.monotonic() - _last_sweep >= SECONDS_BETWEEN_SWEEPS:
            gc.collect()
            spark._jvm.System.gc()
            _last_sweep = time.monotonic()
