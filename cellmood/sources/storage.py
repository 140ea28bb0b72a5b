"""Shared storage utilities for job outputs, intermediate tables and small metadata files.

Outputs are never overwritten. Each run writes to a new versioned directory, and readers use the
latest completed version. A rerun thus replaces an output atomically; a failed run has no effect.

Paths are resolved through the Hadoop FileSystem API, so they work on any storage Spark supports.
"""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cellmood.session import with_small_methods

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Files that mark a directory as complete: Spark's success marker, or a manifest written last.
SUCCESS_MARKER = "_SUCCESS"
MANIFEST = "_manifest.json"

# Parquet dictionaries use up to 1 MB per column. With more double columns than this, every value
# written or read causes a CPU cache miss, and compression handles most repeated values anyway.
MAX_DICTIONARY_COLUMNS = 128

_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS

# Scratch directories created so far in the innermost `temporary_tables` context.
_temp_paths: ContextVar[list[str]] = ContextVar("temporary")


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a directory path."""
    return posixpath.join(str(folder), *parts)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellmood-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(shared_folder(spark), "cellmood", f"{purpose}-{uuid.uuid4().hex}")


def next_version_path(spark: SparkSession, parent: str, label: str = "run") -> str:
    """Return the next ``<version>-<label>`` path, numbered after all attempts in ``parent``."""
    previous = _last_glob_match(spark, parent, f"{_VERSION_GLOB}-*")
    version = int(posixpath.basename(previous)[:_VERSION_DIGITS]) + 1 if previous else 1
    return join_path(parent, f"{version:0{_VERSION_DIGITS}}-{label}")


def latest_completed_path(
    spark: SparkSession, parent: str, marker: str = SUCCESS_MARKER, label: str = "*"
) -> str | None:
    """Return the latest versioned directory containing the marker file, or None."""
    marker_path = _last_glob_match(spark, parent, f"{_VERSION_GLOB}-{label}/{marker}")
    return marker_path and posixpath.dirname(marker_path)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a new path for output ``name``, in ``output_dir`` if set or else in shared storage."""
    return (
        next_version_path(spark, join_path(output_dir, name))
        if output_dir
        else new_folder(spark, name)
    )


def has_output(
    spark: SparkSession, output_dir: str, name: str, marker: str = SUCCESS_MARKER
) -> bool:
    """Return whether output ``name`` has a completed version."""
    return latest_completed_path(spark, join_path(output_dir, name), marker) is not None


def latest_output_path(
    spark: SparkSession, output_dir: str, name: str, marker: str = SUCCESS_MARKER
) -> str:
    """Return the path of the latest completed version of output ``name``."""
    path = latest_completed_path(spark, join_path(output_dir, name), marker)
    if path is None:
        raise FileNotFoundError(f"No run has finished {name} in {output_dir}")
    return path


def write_table(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and return a DataFrame that reads from it."""
    writer = frame.write
    if sum(dtype == "double" for _, dtype in frame.dtypes) > MAX_DICTIONARY_COLUMNS:
        writer = writer.option("parquet.enable.dictionary", "false")
    with with_small_methods(frame.sparkSession):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory in shared storage that is deleted when Spark exits."""
    path = new_folder(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temp_paths.get([]).append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Delete scratch directories created in this context on exit, rather than at Spark shutdown.

    Append any DataFrames needed afterwards to the yielded list to retain their input files.
    """
    created_paths, retained_dfs = [], []
    token = _temp_paths.set(created_paths)
    try:
        yield retained_dfs
    finally:
        _temp_paths.reset(token)
    in_use = {
        name
        for df in retained_dfs
        for file in df.inputFiles()
        for name in file.split("/")
    }
    for path in created_paths:
        if posixpath.basename(path) not in in_use:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a temporary table in shared storage that survives executor loss.

    Readers get column pruning and accurate size estimates. The table is deleted when Spark exits.
    """
    path = join_path(scratch_folder(frame.sparkSession, "stage"), "rows")
    return write_table(frame, path, *partition_by)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, preserve partitioning and row order."""
    spark = frame.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    with with_small_methods(spark):
        return frame.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {hadoop_path}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_manifest(spark: SparkSession, folder: str, content: Any) -> None:
    """Write a directory's JSON manifest, which also marks it as complete."""
    write_file(
        spark, join_path(folder, MANIFEST), json.dumps(content, indent=2).encode()
    )


def read_manifest(spark: SparkSession, folder: str) -> Any:
    """Read the manifest written by :func:`write_manifest`."""
    if not exists(spark, join_path(folder, MANIFEST)):
        raise FileNotFoundError(f"{folder} is missing or was not written to the end")
    return json.loads(read_file(spark, join_path(folder, MANIFEST)))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _last_glob_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    statuses = _glob(spark, folder, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def _glob(spark: SparkSession, folder: str, pattern: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, join_path(escape_glob(folder), pattern))
    return fs.globStatus(hadoop_path) or ()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
