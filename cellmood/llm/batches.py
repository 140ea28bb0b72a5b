"""Run NumPy kernels over texts in size-bounded batch slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cellmood
from cellmood.functions.expressions import quote
from cellmood.sources.storage import join_path, new_folder, write_file

Columns = Mapping[str, np.ndarray | pa.Array | list]
Kernel = Callable[[pa.StringArray], Columns]

# Kernels use a few dozen bytes of memory per byte of text. Texts over this limit are not split.
SLICE_BYTES = 1 << 20

_ARCHIVE_NAME = "cellmood-library.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def map_texts(
    docs_df: DataFrame,
    kernel: Kernel,
    schema_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the texts and return one row per document, without a shuffle.

    The kernel receives whole texts, with nulls as empty strings, and returns the columns in
    ``schema_ddl``. These follow ``passthrough_cols`` and replace any with the same name.
    """
    distribute_package(docs_df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    cols = [name for name in passthrough_cols if name.lower() not in schema.names]

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            outputs = kernel(texts)
            arrays = [
                _to_arrow_array(outputs[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *arrays], [*cols, *schema.names]
            )

    inputs = [
        F.col(quote(name)).alias(f"kept_{index}") for index, name in enumerate(cols)
    ]
    out_schema = StructType([*(docs_df.schema[name] for name in cols), *schema])
    return docs_df.select(*inputs, F.col("text").cast("string")).mapInArrow(
        apply_kernel, out_schema
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield each batch slice and its texts (the last column), with nulls as empty strings."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        for start, stop in chunk_by_size(sizes + 64, slice_bytes):
            batch_slice = batch.slice(start, stop - start)
            yield batch_slice, batch_slice.columns[-1].fill_null("").cast(pa.string())


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into ``(start, stop)`` chunks that exceed ``limit`` by at most one item."""
    if not len(sizes):
        return []
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return list(
        pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so they do not need it installed."""
    sc = spark.sparkContext
    pkg_dir = Path(cellmood.__file__).parent
    with _DISTRIBUTION_LOCK:
        # If the package is not a directory, it came from an archive that spark-submit distributes.
        if not pkg_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(pkg_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(pkg_dir.parent).as_posix(), source.read_bytes()
                )
        path = join_path(new_folder(spark, "library"), _ARCHIVE_NAME)
        write_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
