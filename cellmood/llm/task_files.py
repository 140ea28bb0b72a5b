"""Task-side helpers for shared storage writes, byte-range reads and row-wise processing.

Each task attempt writes to a unique file name, and a file becomes visible only once a committed
table or manifest references it. A failed or retried task leaves at worst an orphaned file.
"""

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellmood.llm.batches import distribute_package

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 256


class SharedFolder:
    """A directory, given as a fully qualified URI, on any file system that PyArrow supports."""

    def __init__(self, uri: str) -> None:
        uri = quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
        self._files, self._path = FileSystem.from_uri(uri)

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named file and return its name and output stream."""
        name = f"{uuid.uuid4().hex}{suffix}"
        self._files.create_dir(self._path)
        return name, self._files.open_output_stream(
            f"{self._path}/{name}", None, _BUFFER_BYTES
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(f"{self._path}/{name}")


def append_gzip_member(file: pa.NativeFile, content: bytes) -> tuple[int, int]:
    """Append an independently decompressible gzip member and return its offset and length."""
    offset = file.tell()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return offset, file.write(compressor.compress(content) + compressor.flush())


def read_gzip_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a single range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of row tuples, transferred in Arrow batches."""
    distribute_package(df.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for row in func(_iter_rows(batches)):
            buffer.append(row)
            if len(buffer) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer = []
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            yield from zip(*(column.to_pylist() for column in chunk.columns))
