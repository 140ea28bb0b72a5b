"""Archiving web pages as WARC files and retrieving them through the capture index."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmood.llm import capture_index
from cellmood.llm.capture_index import LINES_PER_BLOCK, Shard, capture_prefix, surt_key
from cellmood.llm.task_files import (
    SharedFolder,
    append_gzip_member,
    map_rows,
    read_gzip_member,
)
from cellmood.llm.warc_records import (
    CAPTURE_SCHEMA,
    RESPONSE,
    REVISIT,
    Capture,
    build_capture_record,
    build_warcinfo_record,
    parse_capture,
)
from cellmood.operators.joins import join_lookup
from cellmood.sources import storage
from cellmood.sources.storage import join_path

FILE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100

# Size of the byte range within a file whose records one task reads sequentially.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Archive:
    """A complete archive, with WARC files in ``records/`` and their index in ``index/``.

    Each lookup returns the columns of :class:`Capture`, with one row per matching record even if
    it was requested more than once. Every response payload is verified against its digest.
    """

    uri: str
    shards: tuple[Shard, ...]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Archive":
        """Open an archive written by :func:`write_archive`. Raise if it is incomplete."""
        shards = storage.read_manifest(spark, path)["shards"]
        return cls(
            storage.qualify_path(spark, path), tuple(Shard(*shard) for shard in shards)
        )

    def find_pages(self, pages: DataFrame) -> DataFrame:
        """Return the records matching each ``url`` and ``page_id``."""
        return self._fetch(
            pages.select("url", "page_id"), lambda *page: [capture_prefix(*page)]
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return all captures of each ``url``, including variants with the same SURT key."""
        return self._fetch(urls.select("url"), lambda url: [f"{surt_key(url)} "])

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return all captures from each ``domain``, including subdomains and other ports."""
        return self._fetch(
            domains.select("domain"),
            lambda domain: [
                surt_key(domain).partition(")")[0] + delimiter for delimiter in "),:"
            ],
        )

    def _fetch(
        self, requests: DataFrame, get_prefixes: Callable[..., Iterable[str]]
    ) -> DataFrame:
        prefixes = map_rows(
            requests,
            lambda rows: ((prefix,) for row in rows for prefix in get_prefixes(*row)),
            "prefix string",
        )
        locations = capture_index.search_index(
            prefixes, join_path(self.uri, "index"), self.shards
        )
        partitioned = locations.repartition(
            "file", F.expr(f"offset DIV {_CHUNK_BYTES}")
        )
        ordered = partitioned.sortWithinPartitions("file", "offset")
        return map_rows(
            ordered,
            partial(_read_records, join_path(self.uri, "records")),
            CAPTURE_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> Archive:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is a response, and the rest are revisits of it.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A page with
    a null id is a response that no revisit references. Duplicate rows produce duplicate records.
    Pages are never truncated, other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    uri = storage.qualify_path(spark, path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_records, join_path(uri, "records"), date, file_bytes
    )
    index_lines = storage.materialize(
        map_rows(
            _build_captures(pages, min_revisit_bytes), write_partition, "line string"
        )
    )
    shards = capture_index.write_index(
        index_lines, join_path(uri, "index"), lines_per_block
    )
    storage.write_manifest(spark, path, {"shards": shards})
    return Archive(uri, tuple(shards))


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark duplicate pages as revisits. Group by digest, not payload, with map-side aggregation."""
    payload_expr = "encode(coalesce(html, ''), 'UTF-8')"
    with_digests = pages.selectExpr(
        "bigint(page_id)",
        "string(url)",
        f"{payload_expr} AS payload",
        f"bigint(length({payload_expr})) AS payload_bytes",
        f"sha2({payload_expr}, 256) AS payload_digest",
    )
    originals = storage.materialize(
        with_digests.filter(
            f"page_id IS NOT NULL AND payload_bytes >= {min_revisit_bytes}"
        )
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
    )
    is_revisit = "page_id > original.page_id"
    return join_lookup(with_digests, originals, ["payload_digest"], "left").selectExpr(
        "page_id",
        "url",
        f"if({is_revisit}, '{REVISIT}', '{RESPONSE}') AS record_type",
        "payload_bytes",
        "payload_digest",
        f"if({is_revisit}, original.page_id, NULL) AS refers_to",
        f"if({is_revisit}, original.url, NULL) AS refers_to_url",
        f"if({is_revisit}, NULL, payload) AS payload",
    )


def _write_records(
    uri: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Write a gzip member per record, rolling files at about ``file_bytes``. Yield index lines."""
    folder = SharedFolder(uri)
    captures = map(Capture._make, rows)
    for first_capture in captures:
        name, file = folder.create(".warc.gz")
        with file:
            append_gzip_member(file, build_warcinfo_record(name, date))
            for capture in chain([first_capture], captures):
                offset, length = append_gzip_member(
                    file, build_capture_record(capture, date)
                )
                yield (
                    f"{capture_prefix(capture.url, capture.page_id)}{name} {offset} {length}",
                )
                if offset + length >= file_bytes:
                    break


def _read_records(uri: str, rows: Iterator[tuple]) -> Iterator[Capture]:
    folder = SharedFolder(uri)
    for name, locations in groupby(rows, itemgetter(0)):
        with folder.open(name) as file:
            for _, offset, length in locations:
                yield parse_capture(read_gzip_member(file, offset, length))
