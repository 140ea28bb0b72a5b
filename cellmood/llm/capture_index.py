"""A two-level index from URLs to record locations in an archive.

Each capture is a line ``<URL key> <page id> <file> <offset> <length>``. The lines are sorted and
packed into gzip blocks, with one block file per key range. Each file has a sparse index (its
``directory``) holding the first line of each block. A lookup binary-searches the sparse indexes,
fetches only the blocks that can contain its key, and binary-searches those.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from cellmood.llm.task_files import (
    SharedFolder,
    append_gzip_member,
    map_rows,
    read_gzip_member,
)

LINES_PER_BLOCK = 1_000
LOCATION_SCHEMA = "file string, offset long, length long"

_URL = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?P<port>:[0-9]*)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.IGNORECASE,
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}

# Lines are printable ASCII, so appending this character gives an upper bound for a prefix scan.
_MAX_CHAR = "\x7f"


class Shard(NamedTuple):
    """One key range of the index: its first line and its block and sparse index file names."""

    first_line: str
    blocks: str
    directory: str


def escape_url(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters; ``about:blank`` if missing."""
    return quote(url or "about:blank", safe=string.punctuation)


def surt_key(url: str | None) -> str:
    """Build the SURT key that sorts a site's pages together: ``com,example,blog)/post?a=1&b=2``.

    Drops the scheme, user info, default port, ``www.`` and fragment, and sorts query parameters.
    """
    parts = _URL.fullmatch(escape_url(url))
    labels = parts["host"].lower().strip(".").removeprefix("www.").split(".")
    omit_port = parts["port"] in (
        None,
        ":",
        _DEFAULT_PORTS.get((parts["scheme"] or "").lower()),
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    host = ",".join(reversed(labels)) + ("" if omit_port else parts["port"])
    return f"{host}){parts['path'] or '/'}{query}"


def capture_prefix(url: str | None, page_id: int | None) -> str:
    """Return the index line prefix for a page's capture."""
    return f"{surt_key(url)} {'-' if page_id is None else page_id} "


def write_index(
    df: DataFrame, uri: str, lines_per_block: int = LINES_PER_BLOCK
) -> list[Shard]:
    """Sort the ``line`` column and write it to ``uri``. Return sorted shards, at most one per task."""
    sorted_df = df.repartitionByRange("line").sortWithinPartitions("line")
    schema = ", ".join(f"{name} string" for name in Shard._fields)
    shards_df = map_rows(sorted_df, partial(_write_shard, uri, lines_per_block), schema)
    return sorted(Shard(*row) for row in shards_df.collect())


def search_index(
    prefixes_df: DataFrame, uri: str, shards: Sequence[Shard]
) -> DataFrame:
    """Return the ``file``, ``offset`` and ``length`` of each capture that matches a ``prefix``.

    Lookups are partitioned by block, so each block is fetched once and a prefix that matches many
    captures is distributed across tasks.
    """
    sorted_df = (
        prefixes_df.distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks_df = map_rows(
        sorted_df,
        partial(_find_blocks, uri, shards),
        f"{LOCATION_SCHEMA}, prefix string",
    )
    partitioned_df = blocks_df.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_rows(partitioned_df, partial(_search_blocks, uri), LOCATION_SCHEMA)


def _write_shard(
    uri: str, lines_per_block: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    lines = map(itemgetter(0), rows)
    blocks = iter(lambda: list(islice(lines, lines_per_block)), [])
    first_block = next(blocks, None)
    if first_block is None:
        return
    folder = SharedFolder(uri)
    block_filename, block_file = folder.create(".cdx.gz")
    index_filename, index_file = folder.create(".idx")
    with block_file, index_file:
        for block in chain([first_block], blocks):
            offset, length = append_gzip_member(
                block_file, "\n".join([*block, ""]).encode()
            )
            index_file.write(f"{block[0]}\t{offset}\t{length}\n".encode())
    yield first_block[0], block_filename, index_filename


def _find_blocks(
    uri: str, shards: Sequence[Shard], rows: Iterator[tuple]
) -> Iterator[tuple]:
    folder = SharedFolder(uri)

    @lru_cache(maxsize=2)
    def load_sparse_index(shard: Shard) -> list[tuple[str, ...]]:
        with folder.open(shard.directory) as file:
            return list(
                zip(*(entry.split("\t") for entry in file.read().decode().splitlines()))
            )

    shard_first_lines = [shard.first_line for shard in shards]
    for (prefix,) in rows:
        for shard in map(
            shards.__getitem__, _find_candidate_parts(shard_first_lines, prefix)
        ):
            block_first_lines, offsets, lengths = load_sparse_index(shard)
            for block_id in _find_candidate_parts(block_first_lines, prefix):
                yield shard.blocks, int(offsets[block_id]), int(
                    lengths[block_id]
                ), prefix


def _search_blocks(uri: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    folder = SharedFolder(uri)
    for (filename, *byte_range), requests in groupby(rows, itemgetter(0, 1, 2)):
        with folder.open(filename) as file:
            lines = read_gzip_member(file, *byte_range).decode().splitlines()
        matches = {
            index
            for *_, prefix in requests
            for index in _find_prefix_range(lines, prefix)
        }
        for index in sorted(matches):
            _, archive, offset, length = lines[index].rsplit(" ", 3)
            yield archive, int(offset), int(length)


def _find_prefix_range(lines: Sequence[str], prefix: str) -> range:
    return range(bisect_left(lines, prefix), bisect_left(lines, prefix + _MAX_CHAR))


def _find_candidate_parts(first_lines: Sequence[str], prefix: str) -> range:
    """Return the indices of the shards or blocks that may contain the prefix.

    Includes those whose first line matches, plus the preceding one, whose last lines may match.
    """
    match_range = _find_prefix_range(first_lines, prefix)
    return range(max(match_range.start - 1, 0), match_range.stop)
