"""Tests for WARC archives and their index, using round trips and full-scan comparisons."""

import gzip

import pytest

from cellmood.llm.capture_index import surt_key
from cellmood.llm.warc import Archive, write_archive
from cellmood.llm.warc_records import (
    RESPONSE,
    Capture,
    build_capture_record,
    parse_capture,
)
from cellmood.operators.frames import create_report_df
from tests.llm.samples import collect_sorted_by_id, generate_text

SCHEMA = "page_id long, url string, html string, payload int"
HOSTS = [
    "example.com",
    "blog.example.com",
    "example.com:8080",
    "example-two.com",
    "example.org",
]

# A third of the pages share the same URL, and a quarter share the same payload.
HOT_URL = "http://hot.example.net/"
PAGES = [
    (
        n,
        f"https://{HOSTS[n % 5]}/{n}" if n % 3 else HOT_URL,
        generate_text(30, n % 4 and n),
        0,
    )
    for n in range(240)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = create_report_df(spark, PAGES, SCHEMA)
    write_archive(pages_df, str(path), file_bytes=5_000, lines_per_block=7)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_pages_round_trip_as_response_or_revisit_records(spark, folder):
    archive = Archive.open(spark, str(folder))
    records = collect_sorted_by_id(
        archive.find_pages(create_report_df(spark, PAGES * 2, SCHEMA)), "page_id"
    )
    assert len(archive.shards) > 1
    assert [(record["page_id"], record["url"]) for record in records] == [
        p[:2] for p in PAGES
    ]
    for record, (page_id, _, html, _) in zip(records, PAGES):
        is_revisit = page_id > 0 and page_id % 4 == 0
        assert record["refers_to"] == (0 if is_revisit else None)
        assert record["payload"] == (None if is_revisit else html.encode())
        assert record["payload_bytes"] == len(html.encode())


def test_url_and_domain_lookups_match_full_scan(spark, folder):
    archive = Archive.open(spark, str(folder))
    urls = [
        ("HTTPS://www.Hot.Example.net#top",),
        ("https://example.com/10",),
        ("http://a.a/",),
    ]
    matches_df = archive.find_urls(create_report_df(spark, urls, "url string"))
    assert sorted(row.page_id for row in matches_df.collect()) == sorted(
        [10, *range(0, 240, 3)]
    )
    matches_df = archive.find_domains(
        create_report_df(spark, [("example.com",)], "domain string")
    )
    assert sorted(row.page_id for row in matches_df.collect()) == [
        n for n in range(240) if n % 3 and n % 5 < 3
    ]


def test_writes_standard_gzip_with_framed_records_and_sorted_index(folder):
    record_types = []
    for path in (folder / "records").glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            record_types.append(fields["WARC-Type"])
            remaining = remaining[length + 4 :]
    assert (record_types.count("response"), record_types.count("revisit")) == (181, 59)
    for path in (folder / "index").glob("*.cdx.gz"):
        lines = gzip.decompress(path.read_bytes()).splitlines()
        assert lines == sorted(lines)


def test_archives_edge_case_pages(spark, tmp_path):
    long_html = "é" * 300_000
    rows = [
        (1, None, None, 0),
        (2, "a b\r\n終", "", 0),
        (3, "", long_html, 0),
        (3, "", long_html, 0),
    ]
    pages_df = create_report_df(
        spark, [*rows, (None, "http://[", long_html, 0)], SCHEMA
    )
    records = collect_sorted_by_id(
        write_archive(pages_df, str(tmp_path / "odd")).find_pages(pages_df), "page_id"
    )
    assert [record["payload"] for record in records] == [
        b"",
        b"",
        *[long_html.encode()] * 3,
    ]
    assert [record["url"] for record in records[:2]] == [
        "about:blank",
        "a%20b%0D%0A%E7%B5%82",
    ]
    assert (
        write_archive(pages_df.limit(0), str(tmp_path / "empty"))
        .find_pages(pages_df)
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path / "odd"))
    with pytest.raises(FileNotFoundError):
        Archive.open(spark, str(tmp_path))


def test_rejects_payload_digest_mismatch():
    record = build_capture_record(
        Capture(1, "a", RESPONSE, 1, "0" * 64, None, None, b"x"), "2024-01-01"
    )
    with pytest.raises(ValueError, match="digest"):
        parse_capture(record)


def test_surt_key_reverses_host_and_canonicalizes_url():
    url = "https://me@WWW.Blog.Example.com:443/P?b=2&a=1#x"
    assert surt_key(url) == "com,example,blog)/P?a=1&b=2"
    assert surt_key("http://example.com:8080") == "com,example:8080)/"
