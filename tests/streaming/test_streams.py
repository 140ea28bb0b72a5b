"""Tests that streaming output matches batch output for dirty data delivered across restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from cellmood.columns import MONETARY_MEASURES
from cellmood.models.boosting import fit_boosted_trees
from cellmood.models.vectors import assemble_features
from cellmood.operators.entity_stats import entity_stats
from cellmood.plans.features.cell_kpis import kpi_monthly_rollup, prepare_cell_kpis
from cellmood.plans.inputs import filter_valid_cell_rows, read_numbers, parse_usage
from cellmood.plans.sessions.daily import data_daily_rollup, daily_session_totals
from cellmood.sources.tables import (
    CELL_REPORTS,
    DATA_SESSIONS,
    SNAPSHOTS,
    USAGE,
    VOICE_SESSIONS,
    read_table,
)
from cellmood.streaming import network, sessions, subscribers
from cellmood.streaming.sinks import await_all
from tests.comparison import assert_same_rows
from tests.tables import make_dirty_skewed_rows, collect_sorted_rows, write_export_file


class StreamDirs:
    """Landing and output directories for a streaming test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")

    def land(self, table, rows) -> Path:
        path = self.landing / table.name / f"{len(list(self.landing.glob('*/*')))}.csv"
        staging_path = path.with_name(f".{path.name}")
        write_export_file(staging_path, table, rows, export=path.parent)
        return staging_path.rename(path)

    def run(self, start_stream):
        await_all(start_stream(self.spark, str(self.landing), self.output))

    def replay(self, start_stream, *tables):
        """Land the dirty rows in three batches, running the stream after each.

        The batch order is rotated per table, so with two tables each has rows that arrive first.
        """
        for batch_index in range(3):
            for offset, table in enumerate(tables):
                self.land(
                    table,
                    make_dirty_skewed_rows()[table][(batch_index + offset) % 3 :: 3],
                )
            self.run(start_stream)


@pytest.fixture
def site(spark, tmp_path):
    return StreamDirs(spark, tmp_path)


def make_session_row(amount, cell=1, start_time="1.3 8:00:00"):
    ids = {"sk_id": 1, "cell_lac_id": cell}
    return {
        **ids,
        "start_time": start_time,
        "voice_dur_min": amount,
        "data_vol_mb": amount,
    }


def assert_stream_matches_batch(stream_output_df, batch_df):
    assert_same_rows(
        stream_output_df.select(batch_df.columns).toArrow(), batch_df.toArrow()
    )


def test_sessions_are_loaded_or_quarantined_exactly_once(spark, site):
    site.land(VOICE_SESSIONS, [make_session_row("1,5")] * 2)
    site.land(DATA_SESSIONS, [])
    site.run(sessions.start_session_ingest)
    site.land(
        DATA_SESSIONS,
        [
            make_session_row("n/a"),
            make_session_row("2", cell=None),
            make_session_row("4", None, "30.02"),
        ],
    )
    for _ in range(2):
        site.run(sessions.start_session_ingest)
    assert collect_sorted_rows(sessions.read_ingest_ledger(spark, site.output)) == [
        ("data", "accepted", 3, 1, 1, 0),
        ("data", "bad_time", 0, 1, 0, 4),
        ("data", "no_cell", 3, 1, 0, 2),
        ("voice", "accepted", 3, 2, 0, 3),
    ]
    sessions_dir = Path(site.output, "ingested_sessions", "part=sessions")
    assert (sessions_dir / "kind=voice" / "start_time_month=3").is_dir()
    *_, voice_row = collect_sorted_rows(sessions.read_sessions(spark, site.output))
    assert voice_row == ("voice", 1, 1, 1.5, 3, 1, 8, 0, 0)


def test_unclosed_quote_quarantines_only_one_row(spark, site):
    site.land(VOICE_SESSIONS, [])
    path = site.land(
        DATA_SESSIONS,
        [make_session_row("7,5" if n == 10 else "1") for n in range(1_000)],
    )
    path.write_text(path.read_text().replace('"7,5"', '"7,5'))
    site.run(sessions.start_session_ingest)
    ledger_df = sessions.read_ingest_ledger(spark, site.output)
    assert collect_sorted_rows(ledger_df, "status", "n_rows") == [
        ("accepted", 999),
        ("malformed", 1),
    ]
    with pytest.raises(StreamingQueryException, match="quote stays open"):
        site.run(sessions.start_data_days)


def test_stream_started_on_empty_dir_normalizes_headers(spark, site):
    (site.landing / SNAPSHOTS.name).mkdir(parents=True)
    (query,) = subscribers.start_subscriber_stats(
        spark, str(site.landing), site.output, "1 second"
    )
    try:
        assert (
            "COM_CAT#8"
            in site.land(SNAPSHOTS, [{"sk_id": 1, "revenue": "2"}]).read_text()
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert subscribers.read_subscriber_stats(spark, site.output).head()[:3] == (1, 1, 2)


def test_daily_data_volume_matches_batch(spark, site, odd_dir):
    site.replay(sessions.start_data_days, DATA_SESSIONS)
    assert_stream_matches_batch(
        sessions.read_data_days(spark, site.output), data_daily_rollup(spark, odd_dir)
    )


def test_late_arriving_correction_removes_daily_aggregate(spark, site):
    site.land(DATA_SESSIONS, [make_session_row("5")])
    site.run(sessions.start_data_days)
    assert collect_sorted_rows(sessions.read_data_days(spark, site.output)) == [
        (1, 1, 3, 1, 1, 5)
    ]
    late_file = site.land(DATA_SESSIONS, [make_session_row("-5")])
    one_year_ago = late_file.stat().st_mtime - 365 * 24 * 3600
    os.utime(late_file, (one_year_ago, one_year_ago))
    site.run(sessions.start_data_days)
    assert sessions.read_data_days(spark, site.output).isEmpty()


def test_stream_started_on_empty_dir_processes_new_files(spark, site):
    (site.landing / DATA_SESSIONS.name).mkdir(parents=True)
    (query,) = sessions.start_data_days(
        spark, str(site.landing), site.output, "1 second"
    )
    try:
        for amount in ("1", "2"):
            site.land(DATA_SESSIONS, [make_session_row(amount)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(sessions.read_data_days(spark, site.output)) == [
        (1, 1, 3, 1, 2, 3)
    ]


def test_daily_voice_and_data_totals_match_batch(spark, site, odd_dir):
    site.replay(sessions.start_voice_data_days, VOICE_SESSIONS, DATA_SESSIONS)
    batch_df = daily_session_totals(spark, odd_dir, VOICE_SESSIONS, DATA_SESSIONS)
    assert_stream_matches_batch(
        sessions.read_voice_data_days(spark, site.output), batch_df
    )


def test_monthly_cell_kpis_match_batch(spark, site, odd_dir):
    site.replay(network.start_cell_kpis, CELL_REPORTS)
    reports_df = filter_valid_cell_rows(
        read_table(spark, odd_dir, CELL_REPORTS), CELL_REPORTS
    )
    count_exprs = {"n_reports": "count(1)", "n_days": "int(count(DISTINCT t_date_day))"}
    assert_stream_matches_batch(
        network.read_cell_kpis(spark, site.output),
        kpi_monthly_rollup(reports_df, count_exprs),
    )


def test_usage_is_enriched_from_saved_kpi_lookup(spark, site, odd_dir):
    with pytest.raises(FileNotFoundError, match="cell_kpis"):
        site.run(network.start_usage_with_kpis)
    lookup_df = prepare_cell_kpis(spark, odd_dir, site.output).withColumnRenamed(
        "t_date_month", "mon"
    )
    site.replay(network.start_usage_with_kpis, USAGE)
    usage_df = parse_usage(read_table(spark, odd_dir, USAGE))
    batch_df = usage_df.join(lookup_df, ["cell_lac_id", "mon"], "left").selectExpr(
        "*",
        "coalesce(try_divide(sum_data_mb, sum_data_min), 0) AS data_speed",
        "sho_factor IS NOT NULL AS has_kpis",
    )
    assert_stream_matches_batch(
        network.read_usage_with_kpis(spark, site.output), batch_df
    )


def test_replayed_usage_micro_batch_is_appended_exactly_once(
    spark, site, odd_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_and_crash(*args):
        original_write(*args)
        raise InterruptedError

    prepare_cell_kpis(spark, odd_dir, site.output)
    site.land(USAGE, [{"sk_id": 1}])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_and_crash)
        site.run(network.start_usage_with_kpis)
    site.land(USAGE, [{"sk_id": 2}])
    site.run(network.start_usage_with_kpis)
    assert collect_sorted_rows(
        network.read_usage_with_kpis(spark, site.output), "sk_id"
    ) == [(1,), (2,)]


def test_subscriber_stats_match_batch(spark, site, odd_dir):
    site.replay(subscribers.start_subscriber_stats, SNAPSHOTS)
    batch_df = entity_stats(
        read_numbers(spark, odd_dir, SNAPSHOTS, fill=0), "sk_id", MONETARY_MEASURES
    )
    assert_stream_matches_batch(
        subscribers.read_subscriber_stats(spark, site.output), batch_df
    )
