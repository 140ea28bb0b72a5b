import pytest

from cellmood.plans.features.cell_kpis import prepare_cell_kpis
from cellmood.plans.features.train_test import build_train_test, load_matrices
from cellmood.plans.loading.deliveries import refresh_train_features, upsert_cell_kpis
from cellmood.plans.loading.ingest import ingest_raw_exports
from cellmood.plans.loading.stored import build_from_stored_tables, load_feature_inputs
from cellmood.sources import storage
from cellmood.sources.delimited import HeaderError
from cellmood.sources.tables import (
    CELL_REPORTS,
    DATA_SESSIONS,
    RAW_TABLES,
    SNAPSHOTS,
    TEST_SURVEY,
    TRAIN_SURVEY,
    USAGE,
)
from tests.comparison import assert_same_rows
from tests.tables import (
    INVALID_DATES,
    make_dirty_skewed_rows,
    collect_sorted_rows,
    read_output_table,
    write_export_file,
    write_tables,
)


@pytest.fixture
def exports(tmp_path):
    # The unparseable values are synthetic.
    raw_measures = {"sum_minutes": '7;"н"\n', "sum_data_mb": ",5"}
    rows_by_table = {
        SNAPSHOTS: [{"sk_id": 1, "snap_date": "n/a", "revenue": "2"}],
        USAGE: [
            {"sk_id": 1, "cell_lac_id": 5, "mon": "01.10", **raw_measures},
            {"sk_id": 2, "cell_lac_id": None, "mon": "01.10"},
            {"sk_id": 3, "cell_lac_id": 5, "mon": "30.02"},
            {"sk_id": "x", "cell_lac_id": 5, "mon": "01.10"},
        ],
    }
    for table in RAW_TABLES:
        write_export_file(
            tmp_path / "exports" / f"{table.name}.csv",
            table,
            rows_by_table.get(table, []),
        )
    return tmp_path / "exports"


def make_cell_report_row(cell_id, date, sho_factor):
    return {"cell_lac_id": cell_id, "t_date": date, "sho_factor": sho_factor}


def test_each_row_is_accepted_or_quarantined_exactly_once(spark, exports, tmp_path):
    for _ in range(2):
        ledger_df = ingest_raw_exports(spark, str(exports), str(tmp_path))
    assert collect_sorted_rows(ledger_df) == [
        (USAGE.name, 0, 1, 0, 1, 0, 0),
        (USAGE.name, 10, 3, 1, 2, 2, 0.5),
        (SNAPSHOTS.name, 0, 1, 1, 0, 21, 2),
    ]
    accepted_df = read_output_table(spark, tmp_path, f"tables/{USAGE.name}")
    assert collect_sorted_rows(accepted_df, "mon_month", "mon_day") == [(10, 1)]
    assert collect_sorted_rows(accepted_df, "sum_minutes", "sum_data_mb") == [
        (None, 0.5)
    ]
    quarantine_df = read_output_table(spark, tmp_path, f"quarantine/{USAGE.name}")
    assert collect_sorted_rows(quarantine_df, "reason", "sk_id", "mon") == [
        ("bad_time", 3, "30.02"),
        ("malformed", None, "01.10"),
        ("no_cell", 2, "01.10"),
    ]


def test_unclosed_quote_quarantines_only_one_row(spark, tmp_path):
    base_row = {"sk_id": 1, "cell_lac_id": 5, "start_time": "1.3 8:00:00"}
    path = tmp_path / f"{DATA_SESSIONS.name}.csv"
    write_export_file(
        path,
        DATA_SESSIONS,
        [{**base_row, "data_vol_mb": f"{n},5"} for n in range(1_000)],
    )
    path.write_text(path.read_text().replace('"10,5"', '"10,5'))
    ledger_df = ingest_raw_exports(
        spark, str(tmp_path), str(tmp_path / "out"), [DATA_SESSIONS]
    )
    assert collect_sorted_rows(ledger_df, "n_read", "n_accepted", "n_quarantined") == [
        (1_000, 999, 1)
    ]


def test_ingest_fails_when_header_is_missing_schema_column(spark, exports, tmp_path):
    (exports / "subs_csi_train.csv").write_text("SK_ID;CONTACT_DATE\n1;01.10\n")
    with pytest.raises(HeaderError, match="lacks csi"):
        ingest_raw_exports(spark, str(exports), str(tmp_path))


def test_cell_kpi_upsert_is_idempotent_across_retries(spark, tmp_path, monkeypatch):
    deliveries = {
        "first": [
            make_cell_report_row(1, "1.8", "1"),
            make_cell_report_row(1, "1.9", "2"),
            make_cell_report_row(None, "1.9", "64"),
        ],
        "second": [
            *[make_cell_report_row(1, "20.9", "4")] * 2,
            make_cell_report_row(2, "1.10", "16"),
            make_cell_report_row(2, "x", "32"),
        ],
    }
    input_dirs = {
        name: write_tables(tmp_path / name, {CELL_REPORTS: rows})
        for name, rows in deliveries.items()
    }
    output_dir = tmp_path / "out"
    upsert_cell_kpis(spark, input_dirs["first"], str(output_dir), "first")
    august_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("t_date_month=8/*")
    }

    def fail_before_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_manifest", fail_before_commit)
        upsert_cell_kpis(spark, input_dirs["second"], str(output_dir), "second")
    for _ in range(2):
        lookup_df = upsert_cell_kpis(
            spark, input_dirs["second"], str(output_dir), "second"
        )

    assert collect_sorted_rows(lookup_df, *lookup_df.columns[:4], "sho_factor") == [
        (1, 8, 1, "unchanged", 1),
        (1, 9, 3, "updated", 10),
        (2, 10, 1, "inserted", 16),
    ]
    assert (
        august_mtimes
        == {p: p.stat().st_mtime_ns for p in output_dir.rglob("t_date_month=8/*")}
        != {}
    )
    for delivery_id, sho_factor in (("first", "64"), ("second", "32")):
        quarantine_df = read_output_table(
            spark, output_dir, f"quarantined_reports/{delivery_id}"
        )
        assert collect_sorted_rows(quarantine_df, "sho_factor") == [(sho_factor,)]


def load(spark, input_dir, tables):
    """Ingest surveys, snapshots and usage, upsert cell KPIs, and return the output directory."""
    ingest_tables = (TRAIN_SURVEY, TEST_SURVEY, SNAPSHOTS, USAGE)
    output_dir = str(input_dir / "stored")
    for table in (*ingest_tables, CELL_REPORTS):
        write_export_file(input_dir / f"{table.name}.csv", table, tables.get(table, []))
    ingest_raw_exports(spark, str(input_dir), output_dir, ingest_tables)
    with pytest.raises(FileNotFoundError, match="merged_cell_kpis"):
        build_from_stored_tables(spark, output_dir)
    upsert_cell_kpis(spark, str(input_dir), output_dir, "all")
    return output_dir


def test_build_from_stored_tables_matches_build_from_accepted_rows(spark, tmp_path):
    tables = make_dirty_skewed_rows()
    # Make one date string the most frequent, so the mode is the same for raw and parsed dates.
    for table, mode_date in (
        (TRAIN_SURVEY, "5.10"),
        (TEST_SURVEY, "6.10"),
        (SNAPSHOTS, "1.10.24"),
    ):
        tables[table][::2] = [
            {**row, table.date: mode_date} for row in tables[table][::2]
        ]
    output_dir = load(spark, tmp_path, tables)
    actual_df = build_from_stored_tables(spark, output_dir, output_dir)

    for table in (USAGE, CELL_REPORTS):
        rows_with_cell_id = (row for row in tables[table] if row["cell_lac_id"])
        tables[table] = [
            row for row in rows_with_cell_id if row[table.date] not in INVALID_DATES
        ]
    expected_df = build_train_test(spark, write_tables(tmp_path / "accepted", tables))
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    assert load_matrices(spark, output_dir).rows.count() == expected_df.count()


def test_date_imputation_uses_mode_of_parsed_dates_with_earliest_as_tiebreaker(
    spark, tmp_path
):
    dates = ["1.9.23", "01.09.23", "1.3.24", "1.3.24", "1.3.23", None]
    tables = {
        TEST_SURVEY: [{"sk_id": n} for n in range(7)],
        SNAPSHOTS: [{"sk_id": n, "snap_date": date} for n, date in enumerate(dates)],
    }
    snapshots_df = load_feature_inputs(spark, load(spark, tmp_path, tables)).snapshots
    assert collect_sorted_rows(
        snapshots_df.filter("sk_id >= 5"), "snap_date_month"
    ) == [(9,), (9,)]
