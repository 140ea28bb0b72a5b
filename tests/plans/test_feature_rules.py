"""Tests for the feature build logic, using tables small enough to verify by hand."""

import logging

import pytest

from cellmood.columns import CHARGES, SERVICE_SCORES, SNAPSHOT_MEASURES
from cellmood.plans.features.cell_kpis import prepare_cell_kpis, score_cell_availability
from cellmood.plans.features.cell_rows import subscriber_cell_features
from cellmood.plans.features.coverage import key_coverage
from cellmood.plans.features.train_test import build_train_test, load_matrices
from cellmood.plans.modeling.training_set import TrainingSet
from cellmood.sources.tables import (
    CELL_REPORTS,
    DATA_SESSIONS,
    SNAPSHOTS,
    TEST_SURVEY,
    TRAIN_SURVEY,
    USAGE,
    VOICE_SESSIONS,
)
from tests.tables import collect_sorted_rows, list_output_part_files, write_tables


def usage(sk_id, cell_id, data_mb, data_minutes, mon="01.10"):
    ids = {"sk_id": sk_id, "cell_lac_id": cell_id}
    return {**ids, "mon": mon, "sum_data_mb": data_mb, "sum_data_min": data_minutes}


def make_session_row(day, amount):
    ids = {"sk_id": 1, "cell_lac_id": 10}
    return {
        **ids,
        "start_time": f"{day} 8:00:00",
        "voice_dur_min": amount,
        "data_vol_mb": amount,
    }


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    """Write input tables for four subscribers.

    Train: subscriber 1 uses three cells, one with only null KPIs, and 2 has no usage.
    Test: subscriber 3 has usage, and 4 appears only in the survey.
    """
    tables = {
        TRAIN_SURVEY: [
            {"sk_id": n, "csi": n % 2, "contact_date": "05.10"} for n in (1, 2)
        ],
        TEST_SURVEY: [{"sk_id": 3, "contact_date": "07.10"}, {"sk_id": 4}],
        SNAPSHOTS: [
            {
                "sk_id": 1,
                "snap_date": "01.10.24",
                "revenue": "10",
                "internet_type_id": 1,
            },
            {"sk_id": 2, "snap_date": "01.10.24", "revenue": "5", "cost": "1"},
            {
                "sk_id": 3,
                "snap_date": "01.10.24",
                "revenue": "7",
                "internet_type_id": 2,
            },
            {
                "sk_id": 3,
                "snap_date": "01.10.23",
                "revenue": "1",
                "internet_type_id": 3,
            },
        ],
        USAGE: [
            usage(1, 10, "10", "4"),
            usage(1, 11, "10", "0"),
            usage(1, 99, "1000", "1"),
            usage(3, 10, "2", "1"),
            usage(3, None, "6", "1"),
        ],
        CELL_REPORTS: [
            {"cell_lac_id": 10, "t_date": "01.10", "cell_availability_4g": ",75"},
            {"cell_lac_id": 11, "t_date": "01.10"},
            {"cell_lac_id": 11, "t_date": None},
        ],
        VOICE_SESSIONS: [
            make_session_row("1.10", "2"),
            make_session_row("01.10", "3"),
            make_session_row("2.10", "1"),
        ],
        DATA_SESSIONS: [make_session_row("1.10", "8"), make_session_row("3.10", "100")],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def test_newer_network_generation_implies_older_ones_are_available(spark, input_dir):
    scores_df = score_cell_availability(spark, input_dir).drop("t_date")
    null_kpi_row = (11, False, False, 0.5, 0.5, 0.5)
    assert collect_sorted_rows(scores_df) == [
        (10, True, True, 1, 1, 0.75),
        null_kpi_row,
        null_kpi_row,
    ]


def test_kpi_lookup_sums_daily_scores_and_is_replaced_on_rerun(
    spark, input_dir, tmp_path
):
    for _ in range(2):
        lookup_df = prepare_cell_kpis(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(lookup_df, "cell_lac_id", *SERVICE_SCORES) == [
        (10, 1, 1, 0.75),
        (11, 1, 1, 1),
    ]
    part_file = list_output_part_files(spark, tmp_path, "cell_kpis")[0]
    assert part_file.read_text().startswith("cell_lac_id,t_date_month,")


def test_saved_matrices_omit_measures_constant_in_either_split(
    spark, input_dir, tmp_path
):
    for seed in (8, 9):
        build_train_test(spark, input_dir, str(tmp_path), seed)
    matrices = load_matrices(spark, str(tmp_path))
    assert set(SNAPSHOT_MEASURES) & set(matrices.rows.columns) == {"revenue", *CHARGES}
    assert "_cost_mean" not in matrices.rows.columns
    assert matrices.roles.seed == 9
    assert collect_sorted_rows(
        matrices.rows, "split", "sk_id", "internet_type_id", "act"
    ) == [
        ("test", 3, 2, 0),
        ("test", 4, 1, 0),
        ("train", 1, 0, 0),
    ]


def test_split_without_dates_keeps_cell_rows_but_has_no_monthly_rows(spark, tmp_path):
    raw_dir = write_tables(tmp_path, {TEST_SURVEY: [{"sk_id": 1}]})
    columns = ("sk_id", "snap_date_month", "sum_minutes", "best_network")
    assert collect_sorted_rows(subscriber_cell_features(spark, raw_dir), *columns) == [
        (1, None, 0, 1)
    ]
    assert build_train_test(spark, raw_dir).isEmpty()
    coverage = collect_sorted_rows(
        key_coverage(spark, raw_dir), "split", "n_rows", "n_subscribers", "n_lost"
    )
    assert coverage == [("test", 1, 1, 0)] * 4 + [("train", 0, 0, 0)] * 4


def test_split_without_contact_dates_drops_contact_day_column(spark, tmp_path):
    tables = {
        TEST_SURVEY: [{"sk_id": 1}],
        SNAPSHOTS: [{"sk_id": 1, "snap_date": "1.3.24"}],
    }
    data_dir = write_tables(tmp_path, tables)
    build_train_test(spark, data_dir, data_dir)
    assert "contact_date_day" not in load_matrices(spark, data_dir).rows.columns
    assert list(
        TrainingSet.build(spark, data_dir).unseen_vectors().head().features[:2]
    ) == [3, 0]
