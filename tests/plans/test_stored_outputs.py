"""Tests for the outputs written by the cleaning, trial run and scoring jobs."""

import pandas as pd
import pytest

from cellmood.operators.splits import separate_splits
from cellmood.plans.cleaning.pruning import (
    drop_constant_columns,
    drop_incomplete_columns,
)
from cellmood.plans.cleaning.transforms import (
    apply_saved_cleaning,
    apply_saved_transforms,
)
from cellmood.plans.features.summaries import trial_run_first_rows
from cellmood.plans.inputs import join_snapshots
from cellmood.sources.storage import MANIFEST, latest_output_path
from cellmood.sources.tables import RAW_TABLES, SNAPSHOTS, read_table
from tests.tables import collect_sorted_rows, read_output_table


def get_selected_columns(report_df):
    return {
        name for (name,) in collect_sorted_rows(report_df.where("kept"), "column_name")
    }


def test_drop_constant_columns_preserves_all_rows(spark, odd_dir, tmp_path):
    report_df = drop_constant_columns(spark, odd_dir, str(tmp_path))
    output_df = read_output_table(spark, tmp_path, "informative_snapshots")
    assert set(output_df.columns) == {
        "sk_id",
        "snap_date",
        *get_selected_columns(report_df),
    }
    assert set(SNAPSHOTS.schema.names) - set(output_df.columns) == {
        "com_cat_3",
        "com_cat_24",
    }
    assert output_df.count() == read_table(spark, odd_dir, SNAPSHOTS).count()


def test_drop_incomplete_columns_preserves_rows_per_split(spark, tiny_dir, tmp_path):
    report_df = drop_incomplete_columns(spark, tiny_dir, str(tmp_path))
    output_df = read_output_table(spark, tmp_path, "complete_snapshots")
    for split, split_df in separate_splits(output_df, ["train", "test"]).items():
        assert set(split_df.columns) == {
            "sk_id",
            "snap_date",
            *get_selected_columns(report_df),
        }
        expected_df = join_snapshots(spark, tiny_dir, [split], "inner")
        assert collect_sorted_rows(
            split_df, "sk_id", "snap_date"
        ) == collect_sorted_rows(expected_df, "sk_id", "snap_date")


def test_saved_transforms_apply_to_each_row_independently(spark, odd_dir, tmp_path):
    expected_df = apply_saved_cleaning(spark, odd_dir, str(tmp_path)).where(
        "sk_id = 21"
    )
    subset_df = read_table(spark, odd_dir, SNAPSHOTS).where("sk_id = 21")
    assert (
        collect_sorted_rows(apply_saved_transforms(subset_df, str(tmp_path)))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_trial_run_writes_sample_tables_readable_by_other_jobs(
    spark, odd_dir, tmp_path
):
    trial_df = trial_run_first_rows(spark, odd_dir, str(tmp_path), n_rows=10)
    sample_dir = latest_output_path(spark, str(tmp_path), "trial_tables", MANIFEST)
    assert {read_table(spark, sample_dir, table).count() for table in RAW_TABLES} == {
        10
    }
    assert (
        collect_sorted_rows(trial_run_first_rows(spark, sample_dir))
        == collect_sorted_rows(trial_df)
        != []
    )
