"""Test that empty tables produce empty results, while reports keep one row per checked item."""

import pytest

from cellmood.plans.cleaning import pruning, transforms, values
from cellmood.plans.features import coverage
from cellmood.plans.modeling import baselines, splitting
from cellmood.plans.quality import audits, correlations, estimates
from tests.tables import write_tables


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (values.fill_kpi_medians, 0),
        (transforms.apply_saved_cleaning, 0),
        (splitting.assign_folds, 0),
        (splitting.upsample_minority, 0),
        (baselines.roc_curve, 0),
        (estimates.approx_heavy_keys, 0),
        (audits.repeated_key_audit, 3),
        (coverage.key_coverage, 8),
        (audits.train_test_comparison, 22),
        (baselines.roc_auc_by_measure, 22),
        (pruning.drop_constant_columns, 34),
        (pruning.drop_incomplete_columns, 35),
        (estimates.approx_kpi_medians, 42),
        (audits.profile_columns, 99),
        (correlations.kpi_correlations, 42 * 41 // 2),
    ],
)
def test_output_row_count_for_empty_tables(spark, tmp_path, job, n_rows):
    assert len(job(spark, write_tables(tmp_path, {})).collect()) == n_rows
