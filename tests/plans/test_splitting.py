from collections import Counter

import pytest

from cellmood.plans.modeling import splitting
from tests.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def months(spark, odd_dir):
    """Return the labelled subscriber-month rows with their holdout flag."""
    return collect_sorted_rows(splitting.ordered_holdout(spark, odd_dir).drop("row_no"))


def test_folds_split_non_holdout_rows_evenly(spark, odd_dir, months):
    fold_rows = collect_sorted_rows(splitting.assign_folds(spark, odd_dir))
    assert [row[:4] for row in fold_rows] == months
    assert all((fold is None) == is_holdout for *_, is_holdout, fold in fold_rows)
    fold_sizes = Counter(fold for *_, fold in fold_rows if fold)
    base_size, remainder = divmod(fold_sizes.total(), 5)
    assert fold_sizes == {fold: base_size + (fold <= remainder) for fold in range(1, 6)}


def test_each_subscriber_is_assigned_to_one_fold(spark, odd_dir, months):
    fold_rows = collect_sorted_rows(splitting.assign_subscriber_folds(spark, odd_dir))
    assert [row[:3] for row in fold_rows] == [row[:3] for row in months]
    assert len({(row[0], row[3]) for row in fold_rows}) == len(
        {row[0] for row in fold_rows}
    )


def test_upsampling_balances_classes_using_input_rows(spark, odd_dir, months):
    upsampled_rows = collect_sorted_rows(splitting.upsample_minority(spark, odd_dir))
    majority_rows = [row[:3] for row in months if row[2] == 0]
    assert [row for row in upsampled_rows if row[2] == 0] == majority_rows
    assert len(upsampled_rows) == 2 * len(majority_rows)
    assert set(upsampled_rows) <= {row[:3] for row in months}
