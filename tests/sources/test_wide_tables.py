"""Tests that Parquet dictionary encoding is disabled for wide numeric tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cellmood.plans.features.layout import STANDARD_LAYOUT, SESSION_LAYOUT
from cellmood.sources.matrices import ColumnRoles, Matrices
from cellmood.sources.storage import write_table
from tests.tables import collect_sorted_rows


def make_low_cardinality_df(spark, column_names):
    return spark.range(0, 200, 1, 1).selectExpr(
        *(f"id % 2D AS {name}" for name in column_names)
    )


def is_dictionary_encoded(df):
    (file_uri,) = df.inputFiles()
    return (
        pq.read_metadata(urlparse(file_uri).path)
        .row_group(0)
        .column(0)
        .has_dictionary_page
    )


@pytest.mark.parametrize(
    ("names", "expected"),
    [(SESSION_LAYOUT.monthly_columns, True), (SESSION_LAYOUT.roles, False)],
)
def test_dictionary_encoding_is_disabled_only_for_wide_tables(
    spark, tmp_path, names, expected
):
    df = make_low_cardinality_df(spark, names)
    output_df = write_table(df, str(tmp_path / "table"))
    assert is_dictionary_encoded(output_df) == expected
    assert collect_sorted_rows(output_df) == collect_sorted_rows(df)


def test_matrices_round_trip_without_dictionary_encoding(spark, tmp_path):
    df = make_low_cardinality_df(spark, STANDARD_LAYOUT.roles).selectExpr(
        "*", "'train' AS split"
    )
    Matrices(df, ColumnRoles(STANDARD_LAYOUT.roles, {}, 1)).save(
        str(tmp_path / "matrices")
    )
    loaded_df = Matrices.load(spark, str(tmp_path / "matrices")).rows
    assert not is_dictionary_encoded(loaded_df)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)
