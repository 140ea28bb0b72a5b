"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cellmood.sources.tables import RAW_TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_sql(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query with the raw tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            connection.read_parquet(str(path)).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _flatten(actual)
    expected = _flatten(expected)
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(actual.schema, expected.schema):
        assert (
            actual_col.type == expected_col.type
        ), f"{actual_col.name}: {actual_col.type} != {expected_col.type}"

    actual, expected = _sort(actual), _sort(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=RELATIVE_TOLERANCE,
                atol=ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name}: values differ"


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float(np.mean(np.sign(diffs) + 1) / 2)


def _flatten(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns.update(
                {f"{name}_{i}": pc.list_element(column, i) for i in range(max_length)}
            )
        else:
            columns[name] = column
    return pa.table(columns)


def _sort(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to ignore rounding error."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {name: table[name] for name in table.column_names if name not in float_cols}
    keys.update(
        {name: table[name].cast(pa.float32(), safe=False) for name in float_cols}
    )
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
