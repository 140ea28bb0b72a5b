from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cellmood.sources.delimited import HeaderError
from cellmood.sources.matrices import ColumnRoles, Matrices
from cellmood.sources.storage import (
    has_output,
    materialize,
    output_path,
    shared_folder,
    write_table,
)
from tests.tables import make_df, collect_sorted_rows, read_output_table


@pytest.fixture
def matrices(spark):
    rows = [("train", 1, 1, 1 / 3), ("test", 2, None, 1e-300)]
    roles = ColumnRoles({"sk_id": "id", "csi": "label", "x": "measure"}, {}, seed=7)
    return Matrices(
        make_df(spark, "split string, sk_id long, csi int, x double", *rows), roles
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_matrices_save_and_load_round_trip(spark, tmp_path, matrices, file_format):
    path = str(tmp_path / "matrices")
    with pytest.raises(FileNotFoundError):
        Matrices.load(spark, path)
    matrices.save(path, file_format)
    loaded = Matrices.load(spark, path)
    assert loaded.roles == matrices.roles
    assert loaded.roles.features == ["x"]
    assert collect_sorted_rows(
        loaded.rows, *matrices.rows.columns
    ) == collect_sorted_rows(matrices.rows)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_load_fails_when_matrix_columns_do_not_match_roles(
    spark, tmp_path, matrices, file_format
):
    Matrices(matrices.rows, matrices.roles.without(["x"])).save(
        str(tmp_path / "m"), file_format
    )
    with pytest.raises(HeaderError, match="'x'"):
        Matrices.load(spark, str(tmp_path / "m"))


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    def write_output(df):
        write_table(df, output_path(spark, str(tmp_path), "numbers"))

    assert not has_output(spark, str(tmp_path), "numbers")
    write_output(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        write_output(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
        )
    assert read_output_table(spark, tmp_path, "numbers").count() == 3
    write_output(spark.range(5))
    assert read_output_table(spark, tmp_path, "numbers").count() == 5


def test_existing_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(PySparkException, match="already exists"):
            write_table(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
