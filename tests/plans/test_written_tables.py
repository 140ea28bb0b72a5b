import pytest
from pyspark.sql import DataFrameWriter
from cellmood.plans.features.train_test import build_train_test


@pytest.mark.parametrize(
    ("job", "n_tables"),
    [(build_train_test, 1)],
)
def test_statistics_are_written_only_to_output_tables(
    spark, tiny_dir, monkeypatch, job, n_tables
):
    original_write = DataFrameWriter.parquet
    columns_per_write = []

    def write_and_record(writer, *args, **kwargs):
        columns_per_write.append(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    job(spark, tiny_dir)
    assert sum("_revenue_mean" in columns for columns in columns_per_write) == n_tables
