import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from cellmood.sources.delimited import HeaderError, read_delimited, write_delimited
from cellmood.sources.tables import SNAPSHOTS, TEST_SURVEY, USAGE, read_table
from tests.tables import make_df, collect_sorted_rows, write_export_file


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("sk_id long, com_cat_8 string")


@pytest.mark.parametrize(
    "line_breaks", [(), ("a\nb",), ("a\rb",), ("a\nb", "a\rb", "a\r\nb")]
)
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, line_breaks):
    # Synthetic values that often cause CSV parsers to shift or drop columns.
    texts = ["01.10", None, "", " ", " 1 ", '7,5;"0"', '"', "н/д", "a\\", "#1", "NULL"]
    texts += line_breaks
    df = make_df(
        spark, "text string, nth int", *((text, n) for n, text in enumerate(texts))
    )
    write_delimited(df.coalesce(1), str(tmp_path / "t"), ";")
    path = str(tmp_path / "t")
    multiline = bool(line_breaks)
    loaded_df = read_delimited(spark, path, df.schema, ";", multiline=multiline)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)


def test_unclosed_quote_corrupts_only_one_line_in_multi_partition_read(
    spark, tmp_path, schema
):
    lines = [f'{n},"{n}' if n == 10 else f'{n},"a""b"' for n in range(1_000)]
    (tmp_path / "t.csv").write_text("\n".join(["sk_id,com_cat_8", *lines, "", ""]))
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    parsed_df = read_delimited(
        isolated_spark, str(tmp_path), schema, malformed_column="line"
    )
    assert collect_sorted_rows(parsed_df, "sk_id") == [(n,) for n in range(1_000)]
    assert collect_sorted_rows(
        parsed_df.filter("line IS NOT NULL"), "sk_id", "line"
    ) == [(10, lines[10])]
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 4
    with pytest.raises(SparkRuntimeException, match="quote stays open"):
        read_delimited(isolated_spark, str(tmp_path), schema).count()


def test_header_allows_uppercase_reordered_and_extra_columns(spark, tmp_path, schema):
    (tmp_path / "t.csv").write_bytes(
        "COM_CAT#8;EXTRA;SK_ID\r\n01.10;x;5\r\n".encode("utf-8-sig")
    )
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path / "t.csv"), schema, ";")
    ) == [(5, "01.10")]


def test_header_must_contain_all_schema_columns(spark, tmp_path, schema):
    (tmp_path / "t.csv").write_text("sk_id,other\n1,2\n")
    with pytest.raises(HeaderError, match="com_cat_8"):
        read_delimited(spark, str(tmp_path / "t.csv"), schema)


@pytest.mark.parametrize(
    "header", ["sk_id,other", "other,COM_CAT#8", "com_cat_8,sk_id"]
)
@pytest.mark.parametrize("malformed_column", [None, "line"])
def test_header_is_validated_in_every_file(
    spark, tmp_path, schema, header, malformed_column
):
    (tmp_path / "a.csv").write_text("sk_id,com_cat_8\n1,the longer file\n")
    (tmp_path / "b.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises((HeaderError, SparkRuntimeException), match="header"):
        read_delimited(
            spark, str(tmp_path), schema, malformed_column=malformed_column
        ).collect()


def test_malformed_line_raises_unless_malformed_column_is_set(spark, tmp_path, schema):
    (tmp_path / "t.csv").write_text("sk_id,com_cat_8\n1,a\nx,b\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_delimited(spark, str(tmp_path), schema).collect()
    parsed_df = read_delimited(spark, str(tmp_path), schema, malformed_column="line")
    assert collect_sorted_rows(parsed_df) == [(None, "b", "x,b"), (1, "a", None)]


def test_read_table_combines_train_and_test_exports(spark, tmp_path):
    write_export_file(
        tmp_path / "train/subs_features_train.csv", SNAPSHOTS, [{"sk_id": 1}]
    )
    write_export_file(
        tmp_path / "test/subs_features_test.csv", SNAPSHOTS, [{"sk_id": 2}]
    )
    write_export_file(tmp_path / "test/subs_csi_test.csv", TEST_SURVEY, [{"sk_id": 2}])
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), SNAPSHOTS), "sk_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(read_table(spark, str(tmp_path), TEST_SURVEY)) == [
        (2, None)
    ]
    with pytest.raises(FileNotFoundError, match=USAGE.name):
        read_table(spark, str(tmp_path), USAGE)
