from pyspark.sql import DataFrameWriter

from cellmood.session import (
    DEFAULT_CONFIG,
    CODEGEN_CONFIG,
    apply_defaults,
    with_defaults,
    with_small_methods,
)
from cellmood.sources.delimited import write_delimited
from cellmood.sources.tables import USAGE, read_table


def test_defaults_do_not_override_caller_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "77")
    apply_defaults(session)
    expected = {**DEFAULT_CONFIG, "spark.sql.codegen.maxFields": "77"}
    assert {key: session.conf.get(key) for key in DEFAULT_CONFIG} == expected


def test_jobs_leave_session_config_unchanged(spark, tiny_dir):
    session = spark.newSession()
    read_table(session, tiny_dir, USAGE).count()
    with with_defaults(session):
        assert {key: session.conf.get(key) for key in DEFAULT_CONFIG} == DEFAULT_CONFIG
    assert [session.conf.get(key, None) for key in DEFAULT_CONFIG] == [None] * len(
        DEFAULT_CONFIG
    )


def test_writes_keep_codegen_config_until_outermost_context_exits(
    spark, monkeypatch, tmp_path
):
    session, captured_configs = spark.newSession(), []

    def capture_config(*_, **__):
        captured_configs.append(
            {key: session.conf.get(key, None) for key in CODEGEN_CONFIG}
        )

    monkeypatch.setattr(DataFrameWriter, "save", capture_config)
    write_delimited(session.range(1), str(tmp_path / "first"))
    with with_small_methods(session):
        write_delimited(session.range(1), str(tmp_path / "second"))
        capture_config()
    capture_config()
    assert captured_configs == [CODEGEN_CONFIG] * 3 + [dict.fromkeys(CODEGEN_CONFIG)]
