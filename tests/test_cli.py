import pytest

from cellmood.cli import main
from cellmood.jobs import BATCH_JOBS, STREAM_JOBS
from cellmood.plans.modeling.splitting import assign_subscriber_folds
from cellmood.sources.tables import CELL_REPORTS
from tests.tables import collect_sorted_rows, write_export_file


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(job.__name__ in help_tokens for job in (*BATCH_JOBS, *STREAM_JOBS))


def test_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        main(["upsert_cell_kpis", "--input", "anywhere"])
    assert "required: --output, --delivery" in capsys.readouterr().err


def test_runs_batch_job_with_options(spark, tiny_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "assign_subscriber_folds",
            "--input",
            tiny_dir,
            "--seed",
            "3",
            "--result",
            result_path,
        ]
    )
    expected_df = assign_subscriber_folds(spark, tiny_dir, seed=3)
    assert collect_sorted_rows(spark.read.parquet(result_path)) == collect_sorted_rows(
        expected_df
    )


def test_runs_streaming_job_and_prints_output_table(spark, tmp_path, capsys):
    reports = [{"cell_lac_id": 4711, "t_date": "1.3"}]
    write_export_file(tmp_path / CELL_REPORTS.name / "a.csv", CELL_REPORTS, reports)
    main(
        ["start_cell_kpis", "--input", str(tmp_path), "--output", str(tmp_path / "out")]
    )
    assert "4711" in capsys.readouterr().out
