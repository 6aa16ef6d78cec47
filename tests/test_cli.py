import inspect

import pytest

from railtally import cli
from railtally.catalog import JOBS
from tests.support import count_row, write_tables


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return write_tables(
        tmp_path / "tables",
        hourly_counts=[count_row("2024-03-01", 5), count_row("2024-04-01", 6)],
    )


def test_every_job_has_docstring_and_every_parameter_has_cli_option():
    for job in JOBS.values():
        assert inspect.getdoc(job)
        assert set(inspect.signature(job).parameters) <= {
            "spark",
            "data_dir",
            *cli.OPTIONS,
        }
    assert "monthly_report_run" in cli.build_parser().format_help()


def test_job_runs_for_single_period(folder, tmp_path, capsys):
    assert (
        cli.main(
            [
                "daily_summary",
                folder,
                "--output-dir",
                str(tmp_path),
                "--period",
                "2024-04",
            ]
        )
        == 0
    )
    assert [path.name for path in tmp_path.glob("daily_summary.csv/period=*")] == [
        "period=2024-04"
    ]
    assert "2024-04-01" in capsys.readouterr().out


def test_streaming_job_reads_landing_dir_and_saves_result(spark, folder, tmp_path):
    options = [
        "--output-dir",
        str(tmp_path),
        "--landing-dir",
        folder,
        "--save",
        str(tmp_path / "result"),
    ]
    assert cli.main(["stream_daily_summary", str(tmp_path), *options]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_missing_input_exits_with_error_message(folder, tmp_path, capsys):
    assert cli.main(["monthly_kpis", str(tmp_path / "nowhere")]) == 1
    assert "no table hourly_counts" in capsys.readouterr().err
