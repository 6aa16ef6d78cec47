"""Tests for how publishing's file counts, listings and scans scale with lines and months. All input is synthetic."""

from collections import Counter

import pytest
from railtally.plans import monthly_report, publication, quarantine, reports
from railtally.sources.outputs import Outputs
from railtally.sources.published import PublishedTable
from tests.support import (
    Stopped,
    count_row,
    spark_settings,
    station_rows,
    stop_at,
    write_tables,
    write_texts,
)
from tests.test_monthly_report import make_june_deliveries


@pytest.fixture
def listed_tables(monkeypatch):
    """Record the names of the published tables whose partitions are listed for reading."""
    names, original_read = [], PublishedTable.read

    def spy_read(table, template_df):
        names.append(table.path.rpartition("/")[2])
        return original_read(table, template_df)

    monkeypatch.setattr(PublishedTable, "read", spy_read)
    return names


@pytest.fixture
def one_month(tmp_path):
    return write_tables(
        tmp_path / "tables",
        hourly_counts=[count_row("2024-03-04", 10)],
        stations=station_rows("A"),
    )


def count_files_per_folder(table_dir):
    return list(Counter(path.parent for path in table_dir.glob("*/*/part-*")).values())


@pytest.mark.parametrize("tasks", [2, 6])
def test_parquet_table_has_one_file_per_partition_for_any_task_count(
    spark, tmp_path, tasks
):
    months = spark.range(192).selectExpr(
        "id AS line_id", "'2024-05' AS period", "hex(id) AS digest"
    )
    written = Outputs(spark, tmp_path).write(
        "editions.parquet", months.repartition(tasks)
    )
    assert sorted(written.collect()) == months.collect()
    assert count_files_per_folder(tmp_path / "editions.parquet") == [1, 1, 1]


@pytest.mark.parametrize("step", [64, 2**56])
def test_partition_ranges_widen_with_more_lines_and_are_stable_on_rerun(
    spark, tmp_path, step
):
    months = spark.range(-50, 50).selectExpr(
        f"id * {step} AS line_id", "'2024-05' AS period", "'old' AS value"
    )
    Outputs(spark, tmp_path, months).write("table.csv", months)
    partition_dirs = set(tmp_path.glob("table.csv/*/*"))
    assert 8 < len(partition_dirs) <= 16
    updates = months.where(f"line_id = {step}").replace("old", "new")
    assert Outputs(spark, tmp_path, updates).write("table.csv", updates).collect() == [
        (step, "2024-05", "new")
    ]
    assert set(tmp_path.glob("table.csv/*/*")) == partition_dirs
    rows = Outputs(spark, tmp_path).table("table.csv").read(months).collect()
    assert Counter(row.value for row in rows) == {"old": 99, "new": 1}


def test_report_pages_does_not_list_write_only_tables(
    spark, tmp_path, one_month, listed_tables
):
    (page,) = reports.report_pages(spark, one_month, tmp_path / "out").collect()
    assert (page.total_ridership, page.chart_points) == (10, 27)
    assert listed_tables == ["report_data.json"]


def test_valid_records_are_compacted_to_one_file_per_partition(spark, tmp_path):
    text = "service_date,total_count\n2024-05-01,7\n"
    write_texts(
        tmp_path,
        {
            f"daily_summary.csv/line_id={line}/period=2024-05/days.csv": text
            for line in range(128)
        },
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records = quarantine.stored_csv_quarantine(
            spark, tmp_path, tmp_path / "out"
        ).collect()
    assert sorted((row.line_id, row.outcome, row.total_count) for row in records) == [
        (line, "loaded", 7) for line in range(128)
    ]
    assert count_files_per_folder(tmp_path / "out/daily_summary.parquet") == [1, 1]


def test_table_listing_does_not_launch_one_task_per_partition(spark, tmp_path):
    lines, sc = range(0, 6400, 64), spark.sparkContext
    write_texts(
        tmp_path,
        {
            f"t.csv/period=2024-05/lines={n}..{n + 63}/part-0.csv": f"line_id\n{n}\n"
            for n in lines
        },
    )
    template_df = spark.range(0).selectExpr("id AS line_id", "'' AS period")
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        table = Outputs(spark, tmp_path).table("t.csv").read(template_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert table.count() == len(lines)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        < len(lines) / 2
    )


def get_render_input_files(monkeypatch, job, *args, **kwargs):
    """Run the job up to rendering and return the files that each rendering step would rescan."""
    paths = []

    def record_input_files(_outputs, report, _digests):
        paths.extend(path for table in report for path in table.inputFiles())
        return True

    with stop_at(monkeypatch, publication, "render", record_input_files), pytest.raises(
        Stopped
    ):
        job(*args, **kwargs)
    return paths


def test_narrative_publish_parses_written_report_once(
    spark, tmp_path, monkeypatch, one_month
):
    job = reports.supplied_narrative_publish
    output_dir = tmp_path / "out"
    assert get_render_input_files(monkeypatch, job, spark, one_month, output_dir) == []
    assert (
        get_render_input_files(
            monkeypatch, job, spark, output_dir, output_dir, from_summaries=True
        )
        == []
    )


def test_end_to_end_run_parses_written_report_once(
    spark, tmp_path, monkeypatch, one_month
):
    raw_files = {
        "line_id=1/20240630.csv": "일자,역명,구분,8시\n20240603,A,승차,5\n",
        "line_id=1/2024-06_weather.json": '{"daily": {"time": ["2024-06-03"], "precipitation_sum": [2.5]}}',
    }
    write_texts(tmp_path / "inbox", raw_files)
    job = monthly_report.end_to_end_report
    assert (
        get_render_input_files(
            monkeypatch, job, spark, tmp_path / "inbox", settings_dir=one_month
        )
        == []
    )


def test_backfill_shuffles_records_before_exploding_to_counts(
    spark, tmp_path, monkeypatch, capsys, listed_tables
):
    original_write = PublishedTable.write

    def explain_and_write(table, df, *args):
        if table.path.endswith("hourly_counts.parquet"):
            df.explain()
        original_write(table, df, *args)

    monkeypatch.setattr(PublishedTable, "write", explain_and_write)
    monkeypatch.setattr("railtally.sources.outputs.FEW_FOLDERS", 0)
    folder = write_tables(tmp_path, **make_june_deliveries(["3", "4"]))
    (month,) = monthly_report.monthly_report_backfill(spark, folder).collect()
    assert (month.outcome, month.fact_rows, month.total_ridership) == ("done", 2, 7)
    counts_plan, _, records_plan = capsys.readouterr().out.partition(
        "Generate inline(hour_columns"
    )
    assert "Exchange" not in counts_plan and "REBALANCE" in records_plan
    assert sorted(listed_tables) == [
        "hourly_counts.parquet",
        "report_data.json",
        "weather_days.csv",
    ]
