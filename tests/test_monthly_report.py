"""Tests for the monthly run and the backfill: outputs, reruns and recovery from interruption."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import udf

from railtally.plans import (
    days,
    deliveries,
    events,
    monthly_report,
    reports,
    sql,
    summaries,
    weather,
)
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    snapshot_files,
    station_rows,
    stop_at,
    write_table,
    write_tables,
)

REFERENCE_TABLES = ["stations", "rail_lines", "public_holidays", "weather_codes"]


def snapshot_data_files(folder, period):
    return snapshot_files(folder, f"*/period={period}/lines=*/[!.]*")


def documents(folder, name):
    lines = [
        line
        for path in folder.glob(f"{name}/*/*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    by_month = {
        (document["line_id"], document["report_period"]): document
        for document in map(json.loads, lines)
    }
    assert len(by_month) == len(lines)
    return by_month


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Return the output directory of a full run, with the reference tables added, and the run's result rows."""
    folder = tmp_path_factory.mktemp("published")
    rows = monthly_report.monthly_report_run(
        spark, awkward_dir, folder, with_texts=True
    ).collect()
    tables = generate_edge_case_tables(seed=1)
    for table in REFERENCE_TABLES:
        write_table(folder, table, tables[table])
    return folder, rows


def test_returned_metrics_match_published_documents(published):
    folder, rows = published
    data = documents(folder, "report_data.json")
    context = documents(folder, "external_context.json")
    assert data.keys() == context.keys() == {row[:2] for row in rows}
    for row in rows:
        report = data[row[:2]]
        assert report["total_ridership"] == row.total_ridership
        assert len(report["anomalies"]) == row.surge_count + row.drop_count
        ranks = [station["station_rank"] for station in report["top_stations"]]
        assert ranks == [1, 2, 3, 4, 5][: len(ranks)]
        assert (
            context[row[:2]]["weather_summary"]["representative_weather"]
            == row.representative_weather
        )


def test_quality_reports_have_one_message_per_finding(published):
    folder, _ = published
    for report in documents(folder, "ridership_validation.json").values():
        assert (len(report["errors"]), len(report["warnings"])) == (
            report["error_count"],
            report["warning_count"],
        )
        row_numbers = [
            int(message.split()[1].rstrip(",")) for message in report["warnings"]
        ]
        assert row_numbers == sorted(row_numbers)
    for report in documents(folder, "weather_validation.json").values():
        assert len(report["errors"]) == report["error_count"]
    for report in documents(folder, "events_validation.json").values():
        assert [message.split(":")[0] for message in report["errors"]] == report[
            "invalid_ids"
        ]
        assert len(report["warnings"]) == report["warning_events"]


def test_external_context_embeds_full_quality_reports(published):
    folder, _ = published
    for section in ("ridership_validation", "weather_validation", "event_validation"):
        written = documents(folder, section.replace("event_", "events_") + ".json")
        for month, context in documents(folder, "external_context.json").items():
            assert {
                "line_id": month[0],
                "report_period": month[1],
                **context[section],
            } == written[month]


@pytest.mark.parametrize(
    "job",
    [
        deliveries.ridership_validation,
        weather.weather_validation,
        events.events_validation,
    ],
)
def test_quality_reports_are_independent_of_group_slicing(
    spark, awkward_dir, tmp_path, request, job
):
    job(spark, awkward_dir, tmp_path / "whole")
    request.getfixturevalue("tiny_groups")
    job(spark, awkward_dir, tmp_path / "sliced")
    unsliced, sliced = (
        documents(tmp_path / folder, f"{job.__name__}.json")
        for folder in ("whole", "sliced")
    )
    assert unsliced and sliced == unsliced


@pytest.mark.parametrize("name", reports.Summaries._fields)
def test_standalone_summary_matches_published_summary(spark, published, name):
    folder, _ = published
    standalone_rows = getattr(summaries, name)(
        spark, folder, period="2024-05"
    ).collect()
    assert standalone_rows
    assert_same_rows(
        standalone_rows, Tables(spark, folder, "2024-05").read(name).collect()
    )


@pytest.mark.parametrize(
    "job", [days.day_context, reports.chart_series, reports.report_narrative]
)
def test_from_summaries_matches_full_computation(spark, published, job):
    folder, _ = published
    assert_same_rows(
        job(spark, folder, from_summaries=True).collect(), job(spark, folder).collect()
    )


def test_every_report_has_texts_and_page_with_quality_statuses(published):
    folder, rows = published
    for name in ("report_narrative.json", "writer_brief.json"):
        assert documents(folder, name).keys() == {row[:2] for row in rows}
    for row in rows:
        (path,) = folder.glob(f"pages/period={row.period}/*/line-{row.line_id}.html")
        page = path.read_text(encoding="utf-8")
        statuses = {
            "승하차": row.ridership_status,
            "날씨": row.weather_status,
            "행사": row.event_status,
        }
        assert all(
            f"<td>{source}</td><td>{status}</td>" in page
            for source, status in statuses.items()
        )
        images = folder.glob(f"charts/period={row.period}/*/line-{row.line_id}-*.svg")
        assert [
            image.read_text(encoding="utf-8").strip() in page for image in images
        ] == [True] * 4


def test_superseded_file_can_be_validated_by_id(spark, awkward_dir):
    superseded = (
        deliveries.ridership_file_selection(spark, awkward_dir)
        .where("candidate AND NOT chosen")
        .first()
    )
    (name,) = [
        file["file_name"]
        for file in generate_edge_case_tables(1)["ridership_files"]
        if file["file_id"] == superseded[0]
    ]
    (report,) = deliveries.ridership_validation(
        spark, awkward_dir, file_ids=[superseded.file_id]
    ).collect()
    assert report[:3] == (superseded.line_id, superseded.period, name)


def test_revalidating_written_caches_gives_same_results(spark, published):
    folder, _ = published
    for job in (weather.weather_validation, events.events_validation):
        written = documents(folder, f"{job.__name__}.json")
        for row in job(spark, folder).collect():
            assert {
                "period": row.period,
                **written[row[:2]],
            }.items() >= row.asDict().items()


def test_single_period_rerun_returns_its_rows_and_preserves_other_periods(
    spark, awkward_dir, published
):
    folder, rows = published
    other_files = snapshot_data_files(folder, "2024-02")
    row_count = Tables(spark, folder).read("hourly_counts").count()
    rerun = monthly_report.monthly_report_run(spark, awkward_dir, folder, "2024-05")
    assert_same_rows(rerun.collect(), [row for row in rows if row.period == "2024-05"])
    assert other_files and snapshot_data_files(folder, "2024-02") == other_files
    assert Tables(spark, folder).read("hourly_counts").count() == row_count


def test_existing_report_is_preserved_when_weather_input_is_missing(
    spark, published, tmp_path
):
    folder, _ = published
    before = snapshot_data_files(folder, "*")
    no_weather_dir = write_tables(
        tmp_path, **{**generate_edge_case_tables(seed=1), "weather_responses": []}
    )
    assert (
        monthly_report.monthly_report_run(spark, no_weather_dir, folder).collect() == []
    )
    assert snapshot_data_files(folder, "*") == before


def test_period_without_ridership_file_raises(spark, awkward_dir):
    with pytest.raises(FileNotFoundError, match="2020-01"):
        monthly_report.monthly_report_run(spark, awkward_dir, period="2020-01")


def test_resumed_backfill_skips_completed_months_and_reprocesses_the_rest(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_backfill(data_dir=awkward_dir):
        return monthly_report.monthly_report_backfill(
            spark, data_dir, tmp_path, periods_per_step=2
        )

    def is_second_batch(outputs, name, *_):
        return name == "report_data.json" and bool(outputs.periods(name))

    with stop_at(monkeypatch, Outputs, "write", is_second_batch), pytest.raises(
        Stopped
    ):
        run_backfill()
    completed_files = snapshot_data_files(tmp_path, "2024-02")
    assert completed_files and snapshot_data_files(tmp_path, "2024-0[67]")

    outcomes = run_backfill()
    assert_matches_sql(
        outcomes, awkward_dir, sql.build_statement("monthly_report_backfill")
    )
    assert snapshot_data_files(tmp_path, "2024-02") == completed_files
    done_rows = outcomes.where("outcome = 'done'").collect()
    assert Tables(spark, tmp_path).read("hourly_counts").count() == sum(
        row.fact_rows for row in done_rows
    )
    assert documents(tmp_path, "report_data.json").keys() == {
        row[:2] for row in done_rows
    }
    assert len({path.parents[2] for path in snapshot_data_files(tmp_path, "*")}) == 13

    # An invalid correction file arrives for a completed month, so that month's report must be removed.
    line, period = min(row[:2] for row in done_rows if row.period != "2024-02")
    correction = {
        "file_id": 9999,
        "line_id": line,
        "file_name": f"{period.replace('-', '')}30.csv",
    }
    tables = generate_edge_case_tables(seed=1)
    tables["ridership_files"].append(
        {**correction, "received_at": datetime(2024, 9, 1)}
    )
    corrected_dir = write_tables(tmp_path / "corrected", **tables)
    assert_matches_sql(
        run_backfill(corrected_dir),
        corrected_dir,
        sql.build_statement("monthly_report_backfill"),
    )
    assert documents(tmp_path, "report_data.json").keys() == {
        row[:2] for row in done_rows
    } - {(line, period)}
    assert snapshot_data_files(tmp_path, "2024-02") == completed_files


def make_june_deliveries(*cells_by_line):
    """Build input tables with a one-record June file of the given counts and one weather day per line (IDs from 1)."""
    header = ["일자", "역명", "7시", "8시"]
    weather_json = '{"daily": {"time": ["2024-06-03"]}}'
    lines = range(1, len(cells_by_line) + 1)
    return {
        "rail_lines": [
            {"line_id": line, "city": "솔빛", "portal_url": ""} for line in lines
        ],
        "stations": station_rows("A"),
        "ridership_files": [
            dict(file_id=n, line_id=n, file_name="20240630.csv", header_cells=header)
            for n in lines
        ],
        "ridership_rows": [
            dict(file_id=n, row_no=2, cells=["20240603", "A", *cells_by_line[n - 1]])
            for n in lines
        ],
        "weather_responses": [
            dict(response_id=line, line_id=line, period="2024-06", body=weather_json)
            for line in lines
        ],
    }


def test_backfill_isolates_overflow_and_reprocesses_month_with_late_events(
    spark, tmp_path
):
    def run_backfill(**extra_tables):
        folder = write_tables(
            tmp_path / "tables",
            **make_june_deliveries(["3", "4"], ["9e18", "9e18"]),
            **extra_tables,
        )
        return sorted(
            monthly_report.monthly_report_backfill(spark, folder, tmp_path).collect()
        )

    expected = [
        (1, "2024-06", "done", 1, 2, 7),
        (2, "2024-06", "too_large", 2, None, None),
    ]
    assert run_backfill() == expected
    assert list(documents(tmp_path, "report_data.json")) == [(1, "2024-06")]
    assert list(documents(tmp_path, "count_errors.json")) == [(2, "2024-06")]
    assert [
        row.total_count for row in summaries.daily_summary(spark, tmp_path).collect()
    ] == [7]

    body = '{"list": [{"colTitle": "등불", "colSday": "2024-06-03"}]}'
    assert (
        run_backfill(
            event_responses=[
                dict(response_id=1, line_id=1, period="2024-06", body=body)
            ]
        )
        == expected
    )
    assert Tables(spark, tmp_path).read("day_context").first().matching_events == "등불"


def test_withdrawing_report_clears_texts_charts_and_page(spark, tmp_path):
    tables = make_june_deliveries(["3", "4"], ["5", "6"])
    monthly_report.monthly_report_run(
        spark, write_tables(tmp_path / "tables", **tables), tmp_path, with_texts=True
    )
    tables["ridership_files"].append(
        {"file_id": 9, "line_id": 2, "file_name": "20240630.csv"}
    )
    monthly_report.monthly_report_run(
        spark, write_tables(tmp_path / "tables", **tables), tmp_path
    )
    for name in ("report_data.json", "report_narrative.json", "writer_brief.json"):
        assert list(documents(tmp_path, name)) == [(1, "2024-06")]
    non_empty = [
        path
        for name in ("pages", "charts")
        for path in tmp_path.glob(f"{name}/*/*/*")
        if path.stat().st_size
    ]
    assert [path.name[:6] for path in non_empty] == ["line-1"] * 5


def test_run_reads_each_input_record_once(spark, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    original_read = Tables.read
    counting_udf = udf(
        lambda value: read_count.add(1) or value, "long"
    ).asNondeterministic()

    def spy_read(tables, table):
        df = original_read(tables, table)
        return (
            df.withColumn("file_id", counting_udf("file_id"))
            if table == "ridership_rows"
            else df
        )

    monkeypatch.setattr(Tables, "read", spy_read)
    monthly_report.monthly_report_run(
        spark, write_tables(tmp_path, **make_june_deliveries(["3", "4"]))
    ).collect()
    assert read_count.value == 1


def test_run_supports_monthly_totals_up_to_bigint_max(spark, tmp_path):
    totals = [2**62, 2**63 - 1, 2**63]
    folder = write_tables(
        tmp_path / "tables",
        **make_june_deliveries(*[[str(total - 1), "1"] for total in totals]),
    )
    rows = sorted(
        monthly_report.monthly_report_run(
            spark, folder, tmp_path, with_texts=True
        ).collect()
    )
    assert [(row.total_ridership, row.daily_average_ridership) for row in rows] == [
        (n, n) for n in totals[:2]
    ]
    assert list(documents(tmp_path, "count_errors.json")) == [(3, "2024-06")]
    (monday,) = documents(tmp_path, "report_data.json")[2, "2024-06"]["weekday_data"]
    assert monday["average_daily_count"] == pytest.approx(2**63)


def test_run_stays_within_spark_job_budget(spark, small_sample_dir):
    spark.sparkContext.setJobGroup("counted", "the monthly run")
    try:
        monthly_report.monthly_report_run(spark, small_sample_dir).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted")) < 70
