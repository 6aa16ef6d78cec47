"""Tests for publishing raw files as pages and keeping reports consistent with their data. All input is synthetic."""

import json

import pytest
from railtally.plans import monthly_report, reports
from railtally.sources.schemas import NARRATIVE_SECTIONS
from tests.support import snapshot_files, station_rows, write_tables, write_texts
from tests.test_monthly_report import documents as written_documents


def submit_narratives(spark, folder, period, digests):
    """Submit a narrative for each line, referencing the given digest, and return the outcomes by line ID."""
    sections = {
        **dict.fromkeys(NARRATIVE_SECTIONS, "by hand"),
        "key_findings": ["by hand"] * 3,
    }
    narratives = [
        {"line_id": line, "period": period, "digest": digest, **sections}
        for line, digest in digests.items()
    ]
    write_texts(
        folder, {"supplied_narratives.json": "\n".join(map(json.dumps, narratives))}
    )
    outcomes = reports.supplied_narrative_publish(
        spark, folder, folder, from_summaries=True
    )
    return {row.line_id: row.outcome for row in outcomes.collect()}


def test_end_to_end_run_publishes_pages_and_rerun_preserves_supplied_narrative(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    arrival_partition = "at=20240701T090000"
    weather_json = '{"daily": {"time": ["2024-06-03"], "precipitation_sum": [2.5]}}'
    raw_files = {
        **{
            f"line_id=1/{arrival_partition}/{n}_20240630.csv": f"일자,역명,구분,8시\n20240603,솔빛역,승차,{n}000\n"
            for n in range(1, 6)
        },
        **{f"line_id={line}/2024-06_weather.json": weather_json for line in (1, 2, 4)},
        "line_id=2/20240630.csv": "날짜,8시\n20240603,1\n",
        "line_id=3/20240630.csv": "일자,역명,8시\n20240603,솔빛,1\n",
        "line_id=4/20240630.csv": '일자,역명,8시\n20240603,"솔',
    }
    write_texts(inbox, raw_files)
    settings_dir = write_tables(
        tmp_path / "settings", stations=station_rows("솔빛", "나루")
    )
    inbox_snapshot = snapshot_files(inbox, "**/*")

    def run_report(period):
        return sorted(
            monthly_report.end_to_end_report(
                spark, inbox, output_dir, period, settings_dir
            ).collect()
        )

    done, *failed = run_report(None)
    assert done[2:-1] == (
        "done",
        "5_20240630.csv",
        5000,
        5000,
        "솔빛",
        8,
        17,
        0,
        0,
        2.5,
        "PASS",
        "FAIL",
        "PASS",
        28,
    )
    assert "5,000" in done.executive_summary
    assert (
        written_documents(output_dir, "report_narrative.json")[1, "2024-06"][
            "executive_summary"
        ]
        == done.executive_summary
    )
    expected = [
        ("bad_header", "20240630.csv"),
        ("no_weather", "20240630.csv"),
        ("no_file", None),
    ]
    assert [row[2:4] for row in failed] == expected and {
        value for row in failed for value in row[4:]
    } == {None}
    assert len(list(output_dir.glob("charts/*/*/*.svg"))) == 4

    assert submit_narratives(spark, output_dir, "2024-06", {1: None}) == {1: "supplied"}
    assert run_report("2024-06") == [(*done[:-1], "by hand"), *failed]
    assert snapshot_files(inbox, "**/*") == inbox_snapshot
