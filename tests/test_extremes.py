"""Tests for boundary values allowed by the table schemas."""

import pytest

from railtally.catalog import JOBS
from railtally.operators import station_names
from railtally.plans import sql, summaries
from railtally.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_row,
    make_df,
    station_rows,
    write_tables,
)

EXACT_JOBS = [
    "day_anomalies",
    "station_day_anomalies",
    "anomaly_station_drivers",
    "station_summary",
    "station_concentration",
    "hourly_summary",
    "busiest_station_hours",
    "repeated_counts_audit",
    "season_half_year_rollup",
]


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    """Write tables with counts whose products overflow a bigint, hours up to 99, and extreme dates."""
    counts = [
        count_row(day, riders * 10**17 + hour, station, hour=hour)
        for day, riders in {
            "2024-03-04": 7,
            "2024-03-05": 3,
            "1582-10-10": 0,
            "9999-06-01": 0,
        }.items()
        for station, hour in [
            ("A", 8),
            ("A", 72),
            ("B", 8),
            ("B", 63),
            ("B", 99),
            ("B", 99),
        ]
    ]
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        hourly_counts=counts,
        stations=station_rows("A", "B", "C"),
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_jobs_match_sql_for_extreme_counts_and_dates(
    spark, extreme_dir, with_its_siblings, name
):
    with_its_siblings(
        lambda job: assert_matches_sql(
            JOBS[job](spark, extreme_dir), extreme_dir, sql.build_statement(job)
        )
    )


def test_duplicate_station_name_is_not_double_counted(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        hourly_counts=[count_row("2024-03-04", 5)],
        stations=station_rows("B", "A", "A"),
    )
    summary = summaries.station_summary(spark, folder).select(
        "station_name", "share_ratio", "zone_name"
    )
    assert_same_rows(summary.collect(), [("A", 100.0, "zone 0"), ("B", 0.0, "zone 0")])


def test_resolves_station_name_at_end_of_very_long_cell(spark, tmp_path):
    stations = Tables(
        spark, write_tables(tmp_path, stations=station_rows("나루", "솔빛중앙"))
    ).read("stations")
    raw_names = make_df(spark, line_id=[1], raw_name=["긴 메모" * 5000 + "솔빛중앙"])
    assert (
        station_names.resolve_names(raw_names, stations).first().station_name
        == "솔빛중앙"
    )
