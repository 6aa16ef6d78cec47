"""Tests for the daily analysis and weather validation rules, using hand-written rows."""

from datetime import date

import pytest

from railtally.plans import days, weather
from tests.support import count_row, write_table, write_tables


def test_day_context_requires_daily_summary_but_not_weather_or_events(spark, tmp_path):
    write_table(tmp_path, "public_holidays", [])
    with pytest.raises(FileNotFoundError, match="daily_summary"):
        days.day_context(spark, tmp_path, from_summaries=True)
    (tmp_path / "daily_summary.csv").write_text(
        "line_id,service_date,period,total_count\n1,2024-03-09,2024-03,12\n"
    )
    assert days.day_context(spark, tmp_path, from_summaries=True).collect() == [
        (
            1,
            date(2024, 3, 9),
            "2024-03",
            "주말",
            12,
            12,
            0.0,
            "정상",
            "날씨 정보 없음",
            0.0,
            "진행 행사 없음",
        )
    ]


def test_missing_weather_codes_table_falls_back_to_default_labels(spark, tmp_path):
    reading = dict(
        line_id=1,
        period="2024-03",
        row_no=1,
        weather_date=date(2024, 3, 1),
        weather_code=75,
    )
    write_table(tmp_path, "hourly_counts", [count_row("2024-03-01", 1)])
    write_table(tmp_path, "weather_days", [{**reading, "wind_speed_10m_max": 8.0}])
    assert (
        days.day_weather_labels(spark, tmp_path).first().weather_summary
        == "폭설(강풍:8.0m/s)"
    )


def test_weather_validation_skips_columns_missing_from_cache(spark, tmp_path):
    rows = "".join(f"1,2023-02,{day},{-1 if day == 3 else 0}\n" for day in range(1, 29))
    (tmp_path / "weather_days.csv").write_text(
        "line_id,period,row_no,precipitation_sum\n" + rows
    )
    assert weather.weather_validation(spark, tmp_path).collect() == [
        (1, "2023-02", "WARNING", 28, 28, 27, 1)
    ]


def test_anomaly_classification_uses_rounded_deviation(spark, tmp_path):
    totals = {1: (2299, 1701), 2: (2297, 1703)}
    counts = [
        count_row(date(2024, 3, 4 + n), riders, line=line)
        for line in totals
        for n, riders in enumerate(totals[line])
    ]
    classified = sorted(
        days.day_anomalies(
            spark, write_tables(tmp_path, hourly_counts=counts)
        ).collect()
    )
    assert [row[-2:] for row in classified] == [
        (15.0, "급증"),
        (-15.0, "급감"),
        (14.8, "정상"),
        (-14.8, "정상"),
    ]
