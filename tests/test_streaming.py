"""Tests for late-arriving data and failure recovery in streaming jobs."""

import json
import os
import random
import time
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from railtally.operators.response_pieces import CHUNK_BYTES_CONF
from railtally.sources import files
from railtally.sources.csv_tables import QUARANTINE_DIR_CONF, quarantine_batch
from railtally.sources.schemas import get_column_names
from railtally.sources.store import VersionedStore
from railtally.streaming import (
    daily_totals,
    deliveries,
    event_registry,
    gate_outages,
    sliding_peak,
    surge_alerts,
    wet_and_dry,
)
from railtally.streaming.arrivals import LandingConfig
from railtally.streaming.running_totals import RunningTotals
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    count_row,
    spark_settings,
    station_rows,
    stop_at,
    write_tables,
)


class StreamRunner:
    """Write input files to a landing directory and restart a streaming job to process them."""

    def __init__(self, spark, base_dir, job, **tables):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.numbers = count()
        self.data_dir = write_tables(base_dir / "tables", **tables)

    def land(self, **tables):
        for table, rows in tables.items():
            landing_dir = self.folder / "landing" / f"{table}.parquet"
            landing_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                landing_dir / f"{next(self.numbers)}.parquet",
            )

    def after(self, **tables):
        self.land(**tables)
        landing_config = LandingConfig(str(self.folder / "landing"), files_per_batch=1)
        return sorted(
            self.job(
                self.spark, self.data_dir, self.folder / "out", landing_config
            ).collect()
        )

    def written_rows(self, table):
        """Return the number of rows written by each micro-batch."""
        batch_dirs = sorted(self.folder.glob(f"out/{table}_changes.parquet/batch=*"))
        return [pq.read_table(batch_dir).num_rows for batch_dir in batch_dirs]


@contextmanager
def stopped_after_publishing(monkeypatch):
    """Fail a stream after a micro-batch is published but before Spark commits it to the checkpoint."""
    original_record = RunningTotals.record

    def record_then_fail(*args):
        original_record(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(RunningTotals, "record", record_then_fail)
        yield


def test_batch_replayed_after_failure_is_counted_once(spark, tmp_path, monkeypatch):
    stream = StreamRunner(spark, tmp_path, daily_totals.stream_daily_summary)
    with stopped_after_publishing(monkeypatch):
        stream.after(hourly_counts=[count_row("2024-03-01", 5)] * 2)
    late_rows = [
        count_row("2024-03-01", 3, direction="하차", days_late=2),
        count_row("2024-03-01", 9, direction="합계"),
    ]
    assert stream.after(hourly_counts=late_rows) == [
        (1, date(2024, 3, 1), 10, 3, 13, 4, 1)
    ]


def test_batch_writes_only_changed_totals(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("railtally.streaming.running_totals.BATCHES_PER_FOLD", 2)
    stream = StreamRunner(spark, tmp_path, daily_totals.stream_station_totals)
    names = [f"S{n:02d}" for n in range(50)]

    def run_and_get_totals(*counts):
        return [
            row.total_count
            for row in stream.after(
                **({"hourly_counts": list(counts)} if counts else {})
            )
        ]

    assert (
        run_and_get_totals(*[count_row("2024-03-01", 1, name) for name in names])
        == [1] * 50
    )
    with stop_at(monkeypatch, files, "publish_text", lambda *_: True), pytest.raises(
        StreamingQueryException
    ):
        run_and_get_totals(count_row("2024-03-02", 2, "S00", days_late=900))
    assert run_and_get_totals() == [3] + [1] * 49
    assert (
        run_and_get_totals(count_row("2024-03-31", 4, "S00", "하차")) == [7] + [1] * 49
    )
    assert stream.written_rows("station_totals") == [50, 1, 1]
    assert (
        VersionedStore(spark, f"{tmp_path}/out/station_totals.parquet").last_load()
        == "through-1"
    )


def test_streams_from_single_file_or_empty_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "file", hourly_counts=[count_row("2024-03-01", 5)]
    )
    assert daily_totals.stream_daily_summary(spark, data_dir).count() == 1
    (tmp_path / "hourly_counts.parquet").mkdir()
    assert daily_totals.stream_daily_summary(spark, tmp_path).collect() == []


def test_streams_csv_files_partitioned_by_period(spark, tmp_path):
    partition_dir = tmp_path / "hourly_counts.csv" / "period=2024-03"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.csv").write_text(
        ",".join(get_column_names("hourly_counts"))
        + "\n1,2024-03-01,A,승차,8,5,2024-03-09T03:00\n"
    )
    assert daily_totals.stream_daily_summary(spark, tmp_path).collect() == [
        (1, date(2024, 3, 1), 5, 0, 5, 1, 1)
    ]


# The malformed records below are synthetic test data.
VALID_COUNT_RECORD = "1,2024-03-01,A,승차,8,5,2024-03-02T03:00"
BAD_RIDERS = "1,2024-03-01,A,승차,9,many,2024-03-02T03:00"
CUT_SHORT = "1,2024-03-01,A,승차,10,7"


def write_landing_csv(base_dir, file_name, *records):
    landing_dir = base_dir / "hourly_counts.csv"
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / file_name).write_text(
        "\n".join([",".join(get_column_names("hourly_counts")), *records, ""])
    )


def read_quarantine(base_dir):
    part_files = base_dir.glob("quarantine/hourly_counts/read=*/part-*")
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    return sorted(
        (os.path.basename(record["file"]), record["reason"], record["text"].strip())
        for record in records
    )


@pytest.mark.parametrize(
    ("record", "reason"),
    [(BAD_RIDERS, "riders doesn't fit"), (CUT_SHORT, "The record hasn't")],
)
def test_malformed_record_fails_stream_until_quarantine_is_configured(
    spark, tmp_path, record, reason
):
    write_landing_csv(tmp_path, "1.csv", VALID_COUNT_RECORD, record)
    with pytest.raises(StreamingQueryException, match=f"1.csv: {reason}"):
        daily_totals.stream_daily_summary(spark, tmp_path, tmp_path / "out")
    with spark_settings(spark, {QUARANTINE_DIR_CONF: str(tmp_path / "quarantine")}):
        daily_rows = daily_totals.stream_daily_summary(
            spark, tmp_path, tmp_path / "out"
        ).collect()
    assert [(row.total_count, row.row_count) for row in daily_rows] == [(5, 1)]
    assert [text for _, _, text in read_quarantine(tmp_path)] == [record]


def test_malformed_record_is_quarantined_once_per_stream_across_restarts(
    spark, tmp_path, monkeypatch
):
    def run_and_get_total(output_dir="out"):
        return (
            daily_totals.stream_daily_summary(spark, tmp_path, tmp_path / output_dir)
            .first()
            .total_count
        )

    def quarantine_then_fail(*args):
        quarantine_batch(*args)
        raise Stopped

    write_landing_csv(tmp_path, "1.csv", BAD_RIDERS, VALID_COUNT_RECORD)
    with spark_settings(spark, {QUARANTINE_DIR_CONF: str(tmp_path / "quarantine")}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                "railtally.streaming.arrivals.quarantine_batch", quarantine_then_fail
            )
            daily_totals.stream_daily_summary(
                spark, tmp_path, tmp_path / "out", LandingConfig(interval="1 second")
            )
        write_landing_csv(tmp_path, "2.csv", VALID_COUNT_RECORD, CUT_SHORT)
        assert run_and_get_total() == 10
        assert read_quarantine(tmp_path) == [
            ("1.csv", "riders doesn't fit its type", BAD_RIDERS),
            ("2.csv", "The record hasn't as many cells as the header", CUT_SHORT),
        ]
        assert run_and_get_total("other") == 10 and len(read_quarantine(tmp_path)) == 4


def test_late_counts_for_previous_month_retract_alert(spark, tmp_path, monkeypatch):
    stream = StreamRunner(spark, tmp_path, surge_alerts.stream_surge_alerts)
    february_rows = [count_row(f"2024-02-{day}", 100) for day in (26, 27, 28, 29)]
    assert stream.after(
        hourly_counts=[*february_rows, count_row("2024-03-04", 115)]
    ) == [(1, date(2024, 3, 4), "평일", 115, 100.0, "급증")]

    with stopped_after_publishing(monkeypatch):
        stream.after(hourly_counts=[count_row("2024-02-26", 100, days_late=40)])
    # Double-counting the late row would turn the surge into a drop.
    assert stream.after() == []


def reference_alerts(counts, holiday):
    totals, alerts = Counter(), []
    for day, riders, direction in counts:
        totals[day] += 0 if direction == "합계" else riders
    day_types = {
        day: "공휴일" if day == holiday else "주말" if day.weekday() > 4 else "평일"
        for day in totals
    }
    for day, total in sorted(totals.items()):
        baseline = [
            totals[other]
            for other in totals
            if 1 <= (day - other).days <= 28 and day_types[other] == day_types[day]
        ]
        deviation = total * len(baseline) - sum(baseline)
        if len(baseline) >= 4 and 100 * abs(deviation) >= 15 * sum(baseline) > 0:
            alerts.append(
                (
                    1,
                    day,
                    day_types[day],
                    total,
                    sum(baseline) / len(baseline),
                    "급증" if deviation > 0 else "급감",
                )
            )
    return alerts


def test_alerts_match_reference_after_each_out_of_order_batch(spark, tmp_path):
    rng, holiday = random.Random(1), date(2023, 1, 23)
    holidays = [dict(holiday_date=holiday, holiday_name="설날")]
    stream = StreamRunner(
        spark, tmp_path, surge_alerts.stream_surge_alerts, public_holidays=holidays
    )
    # The date range covers a year boundary and a 28-day February.
    days = [date(2022, 12, 10) + timedelta(offset) for offset in range(115)]
    counts = [
        (rng.choice(days), rng.randrange(90), rng.choice(["승차", "하차", "합계"]))
        for _ in range(400)
    ]
    for start in (0, 200):
        actual = stream.after(
            hourly_counts=[
                count_row(*row[:2], direction=row[2]) for row in counts[start:][:200]
            ]
        )
        assert len(actual) > 20 and actual == reference_alerts(
            counts[: start + 200], holiday
        )


def test_late_count_recomputes_alerts_only_for_affected_months(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("railtally.streaming.running_totals.BATCHES_PER_FOLD", 2)
    stream = StreamRunner(spark, tmp_path, surge_alerts.stream_surge_alerts)
    days = range(120)
    baseline_rows = [
        {**count_row(date(2023, 1, 1) + timedelta(day), 100), "line_id": line}
        for day in days
        for line in (1, 2)
    ]
    assert stream.after(hourly_counts=baseline_rows) == []
    assert stream.after(hourly_counts=[count_row("2023-03-02", 15)]) == [
        (1, date(2023, 3, 2), "평일", 115, 100.0, "급증")
    ]
    # Update the first day of the baseline window. The alert is retracted even after compaction into the store.
    assert stream.after(hourly_counts=[count_row("2023-02-02", 1)]) == []
    assert stream.written_rows("month_alerts") == [10, 1, 2]


def test_windows_span_midnight_and_late_counts_update_peak(spark, tmp_path):
    stream = StreamRunner(spark, tmp_path, sliding_peak.stream_sliding_peak)
    feb_29 = date(2024, 2, 29)
    mar_1 = date(2024, 3, 1)
    assert stream.after(
        hourly_counts=[count_row(feb_29, 7, hour=8), count_row(feb_29, 5, hour=23)]
    ) == [(1, feb_29, 6, 7)]
    assert stream.after(hourly_counts=[count_row(feb_29, 4, hour=24)]) == [
        (1, feb_29, 22, 9),
        (1, mar_1, 0, 4),
    ]


def test_late_rows_merge_and_split_outages(spark, tmp_path):
    stream = StreamRunner(
        spark, tmp_path, gate_outages.stream_gate_outages, stations=station_rows("A")
    )

    def run_and_get_outages(riders, *hours):
        counts = [count_row("2024-03-01", riders, hour=hour) for hour in hours]
        return [row[2:] for row in stream.after(hourly_counts=counts)]

    assert run_and_get_outages(0, 6, 7, 8, 10, 11, 12, 13, 20, 21, 22) == [(10, 13)]
    assert run_and_get_outages(0, 9, 19) == [(7, 13), (19, 21)]
    assert run_and_get_outages(1, 10, 20) == [(7, 9), (11, 13)]


@pytest.mark.parametrize(
    ("job", "answer", "column", "values"),
    [
        (
            gate_outages.stream_gate_outages,
            gate_outages.silent_runs,
            "last_hour",
            [10, 9],
        ),
        (
            sliding_peak.stream_sliding_peak,
            lambda peaks_df: peaks_df,
            "start_hour",
            [5, 8],
        ),
    ],
)
def test_results_are_readable_after_each_batch(
    spark, tmp_path, monkeypatch, job, answer, column, values
):
    stream = StreamRunner(spark, tmp_path, job, stations=station_rows("A"))
    actual = []
    original_record = RunningTotals.record

    def record_and_collect(running_totals, *args):
        original_record(running_totals, *args)
        actual.extend(row[column] for row in answer(running_totals.read()).collect())

    monkeypatch.setattr(RunningTotals, "record", record_and_collect)
    stream.land(
        hourly_counts=[count_row("2024-03-01", 0, hour=hour) for hour in (7, 8, 9, 10)]
    )
    os.utime(next(tmp_path.glob("landing/*/0.parquet")), (0, time.time() - 60))
    stream.after(hourly_counts=[count_row("2024-03-01", 5, hour=10)])
    assert actual == values


@pytest.mark.parametrize(
    ("job", "table", "rows_left"),
    [
        (gate_outages.stream_gate_outages, "gate_hours", 19),
        (sliding_peak.stream_sliding_peak, "sliding_peaks", 20),
    ],
)
def test_late_count_rewrites_only_affected_day(
    spark, tmp_path, monkeypatch, job, table, rows_left
):
    monkeypatch.setattr("railtally.streaming.running_totals.BATCHES_PER_FOLD", 2)
    stream = StreamRunner(spark, tmp_path, job, stations=station_rows("A"))
    zero_counts = [
        count_row(date(2024, 3, day), 0, hour=hour)
        for day in range(1, 21)
        for hour in (7, 8, 9)
    ]
    assert len(stream.after(hourly_counts=zero_counts)) == 20
    assert (
        len(
            stream.after(
                hourly_counts=[count_row("2024-03-05", 4, hour=8, days_late=400)]
            )
        )
        == rows_left
    )
    assert stream.written_rows(table) == [20, 1]


def test_late_weather_reclassifies_day(spark, tmp_path):
    stream = StreamRunner(spark, tmp_path, wet_and_dry.stream_ridership_weather_join)

    def make_weather_row(row_no, rain, period="2024-03"):
        return dict(
            line_id=1,
            period=period,
            row_no=row_no,
            weather_date=date(2024, 3, 1),
            precipitation_sum=rain,
        )

    stream.land(hourly_counts=[count_row("2024-03-01", 5)] * 2)
    assert stream.after(weather_days=[make_weather_row(1, 9.0, "2024-02")]) == [
        (1, "2024-03", "unknown", 8, 1, 10)
    ]
    assert stream.after(
        weather_days=[make_weather_row(5, 0.1), make_weather_row(6, 0.0)]
    ) == [(1, "2024-03", "wet", 8, 1, 10)]
    assert stream.after(weather_days=[make_weather_row(4, 0.0)]) == [
        (1, "2024-03", "dry", 8, 1, 10)
    ]


def test_late_weather_rewrites_all_hours_of_affected_day_only(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("railtally.streaming.running_totals.BATCHES_PER_FOLD", 2)
    stream = StreamRunner(spark, tmp_path, wet_and_dry.stream_ridership_weather_join)

    def make_weather_row(day, row_no, rain):
        return dict(
            line_id=1,
            period="2024-03",
            row_no=row_no,
            weather_date=date(2024, 3, day),
            precipitation_sum=rain,
        )

    counts = [count_row(date(2024, 3, day), 1) for day in range(1, 21)] + [
        count_row("2024-03-05", 0, hour=99)
    ]
    stream.after(
        hourly_counts=counts,
        weather_days=[
            make_weather_row(5, 2**63 - 1, 0.0),
            make_weather_row(31, 1, 0.0),
        ],
    )
    with stopped_after_publishing(monkeypatch):
        stream.after(
            weather_days=[make_weather_row(5, -7, 3.0)],
            hourly_counts=[count_row("2024-03-31", 6)],
        )
    assert [row[2:] for row in stream.after()] == [
        ("dry", 8, 1, 6),
        ("unknown", 8, 19, 19),
        ("wet", 8, 1, 1),
        ("wet", 99, 1, 0),
    ]
    assert stream.written_rows("day_demand") == [21, 3]


def test_weather_join_rejects_out_of_range_hour(spark):
    counts_df = spark.createDataFrame(
        make_arrow_table("hourly_counts", [count_row("2024-03-01", 1, hour=100)])
    )
    with pytest.raises(SparkRuntimeException, match="hour_of_day is 100"):
        wet_and_dry.aggregate_daily_demand_with_weather(
            counts_df, spark.createDataFrame(make_arrow_table("weather_days", []))
        ).collect()


def test_response_rewrites_only_events_it_contains(spark, tmp_path, monkeypatch):
    def make_response(response_id, titles, end_date):
        body = json.dumps(
            {
                "list": [
                    {"colTitle": title, "colSday": "2024-03-01", "colEday": end_date}
                    for title in titles
                ]
            }
        )
        return dict(
            response_id=response_id,
            line_id=1,
            period="2024-03",
            fetched_at=datetime(2024, 3, response_id),
            body=body,
        )

    monkeypatch.setattr("railtally.streaming.running_totals.BATCHES_PER_FOLD", 2)
    stream = StreamRunner(spark, tmp_path, event_registry.stream_event_registry)
    titles = [f"E{n:02d}" for n in range(30)]
    with spark_settings(spark, {CHUNK_BYTES_CONF: "500"}):
        stream.after(event_responses=[make_response(1, titles, "2024-03-02")])
    with stopped_after_publishing(monkeypatch):
        stream.after(event_responses=[make_response(2, titles[:1], "2024-03-09")])
    assert [row[3:] for row in stream.after()] == [("2024-03-09", 2, 1)] + [
        ("2024-03-02", 1, 1)
    ] * 29
    assert stream.written_rows("registered_events") == [30, 1]


def test_event_registry_orders_by_fetch_time_not_arrival_time(spark, tmp_path):
    def make_response(response_id, *end_dates):
        items = [
            {"colTitle": " 등불 ", "colSday": "미정", "colEday": end_date}
            for end_date in end_dates
        ]
        body = json.dumps({"list": [*items, {"colTitle": ""}]})
        return dict(
            response_id=response_id,
            line_id=1,
            period="2024-03",
            fetched_at=datetime(2024, 3, response_id),
            body=body,
        )

    stream = StreamRunner(spark, tmp_path, event_registry.stream_event_registry)
    assert stream.after(event_responses=[make_response(9, "2024-03-09", "")]) == [
        (1, "등불", "미정", "미정", 2, 9)
    ]
    assert stream.after(event_responses=[make_response(2, "2024-03-30")]) == [
        (1, "등불", "미정", "미정", 3, 2)
    ]


def test_only_superseding_file_overwrites_month_even_if_it_yields_no_rows(
    spark, tmp_path, monkeypatch
):
    def make_file_row(file_id, as_of, header=("일자", "역명", "8시")):
        received_at = datetime(2024, 7, file_id)
        return dict(
            file_id=file_id,
            line_id=1,
            file_name=f"{as_of}.csv",
            received_at=received_at,
            header_cells=header,
        )

    rows = [
        {"file_id": file_id, "row_no": 2, "cells": [f"2024060{file_id}", "A", "5"]}
        for file_id in (1, 2, 3)
    ]
    stream = StreamRunner(
        spark, tmp_path, deliveries.stream_ridership_deliveries, ridership_rows=rows
    )

    def is_held_files_commit(_spark, directory, *_):
        return "held_files.parquet" in directory

    with stop_at(
        monkeypatch, files, "publish_text", is_held_files_commit
    ), pytest.raises(StreamingQueryException):
        stream.after(ridership_files=[make_file_row(1, "20240630")])
    assert_same_rows(
        stream.after(ridership_files=[make_file_row(2, "20240615")]),
        [(1, date(2024, 6, 1), 1, 1, 0, 5)],
    )
    assert (
        stream.after(ridership_files=[make_file_row(3, "20240630", header=None)]) == []
    )
