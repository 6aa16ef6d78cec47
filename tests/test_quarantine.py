"""Quarantine of malformed records in stored CSV tables. The malformed records are synthetic."""

from datetime import date

import pytest

from railtally.plans import quarantine
from railtally.sources.csv_tables import QUARANTINE_DIR_CONF
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from tests.support import snapshot_files, spark_settings, write_texts

HEADER = "line_id,period,row_no,weather_date,precipitation_sum\n"
RECORD_OUTCOMES = {
    "1,2024-05,1,2024-05-01,-999.5": ("loaded", None),
    "1,2024-05,2,,": ("loaded", None),
    "1,2024-05,3,2024-02-30,x": ("bad_value", "weather_date"),
    "1,2024-05,4,2024,1.0": ("bad_value", "weather_date"),
    "1,2024-05,5,2024-05-05,1f": ("bad_value", "precipitation_sum"),
    "1,2024-05,6.5,2024-05-06,1": ("bad_value", "row_no"),
    "1,2024-05,7,x": ("wrong_width", None),
    "1,2024-05,8,2024-05-08,1,": ("wrong_width", None),
}
WEATHER_CSV = HEADER + "\n".join(RECORD_OUTCOMES)


def test_quarantines_malformed_records_and_loads_valid_ones(spark, tmp_path):
    cache_dir = tmp_path / "caches"
    output_dir = tmp_path / "out"
    title = ' a "b",\r\n한 '
    events = (
        'event_title,row_no,start_date\n" a ""b"",\r\n한 ",1,x\n'.encode()
        + b'\xff,2,\n"",3,\n"open,4,\n'
    )
    files = {
        "weather_days.csv/a.csv": WEATHER_CSV,
        "weather_days.csv/b.csv": HEADER + "2,May,1,,",
        "weather_days.csv/c.csv": "line_id,period\n3,2024-05",
        "city_events.csv/line_id=7/period=2024-06/_a.csv": events,
    }
    write_texts(cache_dir, files)
    (cache_dir / "city_events.csv" / "gone.csv").symlink_to(cache_dir / "nothing")
    before = snapshot_files(cache_dir, "**/*")

    rows = {
        (row.line_id, row.record_no): row
        for row in quarantine.stored_csv_quarantine(
            spark, cache_dir, output_dir
        ).collect()
    }
    assert [rows[1, record_no][4:6] for record_no in range(1, 9)] == list(
        RECORD_OUTCOMES.values()
    )
    assert (
        rows[1, 1][6:8] == (date(2024, 5, 1), -999.5) and rows[1, 5][6:] == (None,) * 4
    )
    assert [rows[key].outcome for key in [(2, 1), (3, 1), (None, None)]] == [
        "no_month",
        "missing_column",
        "unreadable",
    ]
    expected = [
        ("loaded", title),
        ("bad_encoding", None),
        ("loaded", None),
        ("cut_off", None),
    ]
    assert [
        (rows[7, record_no].outcome, rows[7, record_no].event_title)
        for record_no in range(1, 5)
    ] == expected
    assert snapshot_files(cache_dir, "**/*") == before

    (short_record,) = (
        Outputs(spark, output_dir)
        .store("quarantine.parquet")
        .read()
        .where("record_no = 7")
        .collect()
    )
    assert short_record.source_file.endswith("/weather_days.csv/a.csv")
    assert (short_record.text, short_record.reason) == (
        "1,2024-05,7,x",
        "4 cells, not 5",
    )
    assert sorted(
        row.row_no for row in Tables(spark, output_dir).read("weather_days").collect()
    ) == [1, 2]


def test_rerun_reads_latest_store_snapshot_without_duplicates(spark, tmp_path):
    cache = Outputs(spark, tmp_path).store("weather_days.csv")
    for rain, expected in [
        ("x", ("bad_value", None)),
        ("2.5", ("loaded", 2.5)),
        ("3.5", ("loaded", 3.5)),
    ]:
        cache.replace_all(
            spark.sql(
                f"SELECT 1L line_id, '2024-05' period, 1L row_no, '{rain}' precipitation_sum"
            )
        )
        (row,) = quarantine.stored_csv_quarantine(
            spark, tmp_path, tmp_path / "out"
        ).collect()
        assert (row.period, row.outcome, row.precipitation_sum) == (
            "2024-05",
            *expected,
        )


def test_malformed_records_raise_unless_quarantine_is_configured(spark, tmp_path):
    write_texts(tmp_path, {"weather_days.csv": WEATHER_CSV})
    with pytest.raises(
        Exception, match="weather_days.csv: weather_date doesn't fit its type"
    ):
        Tables(spark, tmp_path).read("weather_days").select("row_no").collect()

    with spark_settings(spark, {QUARANTINE_DIR_CONF: str(tmp_path / "aside")}):
        assert sorted(
            row.row_no for row in Tables(spark, tmp_path).read("weather_days").collect()
        ) == [1, 2]
    quarantined = spark.read.json(str(tmp_path / "aside" / "weather_days")).collect()
    assert sorted(row.text for row in quarantined) == list(RECORD_OUTCOMES)[2:]
    assert all(
        row.file.endswith("weather_days.csv") and row.reason for row in quarantined
    )
