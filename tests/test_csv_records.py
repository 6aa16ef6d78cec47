"""Tests for the CSV parser (against Python's csv module) and the import jobs, using synthetic edge-case files."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from railtally.operators import csv_records
from railtally.plans import deliveries, imports, inputs, weather
from railtally.sources import files
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from railtally.sources.text_files import BLOCK_SETTING, list_files, read_lines
from tests.support import (
    Stopped,
    assert_same_rows,
    spark_settings,
    station_rows,
    stop_at,
    write_table,
    write_texts,
)


def random_csv_text(rng):
    """Generate random CSV text with quoted fields, escaped quotes and stray quotes in unquoted fields."""
    tokens = ["a", "한", " ", ",", ",", '"', ',"', '",', '""', "\n", "\r\n", "12"]
    return (
        "one,two,three\n" + "".join(rng.choices(tokens, k=1500)) + 'x"x\nlast,record\n'
    )


@pytest.mark.parametrize("block_bytes", ["1000000", "150"])
def test_records_match_csv_module_for_any_block_size(
    spark, tmp_path, tiny_groups, block_bytes
):
    rng = random.Random(7)
    texts = {f"{number}.csv": random_csv_text(rng) for number in range(3)}
    texts["long note.csv"] = (
        'one,two,three\n1,"' + "a line of the note\n" * 40 + '",3\n4,5,6'
    )
    expected = []
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
        normalized = [
            [*cells, "", "", ""][:3]
            for cells in list(csv.reader(io.StringIO(text, newline="")))[1:]
        ]
        expected += [
            (name, number, cells)
            for number, cells in enumerate(filter(any, normalized), 1)
        ]

    with spark_settings(spark, {BLOCK_SETTING: block_bytes}):
        lines = read_lines(list_files(spark, [tmp_path], ".csv"))
    records = csv_records.extract_data_records(
        csv_records.parse_raw_records(lines)
    ).collect()
    actual = [(Path(row.path).name, row.record_no, row.cells) for row in records]
    assert_same_rows(actual, expected)


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        imports.ridership_csv_import(spark, tmp_path / "nowhere")


def test_import_handles_special_file_names_and_isolates_unreadable_files(
    spark, tmp_path
):
    names = [
        "_202405.csv",
        ".202405.csv",
        "x_10:30.csv",
        "{a,b}*?%41#.csv",
        "한 글.csv",
        ".csv",
    ]
    inbox = tmp_path / "in box"
    write_texts(inbox, {f"line_id=1/_late/.kept/{name}": "x\n1\n" for name in names})
    write_texts(
        inbox, {"line_id=1/legacy.csv": "일자\n1\n".encode("cp949"), "astray.csv": "x"}
    )
    write_texts(inbox, {"line_id=1/at=20241301T000000/t.csv": ""})
    (inbox / "line_id=1" / "gone.csv").symlink_to(inbox / "nothing")

    assert [
        imports.ridership_csv_import(spark, inbox, tmp_path).count() for _ in range(2)
    ] == [10, 4]
    files_df, rows_df = Tables(spark, tmp_path).read_all(
        "ridership_files", "ridership_rows"
    )
    assert_same_rows(
        files_df.join(rows_df, "file_id").select("file_name", "cells").collect(),
        [(n, ["1"]) for n in names],
    )
    errors_df = (
        Outputs(spark, tmp_path)
        .store("unreadable_files.json")
        .read()
        .select("file_name", "error")
    )
    assert sorted(errors_df.collect()) == [
        ("astray.csv", "The file lies in no folder named line_id=<n>"),
        ("gone.csv", "This is no regular file"),
        ("legacy.csv", "The text isn't UTF-8"),
        ("t.csv", "The file's folder names no real time"),
    ]


def test_file_modified_after_listing_gets_per_file_error(spark, tmp_path, monkeypatch):
    write_texts(tmp_path, {"steady.csv": "a\n", "growing.csv": "a\n"})
    with monkeypatch.context() as patch:
        for collect_method in ("collect", "toArrow", "toLocalIterator", "inputFiles"):
            patch.setattr(type(spark.range(0)), collect_method, None)
        manifest = list_files(spark, [tmp_path], ".csv")
        write_texts(tmp_path, {"growing.csv": "a\nb\n"})
        lines = read_lines(manifest)
    actual = {Path(row.path).name: (row.text, row.error) for row in lines.collect()}
    assert actual["steady.csv"] == ("a", None)
    assert actual["growing.csv"] == (
        None,
        "The file can't be read: it is still being written",
    )


@pytest.mark.parametrize("named_files", [1000, 0])
def test_load_file_rows_prunes_unselected_partitions(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(inputs, "MAX_NAMED_FILES", named_files)
    rows_df = spark.range(-3, 3).selectExpr(
        "id AS file_id", "2L AS row_no", "array('a') AS cells", "1L AS line_id"
    )
    store = Outputs(spark, tmp_path).store(
        "ridership_rows.parquet", buckets=2, split_by=["file_id"]
    )
    store.seed(rows_df.selectExpr("*", "'2024-06' AS period"))
    for path in tmp_path.glob("**/file_id=*[12]/*.parquet"):
        path.write_bytes(b"opening this file is an error")
    selected_df = inputs.load_file_rows(
        Tables(spark, tmp_path), rows_df.where("file_id % 3 = 0")
    )
    assert sorted(row.file_id for row in selected_df.collect()) == [-3, 0]


def test_saved_responses_are_imported_once(spark, tmp_path):
    response_files = {
        "line_id=3/2024-06_weather.json": '{\n"daily": {"time": ["2024-06-01"], "rain_sum": [1.5]}\n}\n',
        "line_id=3/2024-07_events.json": '[{"colTitle": "등불"}]',
        "line_id=3/at=20240905T101500/2024-08_weather.json": "",
        **{
            f"line_id=3/{name}.json": "[]"
            for name in ("2024-13_events", "2024-07_Events", "old 2024-07_events")
        },
    }
    write_texts(tmp_path / "inbox", response_files)
    assert [
        imports.response_json_import(spark, tmp_path / "inbox", tmp_path).count()
        for _ in range(2)
    ] == [3, 0]
    (empty_response,) = (
        Tables(spark, tmp_path, "2024-08").read("weather_responses").collect()
    )
    assert (empty_response.fetched_at, empty_response.body) == (
        datetime(2024, 9, 5, 10, 15),
        None,
    )
    (day,) = weather.weather_ingest(spark, tmp_path).collect()
    (response,) = Tables(spark, tmp_path).read("event_responses").collect()
    assert (day.line_id, day.period, day.rain_sum) == (3, "2024-06", 1.5)
    assert (response.period, response.body) == (
        "2024-07",
        '{"list":[{"colTitle": "등불"}]}',
    )


def test_import_is_idempotent_and_feeds_downstream_jobs(spark, tmp_path):
    raw_files = {
        "line_id=1/a+b 20240630.csv": '\N{BYTE ORDER MARK}일자,역명,구분,07시\r\n2024-06-03,솔빛역,승차,"1,234"\r\n',
        "line_id=2/a+b 20240630.csv": "역 명,8시,날짜\n나루,007,20240604\n,,\n나루,5\n",
        "line_id=2/a+b 20240630.csv.tmp": "역 명,8시,날짜\n나루,999,20240604\n",
    }
    write_texts(tmp_path / "inbox", raw_files)
    first_run, rerun = (
        imports.ridership_csv_import(spark, tmp_path / "inbox", tmp_path / "tables")
        for _ in range(2)
    )
    assert rerun.collect() == []
    assert_same_rows(
        first_run.select("line_id", "file_name", "header_cells").collect(),
        [
            (1, "a+b 20240630.csv", ["일자", "역명", "구분", "07시"]),
            (2, "a+b 20240630.csv", ["역 명", "8시", "날짜"]),
        ],
    )

    assert (
        len(
            list(
                tmp_path.glob(
                    "tables/ridership_rows.parquet/*/period=2024-06/*/file_id=*"
                )
            )
        )
        == 2
    )
    write_table(tmp_path / "tables", "stations", station_rows("솔빛"))
    counts = deliveries.ridership_normalize(spark, tmp_path / "tables").drop(
        "period", "service_date"
    )
    assert_same_rows(
        counts.collect(), [(1, "솔빛", "승차", 7, 1234), (2, "나루", "하차", 8, 7)]
    )


def test_retried_import_loads_each_readable_file_exactly_once(
    spark, tmp_path, monkeypatch
):
    raw_files = {
        "line_id=1/at=20240901T080000/[a] 1%.csv": '\n\r\nx,y\r\n\r\n,\n"p\n\nq",2,3\n4',
        "line_id=1/at=20240902T080000/[a] 1%.csv": "",
        "line_id=1/cut.csv": 'x,y\n1,"never closed\n',
    }
    write_texts(tmp_path / "inbox", raw_files)

    def is_files_table_commit(_spark, folder, *_):
        return "ridership_files" in folder

    with stop_at(
        monkeypatch, files, "publish_text", is_files_table_commit
    ), pytest.raises(Stopped):
        imports.ridership_csv_import(spark, tmp_path / "inbox", tmp_path)
    imports.ridership_csv_import(spark, tmp_path / "inbox", tmp_path)

    files_df, rows_df = Tables(spark, tmp_path).read_all(
        "ridership_files", "ridership_rows"
    )
    expected = [
        ("[a] 1%.csv", datetime(2024, 9, 1, 8), ["x", "y"]),
        ("[a] 1%.csv", datetime(2024, 9, 2, 8), None),
    ]
    assert_same_rows(files_df.drop("file_id", "line_id").collect(), expected)
    assert_same_rows(
        rows_df.drop("file_id").collect(),
        [(2, ["", ""]), (3, ["p\n\nq", "2", "3"]), (4, ["4"])],
    )
    (unreadable,) = (
        Outputs(spark, tmp_path).store("unreadable_files.json").read().collect()
    )
    assert (unreadable.file_name, unreadable.error) == (
        "cut.csv",
        "The file ends inside quotes",
    )
