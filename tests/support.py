"""Test helpers for building small input datasets and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from railtally.sources.schemas import SCHEMAS

INPUT_TABLES = [
    "rail_lines",
    "stations",
    "public_holidays",
    "weather_codes",
    "ridership_files",
    "ridership_rows",
    "weather_responses",
    "event_responses",
    "hourly_counts",
    "weather_days",
    "city_events",
]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<string>": "VARCHAR[]"}


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}),
    )


def write_table(data_dir, table, rows):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), f"{data_dir}/{table}.parquet")


def write_tables(data_dir, **tables):
    """Write every input table to `data_dir`; tables that are not provided are written empty."""
    for table in INPUT_TABLES:
        write_table(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def count_row(day, riders, station="A", direction="승차", hour=8, line=1, days_late=1):
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "line_id": line,
        "service_date": day,
        "station_name": station,
        "direction": direction,
        "hour_of_day": hour,
        "riders": riders,
        "loaded_at": datetime(day.year, day.month, day.day, 3) + timedelta(days_late),
    }


def station_rows(*names, line=1):
    return [
        {
            "station_id": line * 1000 + position,
            "line_id": line,
            "station_code": f"S{position}",
            "station_name": name,
            "zone_name": f"zone {position // 2}",
            "line_order": position,
        }
        for position, name in enumerate(names)
    ]


def write_texts(base_dir, contents_by_path):
    """Write each str or bytes value to its relative path under `base_dir`."""
    for relative_path, content in contents_by_path.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def snapshot_files(base_dir, pattern):
    """Return the inode and mtime of each matching file, to detect later modification or replacement."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in base_dir.glob(pattern)
        if path.is_file()
    }


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return its (name, type) columns and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query and path.is_file():
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(query)
        return [
            (name, str(dtype)) for name, dtype, *_ in cursor.description
        ], cursor.fetchall()


def query_rows(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return [dict(zip([name for name, _ in columns], row)) for row in rows]


def assert_matches_sql(result_df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at(monkeypatch, owner, name, when):
    """Patch a function to raise `Stopped` instead of running if its positional arguments satisfy `when`."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise Stopped
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield
