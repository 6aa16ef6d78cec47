"""Reading tables, publishing tables, and updating stores."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railtally.session import TUNING_DEFAULTS, configure_session
from railtally.sources import files, scratch
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    count_row,
    make_df,
    spark_settings,
    stop_at,
)

FORMATS = ["parquet", "csv", "json"]

# Synthetic strings chosen to expose bugs in CSV writing and parsing.
EDGE_CASE_TEXTS = [
    *[None, "", " ", " a ", "a,b", '"', '""', '"a"'],
    *["a\nb", "a\r\nb", "a\r", "a\\", '\\"', "#a", "007", "한글 🎈"],
]


def months(spark, *rows):
    return make_df(
        spark, **dict(zip(["line_id", "period", "value"], map(list, zip(*rows))))
    )


@pytest.mark.parametrize("table_format", FORMATS)
def test_edge_case_strings_round_trip(spark, tmp_path, table_format):
    rows = [(line, "2024-05", text) for line, text in enumerate(EDGE_CASE_TEXTS)]
    assert_same_rows(
        Outputs(spark, tmp_path)
        .write(f"texts.{table_format}", months(spark, *rows))
        .collect(),
        rows,
    )


def test_published_files_are_readable_by_external_tools(spark, tmp_path):
    df = months(
        spark, *[(line, "2024-05", text) for line, text in enumerate(EDGE_CASE_TEXTS)]
    ).repartition(4)
    for name in ("texts.csv", "texts.json"):
        Outputs(spark, tmp_path).write(name, df)

    (csv_path,) = tmp_path.glob("texts.csv/period=2024-05/lines=0..63/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [record["value"] for record in csv.DictReader(csv_file)] == [
            text or "" for text in EDGE_CASE_TEXTS
        ]
    (json_path,) = tmp_path.glob("texts.json/period=2024-05/lines=0..63/*.json")
    first_record = json.loads(json_path.read_text(encoding="utf-8").splitlines()[0])
    assert first_record == {"report_period": "2024-05", "line_id": 0, "value": None}


@pytest.mark.parametrize("table_format", FORMATS)
def test_rerun_overwrites_only_processed_months(spark, tmp_path, table_format):
    name = f"table.{table_format}"
    initial_df = months(
        spark,
        (1, "2024-04", "old"),
        (1, "2024-05", "old"),
        (2, "2024-05", "old"),
        (1, "2024-06", "old"),
    )
    Outputs(spark, tmp_path).write(name, initial_df)
    written_df = Outputs(spark, tmp_path).write(
        name, months(spark, (1, "2024-05", "new"))
    )
    assert_same_rows(written_df.collect(), [(1, "2024-05", "new")])

    processed_df = months(
        spark, (1, "2024-06", "now without rows"), (3, "2024-07", "new")
    )
    Outputs(spark, tmp_path, processed_df).write(
        name, processed_df.where("line_id = 3")
    )
    actual_df = spark.read.load(
        str(tmp_path / name), table_format, initial_df.schema, header=True
    ).select(*initial_df.columns)
    expected = [
        (1, "2024-04", "old"),
        (1, "2024-05", "new"),
        (2, "2024-05", "old"),
        (3, "2024-07", "new"),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_tables_and_stores_cannot_overwrite_each_other(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    df = months(spark, (1, "2024-05", 1))
    outputs.write("table.parquet", df)
    outputs.store("store.parquet").seed(df)
    with pytest.raises(ValueError, match="isn't a store"):
        outputs.store("table.parquet").seed(df)
    with pytest.raises(ValueError, match="isn't laid out by period"):
        outputs.write("store.parquet", df)


@pytest.fixture
def store(spark, tmp_path):
    store = Outputs(spark, tmp_path).store("store.parquet")
    store.seed(
        months(
            spark,
            (1, "2024-04", 1),
            (1, "2024-05", 2),
            (2, "2024-05", 3),
            (1, "2024-06", 4),
        )
    )
    return store


def test_store_rewrites_only_affected_periods_and_preserves_earlier_snapshots(
    spark, store
):
    snapshot_df = store.read()
    scope_df = months(spark, (1, "2024-05", 20), (1, "2024-06", 40))
    store.replace(scope_df.drop("value"), scope_df.where("value = 20"))
    assert_same_rows(
        store.read().collect(),
        [(1, "2024-04", 1), (1, "2024-05", 20), (2, "2024-05", 3)],
    )
    assert sorted(row.value for row in snapshot_df.collect()) == [1, 2, 3, 4]
    assert sorted(Path(folder).name for folder in store.obsolete_folders()) == [
        "period=2024-05",
        "period=2024-06",
    ]
    assert store.read(["2024-06"]).collect() == []


def test_single_line_update_rewrites_only_its_bucket(spark, tmp_path):
    rows = [
        (line, period, line) for line in range(20) for period in ("2024-04", "2024-05")
    ]
    Outputs(spark, tmp_path).store("store.parquet", buckets=4).seed(
        months(spark, *rows)
    )
    store = Outputs(spark, tmp_path).store("store.parquet", buckets=99)
    files_before = set(store.read().inputFiles())

    (partition,) = store.upsert(
        months(spark, (7, "2024-05", 100)), ["line_id"], {"value": F.sum}, "late"
    )
    rows[15] = (7, "2024-05", 107)
    assert_same_rows(store.read().select("line_id", "period", "value").collect(), rows)
    bucket = partition.replace("/", "/bucket=")
    (superseded,) = store.obsolete_folders()
    assert superseded.endswith(bucket) and all(
        bucket in path for path in set(store.read().inputFiles()) - files_before
    )
    assert 0 < store.read([partition]).count() < store.read(["2024-05"]).count() == 20

    store.replace(months(spark, *rows[14:]).drop("value"), months(spark, rows[14]))
    assert_same_rows(store.read().collect(), rows[:15])


def test_upsert_is_idempotent_for_interrupted_or_repeated_loads(
    spark, store, monkeypatch
):
    def run_load(load_id):
        store.upsert(
            months(spark, (1, "2024-05", 100)), ["line_id"], {"value": F.sum}, load_id
        )
        return sum(row.value for row in store.read().collect())

    with stop_at(monkeypatch, files, "publish_text", lambda *_: True), pytest.raises(
        Stopped
    ):
        run_load("loads/2024-06-01")
    assert sum(row.value for row in store.read().collect()) == 10
    assert [
        run_load(name) for name in ["loads/2024-06-01", "06-01", "loads/2024-06-01"]
    ] == [110, 210, 210]


def test_uncommitted_store_is_treated_as_missing(spark, tmp_path, monkeypatch):
    with stop_at(monkeypatch, files, "publish_text", lambda *_: True), pytest.raises(
        Stopped
    ):
        Outputs(spark, tmp_path).store("weather_days.parquet").seed(
            months(spark, (1, "2024-05", 1))
        )
    with pytest.raises(FileNotFoundError):
        Tables(spark, tmp_path).read("weather_days")


def test_seeding_existing_store_is_noop(spark, store):
    store.seed(months(spark, (9, "2024-04", 9)))
    assert store.read().count() == 4


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "weather_days.csv").write_text(
        "row_no,weather_code,period,line_id\n1,3,2024-05,7\n2,,2024-06,7\n"
    )
    tables = Tables(spark, tmp_path, "2024-05")
    (row,) = tables.read("weather_days").collect()
    assert (row.line_id, row.row_no, row.weather_code, row.rain_sum) == (7, 1, 3, None)
    assert tables.absent_columns("weather_days") & {"rain_sum", "weather_code"} == {
        "rain_sum"
    }


def test_csv_files_require_key_columns_and_consistent_headers(spark, tmp_path):
    (tmp_path / "stations.csv").write_text("station_id,station_name\n1,A\n")
    with pytest.raises(ValueError, match="line_id"):
        Tables(spark, tmp_path).read("stations")

    (tmp_path / "weather_codes.csv").mkdir()
    (tmp_path / "weather_codes.csv" / "1.csv").write_text(
        "weather_code,weather_name\n0,clear\n"
    )
    (tmp_path / "weather_codes.csv" / "2.csv").write_text(
        "weather_name,weather_code\nrain,63\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        Tables(spark, tmp_path).read("weather_codes").collect()


@pytest.mark.parametrize("lacking", ["line_id", "direction", "riders"])
def test_parquet_missing_required_column_raises(spark, tmp_path, lacking):
    counts = make_arrow_table("hourly_counts", [count_row("2024-03-04", 5)])
    pq.write_table(
        counts.rename_columns({lacking: "misnamed"}), tmp_path / "hourly_counts.parquet"
    )
    with pytest.raises(ValueError, match=lacking):
        Tables(spark, tmp_path).read("hourly_counts")


def test_empty_or_emptied_table_is_readable(spark, tmp_path):
    df = months(spark, (1, "2024-05", 1)).selectExpr(
        "*", "value AS row_no", "'' AS event_title", "'' AS start_date"
    )
    for versions in ([df.limit(0)], [df, df.limit(0)]):
        for version in versions:
            Outputs(spark, tmp_path, months=df).write("city_events.csv", version)
        assert Tables(spark, tmp_path).read("city_events").collect() == []


def test_missing_table_raises_unless_optional(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="hourly_counts"):
        Tables(spark, tmp_path).read("hourly_counts")
    assert Tables(spark, tmp_path).optional("city_events").collect() == []


@pytest.mark.parametrize("period", ["2024-5", "2024-13", "202405", "2024-05\n"])
def test_rejects_invalid_period(spark, tmp_path, period):
    with pytest.raises(ValueError, match="yyyy-MM"):
        Tables(spark, tmp_path, period)


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        scratch.get_shared_folder(spark) + "/"
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tuning_defaults_do_not_override_user_config(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    with spark_settings(spark, {conf_key: "1m"}):
        assert configure_session(spark).conf.get(conf_key) == "1m"
    assert (
        configure_session(spark.newSession()).conf.get(conf_key)
        == TUNING_DEFAULTS[conf_key]
    )
