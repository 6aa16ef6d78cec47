"""Tests that store updates are idempotent and recover from interruptions."""

from collections import Counter
from pathlib import Path

import pytest

from railtally.plans import events, sql, upkeep
from railtally.sources import files
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import staged
from railtally.sources.tables import Tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    count_row,
    spark_settings,
    stop_at,
    write_tables,
)

STORE_BY_JOB = {
    "hourly_counts_replace_months": "hourly_counts.parquet",
    "weather_cache_fill": "weather_days.csv",
    "city_events_refresh": "city_events.csv",
}


@pytest.mark.parametrize("name", STORE_BY_JOB)
def test_job_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = getattr(upkeep, name)
    store = Outputs(spark, tmp_path).store(STORE_BY_JOB[name])
    input_snapshot = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}

    def is_non_seed_commit(_spark, _directory, commit_name, _text):
        return "seed" not in commit_name

    with stop_at(monkeypatch, files, "publish_text", is_non_seed_commit), pytest.raises(
        Stopped
    ):
        job(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        job(spark, awkward_dir, tmp_path), awkward_dir, sql.build_statement(name)
    )

    rows_before_rerun = store.read().collect()
    job(spark, awkward_dir, tmp_path)
    assert_same_rows(store.read().collect(), rows_before_rerun)
    assert {
        path: path.read_bytes() for path in Path(awkward_dir).iterdir()
    } == input_snapshot


def test_station_day_upsert_applies_late_counts_exactly_once(spark, tmp_path):
    initial_rows = [count_row("2024-03-01", 5), count_row("2024-03-02", 7)]
    late_rows = [count_row("2024-03-01", 2, direction="하차", days_late=70)] * 2 + [
        count_row("2024-05-01", 9, direction="합계")
    ]
    for load_id, counts in [("first", initial_rows), ("late", late_rows)] * 2:
        shared_input_dir = write_tables(tmp_path / "load", hourly_counts=counts)
        result_df = upkeep.station_day_upsert(
            spark, shared_input_dir, tmp_path / "out", load_id=load_id
        )
    assert_same_rows(
        result_df.select("ride_count", "alight_count", "action").collect(),
        [(5, 4, "updated"), (7, 0, "unchanged"), (0, 0, "inserted")],
    )


def test_event_calendar_repair_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = events.events_validate_repair(
        spark, awkward_dir, tmp_path
    ).collect()
    (tmp_path / "rail_lines.parquet").write_bytes(
        Path(awkward_dir, "rail_lines.parquet").read_bytes()
    )
    assert_same_rows(
        events.events_validate_repair(spark, tmp_path, tmp_path).collect(),
        first_run_rows,
    )
    output_df, input_df = (
        Tables(spark, data_dir).read("city_events")
        for data_dir in (tmp_path, awkward_dir)
    )
    assert_same_rows(
        *[df.drop("end_date", "detail_url").collect() for df in (output_df, input_df)]
    )


@pytest.mark.parametrize("buckets", [4, 20])
def test_seeding_store_distributes_partition_writes_across_tasks(
    spark, tmp_path, buckets
):
    seed_df = staged(
        spark.range(0, 400, 1, 1).selectExpr(
            "id DIV 2 AS line_id", "concat('2024-0', id % 2 + 1) AS period"
        )
    )
    store = Outputs(spark, tmp_path).store("counts.parquet", buckets=buckets)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.seed(seed_df)
    assert_same_rows(store.read().collect(), seed_df.collect())
    files_per_task = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("**/part-*")
    )
    assert (
        files_per_task.total() == 2 * buckets
        and max(files_per_task.values()) <= buckets
    )
