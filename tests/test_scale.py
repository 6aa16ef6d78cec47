"""Query plan properties that jobs need in order to scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import concat, date_format, explode, lit, sequence

from railtally.operators import (
    delivered_files,
    events,
    normalize,
    rollups,
    sketches,
    stations,
    summaries,
)
from railtally.plans import days
from railtally.plans import stations as station_jobs
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import checkpointed, staged
from railtally.sources.tables import Tables
from tests.support import spark_settings

# Disable automatic broadcast joins and treat partitions of a few kilobytes as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_day_anomalies_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir, final_plan
):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(days.day_anomalies(spark, sample_dir, period="2024-02"))
    (scan,) = [line for line in plan.splitlines() if "hourly_counts" in line]
    assert (
        "GreaterThanOrEqual(service_date,2024-02-01), LessThanOrEqual(service_date,2024-02-29)"
        in scan
    )
    assert (
        "struct<line_id:bigint,service_date:date,direction:string,riders:bigint>"
        in scan
    )


@pytest.mark.parametrize("as_store", [False, True])
def test_period_filter_prunes_partitions(
    spark, small_sample_dir, tmp_path, final_plan, as_store
):
    counts = Tables(spark, small_sample_dir).read("hourly_counts")
    counts = counts.withColumn("period", date_format("service_date", "yyyy-MM"))
    outputs = Outputs(spark, tmp_path)
    if as_store:
        outputs.store("hourly_counts.parquet").seed(counts)
    else:
        outputs.write("hourly_counts.parquet", counts)
    plan = final_plan(
        rollups.line_days(Tables(spark, tmp_path, "2024-02").read("hourly_counts"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*period#\d+ = 2024-02", plan)


@pytest.mark.parametrize(
    "job", [station_jobs.busiest_station_hours, days.anomaly_station_drivers]
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, small_sample_dir, final_plan, job
):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(job(spark, small_sample_dir))
    )


def test_joins_split_partitions_skewed_by_line_or_file(
    spark, small_sample_dir, final_plan
):
    tables = Tables(spark, small_sample_dir)

    def replicate_rows(table, unique_col):
        replicated_df = tables.read(table).withColumn(
            "copy", explode(sequence(lit(1), lit(200)))
        )
        return checkpointed(
            replicated_df.withColumn(
                unique_col, concat(unique_col, "copy")
            ).repartition(8)
        )

    counts = tables.read("hourly_counts")
    files = delivered_files.select_monthly_files(tables.read("ridership_files"))
    joins = [
        stations.compute_listed_totals(
            checkpointed(rollups.station_months(counts)),
            replicate_rows("stations", "station_name"),
        ),
        events.compute_month_coverage(
            replicate_rows("city_events", "event_title"),
            summaries.get_distinct_months(counts),
        ),
        normalize.get_in_period_records(
            files, checkpointed(tables.read("ridership_rows").repartition(8))
        ),
    ]
    with spark_settings(spark, LARGE_SCALE_CONF):
        for joined_df in joins:
            assert re.search(
                r"Join\(skew=true\) \[(line|file)_id#\d+L\]", final_plan(joined_df)
            )


def test_load_quantiles_distribute_oversized_split_across_tasks(
    spark, monkeypatch, final_plan
):
    columns = [
        "1L AS line_id",
        "'승차' AS direction",
        "nullif(int(id % 5), 4) AS hour_of_day",
        "id DIV 5 + 1 AS riders",
    ]
    counts = staged(spark.range(0, 500, 1, 1).selectExpr(*columns))
    monkeypatch.setattr(sketches, "SORTABLE_ROWS", 200)
    quantiles = sketches.estimate_load_quantiles(counts)
    assert set(quantiles.collect()) == {
        (1, "승차", hour, 100, 100, 50, 90, 99) for hour in (0, 1, 2, 3, None)
    }
    plan = final_plan(quantiles)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 1)
