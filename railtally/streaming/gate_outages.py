"""Detect gate outages (consecutive hours with zero riders) from streaming counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from railtally.functions.dates import partition_period
from railtally.operators.stations import with_station_id
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from railtally.streaming.arrivals import LandingConfig, StreamingRun
from railtally.streaming.running_totals import RunningTotals, create_stateful_session
from railtally.vocabulary import STATION_DAY_KEYS

# Inclusive range of hours in which every station is expected to have riders.
SERVICE_HOURS = (7, 21)
MIN_SILENT_HOURS = 3

OUTAGE_COLUMNS = ["station_id", "service_date", "first_hour", "last_hour"]


def gate_hours(outputs: Outputs) -> RunningTotals:
    return RunningTotals(outputs, "gate_hours", ["period", *STATION_DAY_KEYS])


def stream_gate_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Track outages: at least three consecutive service hours in which a station reported only zero counts.

    The gate_hours table stores two bitmasks per station and day: hours with rows and hours with riders. Late
    rows only set more bits, which may create, merge, split or remove outages, and each micro-batch writes only
    the affected station days. `detect_outages` can derive the outages from that table at any time.
    """
    streaming_run = StreamingRun(create_stateful_session(spark), data_dir, arrivals)
    stations = Tables(spark, data_dir).read("stations")
    activity = gate_hours(Outputs(spark, output_dir)).follow(
        aggregate_gate_activity(streaming_run.stream("hourly_counts")), streaming_run
    )
    return detect_outages(activity, stations)


def detect_outages(activity: DataFrame, stations: DataFrame) -> DataFrame:
    """Return outages at official stations, given `aggregate_gate_activity` output or the gate_hours table."""
    return with_station_id(silent_runs(activity), stations).select(*OUTAGE_COLUMNS)


def aggregate_gate_activity(counts: DataFrame) -> DataFrame:
    hour_bit = expr("shiftleft(1, hour_of_day)")
    return (
        counts.where(col("hour_of_day").between(*SERVICE_HOURS))
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            bit_or(hour_bit).alias("reported"),
            bit_or(when(col("riders") > 0, hour_bit).otherwise(0)).alias("active"),
        )
        .withColumn("period", partition_period("service_date"))
    )


def silent_runs(activity: DataFrame) -> DataFrame:
    """Return one row per run of at least `MIN_SILENT_HOURS` zero-count hours, adding first_hour and last_hour.

    The run length calculation relies on the fact that adding 1 to a bitmask flips its trailing ones.
    """
    return (
        activity.withColumn("silent", expr("reported & ~active"))
        .where(bit_count("silent") >= MIN_SILENT_HOURS)
        .withColumn("first_hour", explode(sequence(*map(lit, SERVICE_HOURS))))
        .where("bit_get(silent, first_hour - 1) = 0")
        .withColumn("ahead", expr("shiftright(silent, first_hour)"))
        .withColumn("hours", expr("bit_count(ahead ^ (ahead + 1)) - 1"))
        .where(col("hours") >= MIN_SILENT_HOURS)
        .withColumn("last_hour", col("first_hour") + col("hours") - 1)
    )
