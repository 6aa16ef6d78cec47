"""Daily and station totals from streaming counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from railtally.operators import audits, rollups
from railtally.operators.summaries import COUNT_COLUMNS
from railtally.sources.outputs import Outputs
from railtally.streaming.arrivals import LandingConfig, StreamingRun
from railtally.streaming.running_totals import RunningTotals, create_stateful_session
from railtally.vocabulary import LINE_DAY_KEYS, MONTH_KEYS


def daily_totals(outputs: Outputs) -> RunningTotals:
    return RunningTotals(outputs, "daily_totals", ["period", *LINE_DAY_KEYS])


def station_totals(outputs: Outputs) -> RunningTotals:
    return RunningTotals(outputs, "station_totals", [*MONTH_KEYS, "station_name"])


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Incrementally update `daily_totals` with ridership totals and late row counts per line and day."""
    streaming_run = StreamingRun(create_stateful_session(spark), data_dir, arrivals)
    daily_df = rollups.line_days(
        streaming_run.stream("hourly_counts"),
        count_if(audits.is_late()).alias("late_rows"),
    )
    table = daily_totals(Outputs(spark, output_dir))
    return table.follow(
        daily_df.select(*table.keys, *COUNT_COLUMNS, "row_count", "late_rows"),
        streaming_run,
    ).drop("period")


def stream_station_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Incrementally update `station_totals` with monthly ridership by station name, including unknown stations."""
    streaming_run = StreamingRun(create_stateful_session(spark), data_dir, arrivals)
    monthly_df = rollups.station_months(streaming_run.stream("hourly_counts"))
    table = station_totals(Outputs(spark, output_dir))
    return table.follow(monthly_df.select(*table.keys, *COUNT_COLUMNS), streaming_run)
