"""Detect ridership surges and drops during the month from streaming counts.

Each day is compared with a trailing four-week baseline, so a late count changes its own day and the baselines of
the next 28 days. The state per line and month therefore holds the month's daily totals plus a 28-day lookback.
Each micro-batch re-evaluates the affected months from state alone and writes each month's alerts as one row. That
row replaces the previous version, which also retracts alerts that no longer apply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from railtally.functions.dates import (
    partition_period,
    period_start_date,
    truncate_to_month,
)
from railtally.operators import anomalies, rollups
from railtally.operators.anomalies import ALERT_LOOKBACK_DAYS
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from railtally.streaming.arrivals import LandingConfig, StreamingRun
from railtally.streaming.running_totals import RunningTotals, create_stateful_session
from railtally.vocabulary import MONTH_KEYS

# The days stored in a month's state, as offsets from the first of that month.
DAY_OFFSETS = range(-ALERT_LOOKBACK_DAYS, 31)

ALERT_COLUMNS = ["service_date", "day_type", "total_count", "baseline", "anomaly_type"]


def month_alerts(outputs: Outputs) -> RunningTotals:
    return RunningTotals(outputs, "month_alerts", MONTH_KEYS)


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Maintain the month_alerts table of days that surge or drop against their trailing four-week baseline."""

    def detect_batch_alerts(batch_df: DataFrame) -> DataFrame:
        return detect_month_alerts(
            batch_df, Tables(batch_df.sparkSession, data_dir).read("public_holidays")
        )

    streaming_run = StreamingRun(create_stateful_session(spark), data_dir, arrivals)
    monthly_state = aggregate_months_with_lookback(
        streaming_run.stream("hourly_counts")
    )
    return explode_alerts(
        month_alerts(Outputs(spark, output_dir)).follow(
            monthly_state, streaming_run, detect_batch_alerts
        )
    )


def aggregate_months_with_lookback(counts: DataFrame) -> DataFrame:
    """Compute each month's daily `totals` over `DAY_OFFSETS` in a single aggregation. Days without rows are null.

    No month is shorter than the lookback, so a count contributes to its own month and at most the next one.
    """
    last_affected_date = date_add("service_date", ALERT_LOOKBACK_DAYS)
    affected_months = array_distinct(
        array(truncate_to_month("service_date"), truncate_to_month(last_affected_date))
    )
    riders = when(rollups.is_directional(), col("riders")).otherwise(0)
    daily_totals = [
        expr(f"sum(CASE WHEN day = {offset} THEN riders END)") for offset in DAY_OFFSETS
    ]
    return (
        counts.select(
            "line_id",
            "service_date",
            riders.alias("riders"),
            explode(affected_months).alias("month"),
        )
        .withColumn("day", datediff("service_date", "month"))
        .groupBy("line_id", "month")
        .agg(array(*daily_totals).alias("totals"))
        .select("line_id", partition_period("month").alias("period"), "totals")
    )


def detect_month_alerts(monthly_state: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per row of `aggregate_months_with_lookback`, with that month's `alerts` sorted by date.

    The array excludes lookback days and may be empty.
    """
    daily_totals = (
        monthly_state.select(
            *MONTH_KEYS, posexplode("totals").alias("place", "total_count")
        )
        .where("total_count IS NOT NULL")
        .withColumn(
            "service_date",
            date_add(period_start_date("period"), col("place") + DAY_OFFSETS.start),
        )
    )
    alert = when(
        anomalies.is_unusual() & (col("service_date") >= period_start_date("period")),
        struct(*ALERT_COLUMNS),
    )
    classified_days = anomalies.with_trailing_anomaly_type(
        daily_totals, holidays, MONTH_KEYS
    )
    return classified_days.groupBy(*MONTH_KEYS).agg(
        sort_array(collect_list(alert)).alias("alerts")
    )


def explode_alerts(monthly_alerts: DataFrame) -> DataFrame:
    """Explode `month_alerts` rows into one row per alert."""
    return monthly_alerts.select("line_id", inline("alerts"))
