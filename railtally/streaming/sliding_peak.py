"""Find each day's peak sliding window from streaming counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    date_add,
    explode,
    floor,
    sequence,
    when,
)

from railtally.functions.dates import partition_period
from railtally.operators import rollups
from railtally.sources.outputs import Outputs
from railtally.streaming.arrivals import LandingConfig, StreamingRun
from railtally.streaming.running_totals import RunningTotals, create_stateful_session

WINDOW_HOURS = 3
WINDOW_DAY_KEYS = ["line_id", "window_date"]


def sliding_peaks(outputs: Outputs) -> RunningTotals:
    return RunningTotals(outputs, "sliding_peaks", ["period", *WINDOW_DAY_KEYS])


def stream_sliding_peak(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Upsert each day's peak three-hour window into the sliding_peaks table.

    Late counts can make any window the peak, so the state holds all 24 window sums per line and day.
    Each micro-batch writes peaks only for the affected days.
    """
    streaming_run = StreamingRun(create_stateful_session(spark), data_dir, arrivals)
    peaks = find_peak_windows(streaming_run.stream("hourly_counts"))
    return (
        sliding_peaks(Outputs(spark, output_dir))
        .follow(peaks, streaming_run)
        .drop("period")
    )


def find_peak_windows(counts: DataFrame) -> DataFrame:
    """Return the start_hour and riders of the peak window per line and day, using a single aggregation.

    Ties go to the earliest window. Times are timezone-naive, and hours of 24 or more roll over to later dates.
    The first hours of a day also belong to the last windows of the previous day. An empty window has a null sum,
    so it is never the peak.
    """
    hour = col("hour_of_day")
    day_offsets = sequence(
        floor((hour - WINDOW_HOURS + 1) / 24), floor(hour / 24)
    ).cast("array<int>")
    relative_hour = hour - 24 * col("days_ahead")
    window_sums = [
        F.sum(
            when(relative_hour.between(start, start + WINDOW_HOURS - 1), col("riders"))
        )
        for start in range(24)
    ]
    start_hour = (array_position("windows", col("riders")) - 1).cast("int")
    return (
        counts.where(rollups.is_directional())
        .withColumn("days_ahead", explode(day_offsets))
        .groupBy("line_id", date_add("service_date", "days_ahead").alias("window_date"))
        .agg(array(*window_sums).alias("windows"))
        .withColumn("riders", array_max("windows"))
        .select(
            partition_period("window_date").alias("period"),
            *WINDOW_DAY_KEYS,
            start_hour.alias("start_hour"),
            "riders"
        )
    )
