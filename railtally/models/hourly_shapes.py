"""Detect days with an anomalous hourly ridership distribution at a station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    median,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from railtally.functions.dates import truncate_to_month
from railtally.operators.calendar import with_day_type
from railtally.operators.rollups import is_directional
from railtally.operators.stations import with_station_id
from railtally.vocabulary import (
    ANOMALY_PERCENT,
    HOURS_PER_DAY,
    STATION_DAY_KEYS,
    WORKING_DAY,
)

PEER_KEYS = ["station_id", "day_off"]
MIN_DAYS = 8
ANOMALY_SCORE_THRESHOLD = 3.0


def score_shapes(
    counts: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Score each official station's days with riders against the station's baseline shape.

    A shape is the distribution of a day's boardings and alightings over the 24 hours. The baseline is
    the mean shape of the station's working days, or of its days off. If it covers fewer than `MIN_DAYS`
    days (usual_days), there is too little history, and score and is_unusual are null.

    - shape_distance: the Hellinger distance from the baseline, from 0 (identical) to 1 (no overlap).
    - score: shape_distance divided by the larger of the station's median distance and the distance expected
      from sampling noise at the day's ridership. is_unusual is true at or above `ANOMALY_SCORE_THRESHOLD`.
    - total_is_normal: the day's total is close to the monthly median, so a check on daily totals would miss it.
    - departing_hour, hour_share, usual_share: the hour that deviates most, with its actual and baseline shares.
    """
    days = with_day_type(
        with_station_id(_compute_daily_shapes(counts), stations), holidays
    )
    deviations = _with_shape_deviation(
        _with_baseline_shape(days.withColumn("day_off", col("day_type") != WORKING_DAY))
    )

    median_distance = median("shape_distance").over(Window.partitionBy(*PEER_KEYS))
    month_median = median("total_count").over(
        Window.partitionBy(*PEER_KEYS, truncate_to_month("service_date"))
    )
    score = when(
        col("usual_days") >= MIN_DAYS,
        col("shape_distance") / greatest(median_distance, "by_chance"),
    )
    return deviations.withColumn("score", score).select(
        "station_id",
        "service_date",
        "day_type",
        "total_count",
        "usual_days",
        "shape_distance",
        "score",
        (col("score") >= ANOMALY_SCORE_THRESHOLD).alias("is_unusual"),
        (F.abs(col("total_count") / month_median - 1) < ANOMALY_PERCENT / 100).alias(
            "total_is_normal"
        ),
        "departing_hour",
        "hour_share",
        "usual_share",
    )


def _compute_daily_shapes(counts: DataFrame) -> DataFrame:
    hourly_totals = [
        expr(f"sum(if(hour_of_day = {hour}, riders, 0))")
        for hour in range(HOURS_PER_DAY)
    ]
    return (
        counts.where(is_directional() & (col("hour_of_day") < HOURS_PER_DAY))
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            F.sum("riders").alias("total_count"), array(*hourly_totals).alias("by_hour")
        )
        .where("total_count > 0")
        .withColumn(
            "shape", transform("by_hour", lambda riders: riders / col("total_count"))
        )
    )


def _with_baseline_shape(days: DataFrame) -> DataFrame:
    peer_window = Window.partitionBy(*PEER_KEYS)
    baseline = array(
        *[
            expr(f"avg(shape[{hour}])").over(peer_window)
            for hour in range(HOURS_PER_DAY)
        ]
    )
    return days.withColumns(
        {"usual": baseline, "usual_days": count("*").over(peer_window)}
    )


def _with_shape_deviation(days: DataFrame) -> DataFrame:
    hourly_deviations = zip_with(
        "shape", "usual", lambda share, baseline: F.pow(sqrt(share) - sqrt(baseline), 2)
    )
    metrics = {
        "shape_distance": sqrt(
            aggregate("departures", lit(0.0), lambda acc, x: acc + x) / 2
        ),
        # Sampling n riders from a distribution over k hours gives an expected squared distance of about k / (8n).
        "by_chance": sqrt(
            size(array_remove("usual", 0.0)) / (8.0 * col("total_count"))
        ),
        "departing_hour": (
            array_position("departures", array_max("departures")) - 1
        ).cast("int"),
    }
    shares = {
        "hour_share": get("shape", "departing_hour"),
        "usual_share": get("usual", "departing_hour"),
    }
    return (
        days.withColumn("departures", hourly_deviations)
        .withColumns(metrics)
        .withColumns(shares)
    )
