"""Aggregate hourly demand on wet and dry days from the count and weather streams.

A stream-stream join can't retract rows, but late weather data must be able to reclassify a day. The streams are
therefore unioned and aggregated by line and day, with the hourly riders and the first weather reading so far held
in state. Each micro-batch writes the days updated by either stream, with their current weather condition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    lit,
    pmod,
    posexplode,
    raise_error,
    when,
)

from railtally.functions.dates import partition_period, to_period
from railtally.operators import rollups
from railtally.sources.outputs import Outputs
from railtally.streaming.arrivals import LandingConfig, StreamingRun
from railtally.streaming.running_totals import RunningTotals, create_stateful_session
from railtally.vocabulary import LINE_DAY_KEYS, MONTH_KEYS, WET_MM

WEATHER_CONDITIONS = ("unknown", "dry", "wet")

# Hours range up to 99 but rarely exceed 24. Daily state is split into spans so that most days need only one.
SPAN_HOURS, SPANS = 25, 4


def day_demand(outputs: Outputs) -> RunningTotals:
    return RunningTotals(outputs, "day_demand", ["period", *LINE_DAY_KEYS, "span"])


def stream_ridership_weather_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Upsert daily weather conditions and hourly riders into day_demand, then aggregate by month and condition."""
    streaming_run = StreamingRun(create_stateful_session(spark), data_dir, arrivals)
    daily_demand = aggregate_daily_demand_with_weather(
        streaming_run.stream("hourly_counts"), streaming_run.stream("weather_days")
    )
    return aggregate_demand_by_weather(
        day_demand(Outputs(spark, output_dir)).follow(daily_demand, streaming_run)
    )


def aggregate_daily_demand_with_weather(
    counts: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the weather condition (`sky`) and hourly riders (`hours`) per line, day and span.

    Only spans with boarding or alighting rows are included, and hours without such rows are null.
    An hour outside the range 0 to 99 raises an error.
    """
    hourly_sums = [
        expr(f"sum(CASE WHEN place = {offset} THEN riders END)")
        for offset in range(SPAN_HOURS)
    ]
    weather_condition = get(
        lit(list(WEATHER_CONDITIONS)),
        coalesce(pmod("reading", lit(len(WEATHER_CONDITIONS))).cast("int"), lit(0)),
    )
    return (
        _assign_hour_spans(counts)
        .unionByName(_encode_weather_readings(weather), allowMissingColumns=True)
        .groupBy(*LINE_DAY_KEYS, "span")
        .agg(array(*hourly_sums).alias("hours"), F.min("reading").alias("reading"))
        .where(array_max("hours").isNotNull())
        .select(
            partition_period("service_date").alias("period"),
            *LINE_DAY_KEYS,
            "span",
            weather_condition.alias("sky"),
            "hours",
        )
    )


def aggregate_demand_by_weather(daily_demand: DataFrame) -> DataFrame:
    """Aggregate `day_demand` rows into day_count and riders per month, weather condition and hour."""
    return (
        daily_demand.select(
            *MONTH_KEYS, "sky", "span", posexplode("hours").alias("place", "riders")
        )
        .where("riders IS NOT NULL")
        .groupBy(
            *MONTH_KEYS,
            "sky",
            (col("span") * SPAN_HOURS + col("place")).alias("hour_of_day"),
        )
        .agg(count("*").alias("day_count"), F.sum("riders").alias("riders"))
    )


def _assign_hour_spans(counts: DataFrame) -> DataFrame:
    hour = col("hour_of_day")
    range_error = raise_error(
        format_string("hour_of_day is %s, but must be from 0 to 99", hour)
    )
    span = when(
        hour.between(0, SPANS * SPAN_HOURS - 1), (hour / SPAN_HOURS).cast("int")
    ).otherwise(range_error)
    directional_counts = counts.where(rollups.is_directional())
    return directional_counts.select(
        *LINE_DAY_KEYS, span.alias("span"), (hour % SPAN_HOURS).alias("place"), "riders"
    )


def _encode_weather_readings(weather: DataFrame) -> DataFrame:
    """Encode the weather rows whose date falls within their period, and replicate them across all spans.

    Each reading is packed into one number that sorts by row_no and has the condition index as its remainder.
    Taking the minimum of a struct instead would force Spark to sort all the counts.
    """
    precipitation = col("precipitation_sum")
    condition_index = (
        when(precipitation >= WET_MM, WEATHER_CONDITIONS.index("wet"))
        .when(precipitation.isNotNull(), WEATHER_CONDITIONS.index("dry"))
        .otherwise(0)
    )
    return weather.where(to_period("weather_date") == col("period")).select(
        "line_id",
        col("weather_date").alias("service_date"),
        explode(lit(list(range(SPANS)))).alias("span"),
        (
            col("row_no").cast("decimal(20, 0)") * len(WEATHER_CONDITIONS)
            + condition_index
        ).alias("reading"),
    )
