"""Ingest daily weather from archive responses and derive daily labels and monthly summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nvl2,
    posexplode,
    rint,
    struct,
    when,
)

from railtally.functions.bodies import parse_daily_arrays, parse_json_number
from railtally.functions.columns import named, record
from railtally.functions.dates import (
    period_start_date,
    parse_iso_date,
    period_end_date,
    to_period,
)
from railtally.functions.numbers import to_wide_decimal, divide_and_round
from railtally.functions.weather import condition_name, weather_description, wind_octant
from railtally.operators.groups import first_row_per_group, stacked
from railtally.operators.response_pieces import (
    filter_earliest_response,
    chunk_weather_responses,
)
from railtally.sources.schemas import WEATHER_MEASURES
from railtally.vocabulary import (
    HEAVY_RAIN_MM,
    LINE_DAY_KEYS,
    MONTH_KEYS,
    STRONG_WIND,
    WET_MM,
)

# Placeholder labels for days and months with no weather rows.
MISSING_DAY_WEATHER_LABEL = "날씨 정보 없음"
MISSING_MONTH_WEATHER_LABEL = "데이터 없음"


def is_usable() -> Column:
    """Check whether a chunk from `chunk_weather_responses` contains daily arrays.

    The result is the same for every chunk of a response.
    """
    return parse_daily_arrays("body").isNotNull()


def ingest(responses: DataFrame) -> DataFrame:
    """Parse each month's earliest usable response into weather_days rows. Values are not validated here."""
    earliest = filter_earliest_response(
        chunk_weather_responses(responses).where(is_usable())
    )
    daily = col("daily")
    arrays = earliest.select(
        *MONTH_KEYS, "first_index", parse_daily_arrays("body").alias("daily")
    )
    days = arrays.select("*", posexplode(daily["time"]).alias("index", "time"))
    measures = [
        parse_json_number(get(daily[name], "index")).try_cast(data_type).alias(name)
        for name, data_type in WEATHER_MEASURES.items()
    ]
    return days.select(
        *MONTH_KEYS,
        (col("first_index") + col("index") + 1).alias("row_no"),
        parse_iso_date(col("time").try_cast("string")).alias("weather_date"),
        *measures,
    )


def attempts(responses: DataFrame) -> DataFrame:
    """Return the attempt count, a success flag and one recorded error, if any, for each requested month."""
    aggregations = count_if(col("piece") == 0).alias("attempts"), bool_or(
        is_usable()
    ).alias("succeeded")
    return (
        chunk_weather_responses(responses)
        .groupBy(*MONTH_KEYS)
        .agg(*aggregations, F.min("error").alias("error"))
    )


def find_failed_months(responses: DataFrame) -> DataFrame:
    """Return the requested months that have no usable response, with their attempt counts."""
    failed = attempts(responses).where("NOT succeeded").drop("succeeded")
    return failed.withColumn(
        "error", concat_ws(": ", lit("No response holds usable daily weather"), "error")
    )


def build_fetch_plan(
    required_months: DataFrame,
    weather: DataFrame,
    responses: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Build a request for each required month that has neither cached rows nor a usable response."""
    cached_counts = weather.groupBy(*MONTH_KEYS).agg(count("*").alias("cached_rows"))
    return (
        required_months.join(cached_counts, MONTH_KEYS, "left")
        .join(attempts(responses), MONTH_KEYS, "left")
        .where("cached_rows IS NULL AND succeeded IS NOT TRUE")
        .join(lines, "line_id")
        .select(
            *MONTH_KEYS,
            "latitude",
            "longitude",
            period_start_date("period").alias("start_date"),
            period_end_date("period").alias("end_date"),
            coalesce("attempts", lit(0)).alias("failed_attempts"),
        )
    )


def get_daily_readings(weather: DataFrame) -> DataFrame:
    """Deduplicate in-period readings by line and service_date, keeping the lowest row_no."""
    return first_row_per_group(
        filter_in_period_readings(weather), LINE_DAY_KEYS, ["row_no"]
    ).drop("row_no")


def filter_in_period_readings(weather: DataFrame) -> DataFrame:
    """Return line_id, service_date, row_no and the readings for rows whose date falls within their period."""
    in_period = weather.where(to_period("weather_date") == col("period"))
    return in_period.select(
        "line_id",
        col("weather_date").alias("service_date"),
        "row_no",
        *WEATHER_MEASURES,
    )


def with_rain(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the raw precipitation_sum to each line day, defaulting to 0.0 for days with no weather row."""
    return _with_readings(days, weather).select(*days.columns, _precipitation())


def with_weather_labels(
    days: DataFrame, weather: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add has_weather, a human-readable weather_summary and precipitation_sum to each line day."""
    return select_weather_labels(_with_readings(days, weather), codes, days.columns)


def select_weather_labels(
    days: DataFrame, codes: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Select `passthrough_columns` plus the columns that `with_weather_labels` adds.

    `days` must already contain the readings and has_weather.
    """
    description = weather_description(
        condition_name("weather_code", "weather_name"),
        col("precipitation_sum"),
        col("wind_speed_10m_max"),
    )
    summary = (
        when(col("has_weather"), description)
        .otherwise(MISSING_DAY_WEATHER_LABEL)
        .alias("weather_summary")
    )
    return days.join(codes, "weather_code", "left").select(
        *passthrough_columns, "has_weather", summary, _precipitation()
    )


def build_monthly_summary(
    weather: DataFrame, codes: DataFrame, months: DataFrame
) -> DataFrame:
    """Summarize temperature, rain, day counts and the most frequent condition per month in `weather` or `months`."""
    rain = coalesce("precipitation_sum", lit(0.0))
    day_counts = {
        "precipitation_days": count_if(rain >= WET_MM),
        "no_precipitation_days": count_if(rain < WET_MM),
        "heavy_rain_days": count_if(rain >= HEAVY_RAIN_MM),
        "strong_wind_days": count_if(col("wind_speed_10m_max") >= STRONG_WIND),
    }
    by_code = weather.groupBy(*MONTH_KEYS, "weather_code").agg(
        count("*").alias("days"),
        F.min("row_no").alias("first_row"),
        F.sum(_to_tenths(col("temperature_2m_mean"))).alias("warmth"),
        count("temperature_2m_mean").alias("warmth_days"),
        F.max("temperature_2m_max").alias("hottest"),
        F.min("temperature_2m_min").alias("coldest"),
        F.sum(_to_tenths(rain)).alias("rain"),
        *named(day_counts),
    )
    metrics = {
        "avg_temp": when(
            F.sum("warmth_days") > 0,
            divide_and_round(F.sum("warmth"), F.sum("warmth_days")) / 10,
        ),
        "max_temp": _to_tenths(F.max("hottest")).cast("double") / 10,
        "min_temp": _to_tenths(F.min("coldest")).cast("double") / 10,
        "total_precipitation": F.sum("rain").cast("double") / 10,
        **{name: F.sum(name) for name in day_counts},
    }
    # Pick the most frequent code, breaking ties by first occurrence.
    most_frequent = F.min(
        when(
            col("weather_code") >= 0, struct(-col("days"), "first_row", "weather_code")
        )
    )
    by_month = (
        stacked(by_code, months.select(*MONTH_KEYS))
        .groupBy(*MONTH_KEYS)
        .agg(
            when(F.sum("days") > 0, record(**metrics)).alias("figures"),
            most_frequent["weather_code"].alias("weather_code"),
        )
    )
    metrics_struct = col("figures")
    condition = nvl2(
        metrics_struct,
        condition_name("weather_code", "weather_name"),
        lit(MISSING_MONTH_WEATHER_LABEL),
    )
    return by_month.join(codes, "weather_code", "left").select(
        *MONTH_KEYS,
        *[
            nvl2(metrics_struct, metrics_struct[name], lit(0)).alias(name)
            for name in metrics
        ],
        condition.alias("representative_weather"),
    )


def build_wind_rose(weather: DataFrame) -> DataFrame:
    return weather.groupBy(
        *MONTH_KEYS, wind_octant("wind_direction_10m_dominant").alias("octant")
    ).agg(count("*").alias("day_count"), F.max("wind_speed_10m_max").alias("max_wind"))


def exact_sum(reading: Column) -> Column:
    """Sum readings as integer tenths so that the aggregate does not depend on row order."""
    return F.sum(_to_tenths(reading)).cast("double") / 10


def _to_tenths(reading: Column) -> Column:
    return to_wide_decimal(rint(reading * 10))


def _with_readings(days: DataFrame, weather: DataFrame) -> DataFrame:
    joined = days.join(
        get_daily_readings(weather).withColumn("has_weather", lit(True)),
        LINE_DAY_KEYS,
        "left",
    )
    return joined.withColumn("has_weather", col("has_weather").isNotNull())


def _precipitation() -> Column:
    return (
        when(col("has_weather"), col("precipitation_sum"))
        .otherwise(0.0)
        .alias("precipitation_sum")
    )
