"""Compare ridership with weather, events and holidays. These tables show correlation, not causation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    explode,
    first,
    lit,
    nullif,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from railtally.functions.numbers import sum_where
from railtally.functions.text import trim_whitespace
from railtally.functions.weather import rain_band
from railtally.operators.anomalies import DEVIATION_COLUMNS
from railtally.operators.calendar import filter_working_days, with_day_type
from railtally.operators.events import (
    explode_event_days,
    matching_events,
    with_event_matches,
)
from railtally.operators.groups import stacked
from railtally.operators.stations import with_station_id
from railtally.operators.weather import (
    get_daily_readings,
    filter_in_period_readings,
    select_weather_labels,
    with_rain,
)
from railtally.operators.weather_quality import sound_day_weather
from railtally.sources.schemas import get_column_names
from railtally.sources.scratch import checkpointed
from railtally.vocabulary import (
    DROP,
    HOLIDAY,
    LINE_DAY_KEYS,
    MONTH_KEYS,
    NO_EVENTS,
    OTHER_CATEGORY,
    RAINY_MM,
    SURGE,
)

COMPARISON_WEEKS = 4
MIN_CORRELATION_DAYS = 10
CORRELATED_MEASURES = {
    "rain_corr": "precipitation_sum",
    "temperature_corr": "temperature_2m_mean",
    "wind_corr": "wind_speed_10m_max",
}


def day_context(
    classified_days: DataFrame,
    weather: DataFrame,
    weather_codes: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Enrich each classified day with its weather and active events."""
    reading = struct(
        "row_no", "weather_code", "precipitation_sum", "wind_speed_10m_max"
    )
    unioned = stacked(
        classified_days.select(
            *LINE_DAY_KEYS, struct("period", *DEVIATION_COLUMNS).alias("day")
        ),
        filter_in_period_readings(weather).select(*LINE_DAY_KEYS, reading.alias("sky")),
        explode_event_days(events).select(*LINE_DAY_KEYS, "row_no", "event_title"),
    )
    merged = unioned.groupBy(*LINE_DAY_KEYS).agg(
        first("day", True).alias("day"), F.min("sky").alias("sky"), matching_events()
    )
    days = merged.where("day IS NOT NULL").selectExpr(
        "*", "day.*", "sky.*", "sky IS NOT NULL AS has_weather"
    )
    labeled_days = select_weather_labels(
        days,
        weather_codes,
        [*LINE_DAY_KEYS, "period", *DEVIATION_COLUMNS, "matching_events"],
    )
    return labeled_days.select(*get_column_names("day_context"))


def summarize_shared_anomalies(
    classified_days: DataFrame, weather: DataFrame, events: DataFrame
) -> DataFrame:
    return (
        with_rain(with_event_matches(classified_days, events), weather)
        .groupBy("service_date")
        .agg(
            count("*").alias("line_count"),
            count_if(_has_anomaly_type(SURGE)).alias("surge_lines"),
            count_if(_has_anomaly_type(DROP)).alias("drop_lines"),
            count_if(
                _has_anomaly_type(DROP) & (col("precipitation_sum") >= RAINY_MM)
            ).alias("rainy_drop_lines"),
            count_if(_has_anomaly_type(SURGE) & (col("event_count") > 0)).alias(
                "event_surge_lines"
            ),
        )
    )


def rain_effect(classified_days: DataFrame, weather: DataFrame) -> DataFrame:
    return (
        classified_days.join(get_daily_readings(weather), LINE_DAY_KEYS, "left")
        .groupBy(
            "line_id",
            "day_type",
            rain_band(col("precipitation_sum")).alias("rain_band"),
        )
        .agg(
            count("*").alias("day_count"),
            count_if(_has_anomaly_type(DROP)).alias("drop_days"),
            _pooled_ridership_index(),
        )
    )


def event_uplift(classified_days: DataFrame, events: DataFrame) -> DataFrame:
    return (
        explode_event_days(events)
        .join(
            with_event_matches(classified_days, events), [*MONTH_KEYS, "service_date"]
        )
        .groupBy(*MONTH_KEYS, "row_no", "event_title")
        .agg(
            count("*").alias("day_count"),
            count_if(col("event_count") == 1).alias("sole_days"),
            count_if(_has_anomaly_type(SURGE)).alias("surge_days"),
            F.sum("total_count").alias("total_count"),
            _pooled_ridership_index(),
        )
    )


def compute_category_effect(classified_days: DataFrame, events: DataFrame) -> DataFrame:
    category = coalesce(
        nullif(trim_whitespace("category"), lit("")), lit(OTHER_CATEGORY)
    )
    categories = (
        explode_event_days(events)
        .select(*LINE_DAY_KEYS, category.alias("category"))
        .distinct()
    )
    return (
        classified_days.join(categories, LINE_DAY_KEYS, "left")
        .fillna({"category": NO_EVENTS})
        .groupBy("category")
        .agg(
            count_distinct("line_id").alias("line_count"),
            count("*").alias("day_count"),
            count_if(_has_anomaly_type(SURGE)).alias("surge_days"),
            avg(try_divide("total_count", "baseline")).alias("mean_index"),
        )
    )


def holiday_effect(line_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each holiday and its adjacent days with the same weekday in the surrounding weeks."""
    max_offset_days = 7 * COMPARISON_WEEKS
    weekday_window = (
        Window.partitionBy("line_id", weekday("service_date"))
        .orderBy(unix_date("service_date"))
        .rangeBetween(-max_offset_days, max_offset_days)
    )
    is_non_holiday = col("day_type") != HOLIDAY

    def sum_over_comparison_days(value: Column) -> Column:
        return sum_where(is_non_holiday, value).over(weekday_window) - when(
            is_non_holiday, value
        ).otherwise(0)

    days = with_day_type(line_days, holidays).withColumns(
        {
            "comparison_days": sum_over_comparison_days(lit(1)),
            "comparison_total": sum_over_comparison_days(col("total_count")),
        }
    )
    # Only three rows per holiday, so this is safe to broadcast.
    holiday_offsets = holidays.withColumn("day_offset", explode(lit([-1, 0, 1])))
    holiday_offsets = holiday_offsets.withColumn(
        "service_date", date_add("holiday_date", "day_offset")
    )
    return days.join(broadcast(holiday_offsets), "service_date").select(
        "line_id",
        "holiday_date",
        "day_offset",
        "holiday_name",
        "total_count",
        "comparison_days",
        try_divide(
            "total_count", try_divide("comparison_total", "comparison_days")
        ).alias("ridership_index"),
    )


def compute_weather_correlation(
    station_days: DataFrame,
    stations: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    def compute_correlation(measure: str) -> Column:
        stddev_product = stddev_pop("total_count") * stddev_pop(measure)
        both_vary = has_variance("total_count") & has_variance(measure)
        return when(
            both_vary, try_divide(covar_pop("total_count", measure), stddev_product)
        )

    days = station_days.join(
        checkpointed(filter_working_days(sound_day_weather(weather), holidays)),
        LINE_DAY_KEYS,
    )
    correlations = [
        compute_correlation(measure).alias(name)
        for name, measure in CORRELATED_MEASURES.items()
    ]
    station_stats = days.groupBy("line_id", "station_name").agg(
        count("*").alias("day_count"), *correlations
    )
    eligible_stats = station_stats.where(col("day_count") >= MIN_CORRELATION_DAYS)
    return with_station_id(eligible_stats, stations).select(
        "station_id", "day_count", *CORRELATED_MEASURES
    )


def _has_anomaly_type(anomaly_type: str) -> Column:
    return col("anomaly_type") == anomaly_type


def _pooled_ridership_index() -> Column:
    return try_divide(F.sum("total_count"), F.sum("baseline")).alias("ridership_index")
