"""Jobs that classify individual days and enrich them with weather and events."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import anomalies, calendar, effects, events, weather
from railtally.plans import inputs
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from railtally.vocabulary import LINE_DAY_KEYS


def calendar_flags(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Label each line's daily total with its weekday, day type and position in the month."""
    tables = Tables(spark, data_dir, period)
    return calendar.calendar_flags(
        inputs.line_days(tables), tables.read("public_holidays")
    )


def day_type_baselines(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Compute the monthly ridership mean and standard deviation for working days, weekend days and holidays."""
    tables = Tables(spark, data_dir, period)
    return anomalies.day_type_baselines(
        inputs.line_days(tables), tables.read("public_holidays")
    )


def day_anomalies(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Classify each line day as surge, drop or normal by its deviation from the monthly baseline for its day type."""
    return inputs.load_classified_days(Tables(spark, data_dir, period)).drop("baseline")


def robust_day_baselines(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Classify each line day against a baseline of normal days only, so that one outlier cannot mask another."""
    tables = Tables(spark, data_dir, period)
    return anomalies.compute_robust_baselines(
        inputs.line_days(tables), tables.read("public_holidays")
    )


def day_weather_labels(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return the weather description and precipitation for each ridership day."""
    tables = Tables(spark, data_dir, period)
    days = inputs.line_days(tables).select(*LINE_DAY_KEYS)
    return weather.with_weather_labels(
        days, tables.read("weather_days"), inputs.weather_codes(tables)
    )


def day_event_matches(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """List the holidays and events active on each ridership day."""
    tables = Tables(spark, data_dir, period)
    matched = events.with_event_matches(
        inputs.line_days(tables), tables.read("city_events")
    )
    return matched.select(*LINE_DAY_KEYS, "event_count", "matching_events")


def day_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    from_summaries: bool = False,
) -> DataFrame:
    """Join each day's deviation and classification with its weather and events. Writes day_context.csv.

    With `from_summaries`, reads an existing daily summary instead of the counts. Weather and events
    are optional; the output rows indicate when they are missing.
    """
    tables = Tables(spark, data_dir, period)
    days = tables.read("daily_summary") if from_summaries else inputs.line_days(tables)
    return Outputs(spark, output_dir).write(
        "day_context.csv", inputs.day_context(tables, days), ["service_date"]
    )


def station_day_anomalies(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Detect station-level surges and drops, and indicate whether each was line-wide."""
    tables = Tables(spark, data_dir, period)
    return anomalies.find_station_anomalies(
        inputs.station_days(tables), tables.read("public_holidays")
    )


def anomaly_station_drivers(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return the top three stations contributing to each line-level surge or drop."""
    tables = Tables(spark, data_dir, period)
    return anomalies.rank_contributing_stations(
        inputs.station_days(tables), tables.read("public_holidays")
    )


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each line's consecutive surges or consecutive drops into streaks."""
    return anomalies.find_anomaly_streaks(
        inputs.load_classified_days(Tables(spark, data_dir))
    )


def shared_anomaly_days(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Count the lines with a surge or drop on each date to distinguish regional anomalies from local ones."""
    tables = Tables(spark, data_dir, period)
    return effects.summarize_shared_anomalies(
        inputs.load_classified_days(tables),
        *tables.read_all("weather_days", "city_events")
    )
