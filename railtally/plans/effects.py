"""Jobs that compare ridership during rain, events and holidays with its baseline."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import effects
from railtally.plans import inputs
from railtally.sources.tables import Tables


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's ridership index by day type and rainfall, where 1 is the baseline."""
    tables = Tables(spark, data_dir)
    return effects.rain_effect(
        inputs.load_classified_days(tables), tables.read("weather_days")
    )


def station_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each official station's working-day ridership with rain, temperature and wind."""
    tables = Tables(spark, data_dir)
    lookup_tables = tables.read_all("stations", "public_holidays", "weather_days")
    return effects.compute_weather_correlation(
        inputs.station_days(tables), *lookup_tables
    )


def event_uplift(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Compute the ridership index for each calendar entry and count its days with no overlapping entry."""
    tables = Tables(spark, data_dir, period)
    return effects.event_uplift(
        inputs.load_classified_days(tables), tables.read("city_events")
    )


def event_category_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridership index by event category across all lines, weighting each line day equally."""
    tables = Tables(spark, data_dir)
    return effects.compute_category_effect(
        inputs.load_classified_days(tables), tables.read("city_events")
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's ridership index for holidays and the days immediately before and after."""
    tables = Tables(spark, data_dir)
    return effects.holiday_effect(
        inputs.line_days(tables), tables.read("public_holidays")
    )
