"""Jobs that analyze station usage."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import sketches, station_hours, stations
from railtally.plans import inputs
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables


def station_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rank and ridership with the previous month and with its best rank to date."""
    return stations.compute_rank_changes(
        inputs.load_ranked_stations(Tables(spark, data_dir))
    )


def station_concentration(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Measure how concentrated each month's ridership is in the busiest stations."""
    return stations.compute_concentration(
        inputs.load_ranked_stations(Tables(spark, data_dir, period))
    )


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each official station's mean boardings and alightings by hour and day type."""
    return station_hours.compute_typical_days(
        *Tables(spark, data_dir).read_all(
            "hourly_counts", "stations", "public_holidays"
        )
    )


def station_commute_balance(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Classify each official station as serving a residential or employment area based on commuting flows."""
    tables = Tables(spark, data_dir, period)
    return station_hours.compute_commute_balance(
        *tables.read_all("hourly_counts", "stations", "public_holidays")
    )


def busiest_station_hours(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return the ten busiest station-hours of each month, to help prioritize safety staffing."""
    return station_hours.find_busiest_hours(
        Tables(spark, data_dir, period).read("hourly_counts")
    )


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each line's hourly counts, for capacity planning."""
    return sketches.estimate_load_quantiles(
        Tables(spark, data_dir).read("hourly_counts")
    )


def approx_active_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Estimate distinct counts of stations and station-days with ridership per month, per year and overall.

    Stores one sketch per month in activity_sketches.parquet and computes the estimates from the sketches
    alone, so adding a `period` updates its year incrementally without rescanning the other months.
    """
    store = Outputs(spark, output_dir).store("activity_sketches.parquet")
    counts = Tables(spark, data_dir, period).read("hourly_counts")
    store.replace_parts(sketches.activity_sketches(counts), [period] if period else [])
    return sketches.estimate_activity_by_span(store.read())
