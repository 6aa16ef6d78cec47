"""Jobs that aggregate the stored counts into monthly summaries."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import rollups, stations, summaries
from railtally.plans import inputs
from railtally.sources.outputs import Outputs
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Add up each line's boardings, alightings and unsplit riders per day. Writes daily_summary.csv."""
    summary = summaries.daily_summary(inputs.line_days(Tables(spark, data_dir, period)))
    return Outputs(spark, output_dir).write(
        "daily_summary.csv", summary, ["service_date"]
    )


def station_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Rank the official stations by ridership within each month. Writes station_summary.csv."""
    summary = stations.station_summary(
        inputs.load_ranked_stations(Tables(spark, data_dir, period))
    )
    return Outputs(spark, output_dir).write(
        "station_summary.csv", summary, ["station_rank"]
    )


def hourly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Compute ridership and its share of the monthly total for all 24 hours. Writes hourly_summary.csv."""
    summary = _build_hourly_summary(Tables(spark, data_dir, period))
    return Outputs(spark, output_dir).write(
        "hourly_summary.csv", summary, ["hour_of_day"]
    )


def weekday_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Compute each month's total and average daily ridership by day of the week. Writes weekday_summary.csv."""
    summary = summaries.weekday_summary(
        inputs.line_days(Tables(spark, data_dir, period))
    )
    return Outputs(spark, output_dir).write("weekday_summary.csv", summary, ["weekday"])


def monthly_kpis(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Compute each month's total ridership and daily averages for all days, working days and non-working days."""
    tables = Tables(spark, data_dir, period)
    return summaries.monthly_kpis(
        inputs.line_days(tables), tables.read("public_holidays")
    )


def peak_hours(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Find each month's morning and evening peak hours."""
    return summaries.peak_hours(_build_hourly_summary(Tables(spark, data_dir, period)))


def top_bottom_stations(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return each month's top five and bottom five official stations by ridership."""
    ranked_stations = inputs.load_ranked_stations(Tables(spark, data_dir, period))
    return stations.select_top_and_bottom(
        ranked_stations.select(
            *MONTH_KEYS, "station_name", "station_rank", "total_count", "share_ratio"
        )
    )


def zone_summary(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Aggregate monthly station ridership by zone and identify each zone's busiest station."""
    return stations.zone_summary(
        inputs.load_ranked_stations(Tables(spark, data_dir, period))
    )


def _build_hourly_summary(tables: Tables) -> DataFrame:
    return summaries.hourly_summary(rollups.hour_months(tables.read("hourly_counts")))
