"""Jobs that compute ridership trends across months."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import trends
from railtally.plans import inputs
from railtally.sources.tables import Tables


def season_half_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each line's daily totals by season, half-year and year, with a completeness flag for each."""
    return trends.build_long_term_rollup(inputs.line_days(Tables(spark, data_dir)))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily ridership month over month and year over year, and compute year-to-date totals."""
    return trends.monthly_trend(inputs.line_days(Tables(spark, data_dir)))


def station_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-week and four-week rolling averages per station, and flag record-setting days."""
    return trends.compute_rolling_averages(inputs.station_days(Tables(spark, data_dir)))


def weekly_pattern_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each line's daily totals into trend, day-of-week factor and residual."""
    return trends.decompose_weekly(inputs.line_days(Tables(spark, data_dir)))
