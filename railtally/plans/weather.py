"""Jobs that process weather responses and the daily weather cache."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import delivered_files, weather, weather_quality
from railtally.parallel import run_concurrently
from railtally.plans import inputs
from railtally.sources.outputs import Outputs
from railtally.sources.schemas import WEATHER_MEASURES
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS


def weather_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive requests for months with stored or delivered ridership but no weather. Nothing is fetched."""
    tables = Tables(spark, data_dir)
    delivered_months = delivered_files.filter_candidate_files(
        tables.optional("ridership_files")
    ).select(*MONTH_KEYS)
    required_months = (
        inputs.load_ridership_months(tables).union(delivered_months).distinct()
    )
    cached = tables.optional("weather_days")
    responses = tables.optional("weather_responses")
    return weather.build_fetch_plan(
        required_months, cached, responses, tables.read("rail_lines")
    )


def weather_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Parse weather archive responses into daily rows.

    Writes weather_days.csv, and weather_errors.json for the months without a usable response.
    """
    responses = Tables(spark, data_dir, period).read("weather_responses")
    outputs = Outputs(spark, output_dir, months=responses)
    daily_weather, _ = run_concurrently(
        spark,
        lambda: outputs.write(
            "weather_days.csv", weather.ingest(responses), ["row_no"]
        ),
        lambda: outputs.write(
            "weather_errors.json", weather.find_failed_months(responses)
        ),
    )
    return daily_weather


def weather_row_issues(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """List every missing or invalid reading in the weather cache."""
    return weather_quality.row_issues(
        _load_cached_weather(Tables(spark, data_dir, period))
    )


def weather_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Grade each month of cached weather. Writes the reports with their messages to weather_validation.json."""
    tables = Tables(spark, data_dir, period)
    reports = weather_quality.month_reports(
        _load_cached_weather(tables), inputs.load_ridership_months(tables)
    ).settled()
    Outputs(spark, output_dir, reports.figures).write_files(
        {"weather_validation.json": reports.documents()}
    )
    return reports.grades()


def weather_monthly_summary(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Summarize each month's temperature, precipitation, wind and typical weather condition."""
    tables = Tables(spark, data_dir, period)
    codes = inputs.weather_codes(tables)
    months = inputs.load_ridership_months(tables)
    return weather.build_monthly_summary(tables.read("weather_days"), codes, months)


def wind_rose(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Count days per month and wind direction octant."""
    return weather.build_wind_rose(Tables(spark, data_dir, period).read("weather_days"))


def _load_cached_weather(tables: Tables) -> DataFrame:
    """Load the weather cache, dropping measure columns absent from the source so they aren't reported as missing."""
    return tables.read("weather_days").drop(
        *tables.absent_columns("weather_days").intersection(WEATHER_MEASURES)
    )
