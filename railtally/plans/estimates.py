"""Jobs that fit models to the stored counts."""

from pyspark.sql import DataFrame, SparkSession

from railtally.models import (
    clusters,
    drop_risk,
    factors,
    forecast,
    hourly_shapes,
    imputation,
    level_shifts,
    neighbors,
    section_load,
)
from railtally.operators import station_hours
from railtally.plans import inputs
from railtally.sources.tables import Tables

CONDITION_TABLES = ("public_holidays", "weather_days", "city_events")


def ridership_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each line's working days at level shifts in demand, which monthly baselines mask."""
    tables = Tables(spark, data_dir)
    return level_shifts.segment_by_level_shifts(
        inputs.line_days(tables), tables.read("public_holidays")
    )


def missing_day_imputation(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Impute ridership for missing station days."""
    tables = Tables(spark, data_dir, period)
    return imputation.impute_missing_days(
        inputs.station_days(tables), tables.read("stations")
    )


def section_load_estimate(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Estimate the monthly passenger load on each track section in both directions."""
    tables = Tables(spark, data_dir, period)
    return section_load.estimate_section_loads(
        inputs.station_months(tables), tables.read("stations")
    )


def ridership_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative effects of non-working days, rain, temperature, wind and festivals for each line."""
    tables = Tables(spark, data_dir)
    return factors.fit_factors(
        inputs.line_days(tables), *tables.read_all(*CONDITION_TABLES)
    )


def station_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each official station's forecast against a naive baseline, holding out the last two weeks."""
    tables = Tables(spark, data_dir)
    return forecast.backtest(
        inputs.station_days(tables), *tables.read_all("stations", *CONDITION_TABLES)
    )


def drop_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line day's drop probability using a model trained with that month held out."""
    tables = Tables(spark, data_dir)
    return drop_risk.predict_drop_probabilities(
        inputs.load_classified_days(tables), *tables.read_all(*CONDITION_TABLES)
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the official stations of all lines into four clusters by working-day profile."""
    return clusters.cluster_profiles(_load_profiles(Tables(spark, data_dir)))


def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each official station's five nearest neighbors across all lines by working-day profile."""
    return neighbors.find_similar_stations(_load_profiles(Tables(spark, data_dir)))


def unusual_hourly_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station day's deviation from the station's typical hourly profile, independent of its total."""
    return hourly_shapes.score_shapes(
        *Tables(spark, data_dir).read_all(
            "hourly_counts", "stations", "public_holidays"
        )
    )


def _load_profiles(tables: Tables) -> DataFrame:
    return station_hours.build_working_day_profiles(
        *tables.read_all("hourly_counts", "stations", "public_holidays")
    )
