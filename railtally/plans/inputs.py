"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame

from railtally.operators import (
    anomalies,
    effects,
    normalize,
    ridership_quality,
    rollups,
    stations,
    summaries,
)
from railtally.operators.delivered_files import join_file_records
from railtally.sources.scratch import checkpointed, staged
from railtally.sources.tables import Tables
from railtally.sources.weather_codes import standard_weather_codes

# Maximum number of file IDs to push down to the scan. Enables data skipping even without file_id partitions.
MAX_NAMED_FILES = 1000


def weather_codes(tables: Tables) -> DataFrame:
    return (
        tables.read("weather_codes")
        if tables.has("weather_codes")
        else standard_weather_codes(tables.spark)
    )


def load_file_rows(tables: Tables, files: DataFrame) -> DataFrame:
    """Read the given files' ridership_rows in a single scan and stage them for jobs that make multiple passes."""
    rows = tables.read("ridership_rows")
    file_ids = files.select("file_id")
    collected_ids = [
        row.file_id for row in file_ids.limit(MAX_NAMED_FILES + 1).collect()
    ]
    if len(collected_ids) <= MAX_NAMED_FILES:
        return staged(rows.where(rows["file_id"].isin(collected_ids)))
    return staged(join_file_records(rows, staged(file_ids), "left_semi"))


def delivered_counts(tables: Tables, files: DataFrame) -> DataFrame:
    records = normalize.get_in_period_records(files, tables.read("ridership_rows"))
    return normalize.to_long_counts(records, tables.read("stations")).drop("file_id")


def checked_records(tables: Tables, files: DataFrame) -> DataFrame:
    records = ridership_quality.records_to_check(files, tables.read("ridership_rows"))
    return ridership_quality.checked_records(records, tables.read("stations"))


def load_ridership_months(tables: Tables) -> DataFrame:
    """Return the months with stored counts, or an empty DataFrame if the table does not exist yet."""
    return summaries.get_distinct_months(tables.optional("hourly_counts"))


def line_days(tables: Tables) -> DataFrame:
    return rollups.line_days(tables.read("hourly_counts"))


def station_days(tables: Tables) -> DataFrame:
    return rollups.station_days(tables.read("hourly_counts"))


def station_months(tables: Tables) -> DataFrame:
    return checkpointed(rollups.station_months(tables.read("hourly_counts")))


def load_classified_days(tables: Tables) -> DataFrame:
    return anomalies.classify_days(line_days(tables), tables.read("public_holidays"))


def day_context(tables: Tables, days: DataFrame) -> DataFrame:
    classified = anomalies.classify_days(days, tables.read("public_holidays"))
    weather = tables.optional("weather_days")
    events = tables.optional("city_events")
    return effects.day_context(classified, weather, weather_codes(tables), events)


def load_ranked_stations(tables: Tables) -> DataFrame:
    return stations.rank_stations(station_months(tables), tables.read("stations"))
