"""First-stage aggregations of the long-format counts.

Every analysis starts from one of these rollups, so only partial sums are shuffled and large
lines do not cause skew.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from railtally.functions.dates import partition_period, truncate_to_month
from railtally.functions.numbers import sum_where
from railtally.sources.scratch import checkpointed
from railtally.vocabulary import ALIGHTING, BOARDING, LINE_DAY_KEYS, STATION_DAY_KEYS


def is_directional() -> Column:
    """Return whether a count is a boarding or an alighting. Only these contribute to `total_count`."""
    return col("direction").isin(BOARDING, ALIGHTING)


def direction_sums() -> list[Column]:
    direction = col("direction")
    return [
        sum_where(direction == BOARDING).alias("ride_count"),
        sum_where(direction == ALIGHTING).alias("alight_count"),
    ]


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def line_days(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate counts by line and date.

    Includes period, ride_count, alight_count, unsplit_count, total_count, row_count and `extra_aggs`.
    """
    return _with_derived_columns(
        counts.groupBy(*LINE_DAY_KEYS).agg(*_measures(), *extra_aggs), "service_date"
    )


def station_days(counts: DataFrame) -> DataFrame:
    """Compute the `line_days` measures per station name, including unlisted stations."""
    return _with_derived_columns(
        counts.groupBy(*STATION_DAY_KEYS).agg(*_measures()), "service_date"
    )


def aggregate_line_days(station_days_df: DataFrame) -> DataFrame:
    """Roll up `station_days` to each line's daily total_count, avoiding a second scan of the counts."""
    return station_days_df.groupBy(*LINE_DAY_KEYS, "period").agg(
        *sum_columns("total_count")
    )


def station_months(counts: DataFrame) -> DataFrame:
    return _aggregate_monthly(counts, "station_name")


def hour_months(counts: DataFrame) -> DataFrame:
    return _aggregate_monthly(counts, "hour_of_day")


class Rollups(NamedTuple):
    line_days: DataFrame
    station_months: DataFrame
    hour_months: DataFrame


def build_report_rollups(counts: DataFrame) -> Rollups:
    """Build the three rollups for a monthly report in a single scan of the counts."""
    dimensions = ["service_date", "station_name", "hour_of_day"]
    grouped = counts.withColumn(
        "month", truncate_to_month("service_date")
    ).groupingSets(
        [["line_id", "month", dimension] for dimension in dimensions],
        "line_id",
        "month",
        *dimensions
    )
    combined_df = checkpointed(
        _with_derived_columns(grouped.agg(*_measures()), "month")
    )

    def select_rollup(dimension: str) -> DataFrame:
        return combined_df.where(col(dimension).isNotNull()).drop(
            "month", *set(dimensions) - {dimension}
        )

    return Rollups(*map(select_rollup, dimensions))


def _measures() -> list[Column]:
    return [
        *direction_sums(),
        F.sum("riders").alias("riders"),
        count("*").alias("row_count"),
    ]


def _aggregate_monthly(counts: DataFrame, dimension: str) -> DataFrame:
    sums = counts.groupBy(
        "line_id", truncate_to_month("service_date").alias("month"), dimension
    ).agg(*_measures())
    return _with_derived_columns(sums, "month").drop("month")


def _with_derived_columns(sums: DataFrame, date_col: str) -> DataFrame:
    total = col("ride_count") + col("alight_count")
    derived = {
        "period": partition_period(date_col),
        "total_count": total,
        "unsplit_count": col("riders") - total,
    }
    return sums.withColumns(derived)
