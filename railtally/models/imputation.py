"""Impute missing station-day counts as the product of a station factor and the line's day factor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, when

from railtally.functions.numbers import divide_or_zero, sum_where
from railtally.operators.groups import slice_by_range, with_group_totals
from railtally.operators.stations import has_large_network, with_station_id
from railtally.sources.scratch import checkpointed
from railtally.vocabulary import MONTH_KEYS

PATTERN_KEYS = [*MONTH_KEYS, "pattern"]


def impute_missing_days(
    station_days: DataFrame, stations: DataFrame, passes: int = 10
) -> DataFrame:
    """Return station_id, service_date and estimate for days missing at a reporting station but present at others.

    Station and day factors are fitted alternately to each month's observations (iterative proportional
    fitting). Stations with the same missingness pattern keep fixed proportions throughout, so the fit
    runs on one row per pattern and day, and the many stations with complete data collapse into one pattern.
    """
    matched_days = with_station_id(station_days, stations)
    observations = checkpointed(
        matched_days.select(*MONTH_KEYS, "station_id", "service_date", "total_count")
    )
    station_months = observations.groupBy(*MONTH_KEYS, "station_id").agg(
        bit_or(_day_bitmask()).alias("pattern"),
        F.sum("total_count").alias("station_total"),
    )
    pattern_totals = station_months.groupBy(*PATTERN_KEYS).agg(
        F.sum("station_total").alias("pattern_total")
    )
    day_totals = observations.groupBy(*MONTH_KEYS, "service_date").agg(
        F.sum("total_count").alias("day_total")
    )
    grid = pattern_totals.join(day_totals, MONTH_KEYS).withColumn(
        "observed", col("pattern").bitwiseAND(_day_bitmask()) != 0
    )

    missing_days = _fit_day_factors(grid, passes, has_large_network(stations)).where(
        "NOT observed"
    )
    estimate = divide_or_zero("station_total", "exposure") * col("day_factor")
    return station_months.join(missing_days, PATTERN_KEYS).select(
        "station_id", "service_date", estimate.alias("estimate")
    )


def _day_bitmask() -> Column:
    return expr("shiftleft(1L, dayofmonth(service_date))")


def _fit_day_factors(grid: DataFrame, passes: int, is_large_network: bool) -> DataFrame:
    """Add the fitted day_factor and exposure, the sum of day factors used as the final station factor's denominator.

    Normally each month stays in one partition for all passes. For a large network, patterns are
    range-partitioned and each pass is checkpointed, so it runs as a separate job.
    """
    is_observed = col("observed")
    exposure = sum_where(is_observed, "day_factor").over(
        Window.partitionBy(*PATTERN_KEYS)
    )
    observed_factors = {
        "present": when(is_observed, divide_or_zero("pattern_total", "exposure"))
    }
    day_factor = divide_or_zero("day_total", "present")

    grid = (
        slice_by_range(grid, MONTH_KEYS, ["pattern"])
        if is_large_network
        else grid.repartition(*MONTH_KEYS)
    )
    grid = grid.withColumn("day_factor", lit(1.0))
    for _ in range(passes):
        grid = with_group_totals(
            grid.withColumn("exposure", exposure),
            [*MONTH_KEYS, "service_date"],
            observed_factors,
        )
        grid = grid.withColumn("day_factor", day_factor).drop("present")
        if is_large_network:
            grid = checkpointed(grid)
    return grid
