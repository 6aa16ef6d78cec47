"""Passenger load between adjacent stations, estimated from boardings and alightings alone.

Iterative proportional fitting scales an origin-destination matrix until it matches both totals. The
matrix is never materialized: at every step, the number of trips from one station to another is the
first's origin factor times the second's destination factor, so two values per station cover all pairs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from railtally.functions.numbers import divide_or_zero, sum_where
from railtally.models.kernels import replayed_factors, fit_trip_factors
from railtally.operators.groups import (
    SLICE_COLUMN,
    find_oversized_groups,
    slice_by_range,
    with_group_totals,
    with_exclusive_prefix_sums,
)
from railtally.operators.stations import LINE_ORDER_COLUMNS, compute_listed_totals
from railtally.sources.scratch import checkpointed, staged
from railtally.vocabulary import MONTH_KEYS


def estimate_section_loads(
    station_months: DataFrame, stations: DataFrame, passes: int = 20
) -> DataFrame:
    """Estimate forward_load and backward_load between each station and the next, per period."""
    totals = compute_listed_totals(station_months, stations).select(
        *MONTH_KEYS, *LINE_ORDER_COLUMNS, "ride_count", "alight_count"
    )
    large_lines = find_oversized_groups(stations, ["line_id"])
    if large_lines.isEmpty():
        return _compute_loads(_fit_in_tasks(totals, passes))
    large_lines = staged(large_lines)
    small_line_factors = _fit_in_tasks(
        totals.join(large_lines, "line_id", "left_anti"), passes
    )
    large_line_factors = _fit_distributed(
        totals.join(large_lines, "line_id", "left_semi"), passes
    )
    return _compute_loads(small_line_factors).unionByName(
        _compute_loads(large_line_factors)
    )


def _fit_in_tasks(df: DataFrame, passes: int) -> DataFrame:
    """Fit lines small enough to hold a month in one row. All passes run within a task, vectorized across months."""

    @pandas_udf("origin array<double>, destination array<double>")
    def fit_udf(
        rides: pd.Series, alights: pd.Series, is_hub: pd.Series
    ) -> pd.DataFrame:
        sizes = rides.map(len).to_numpy()
        flattened = [
            np.concatenate(series.tolist()) for series in (rides, alights, is_hub)
        ]
        origin, destination = fit_trip_factors(
            np.arange(len(sizes)).repeat(sizes), *flattened, passes
        )
        boundaries = sizes.cumsum()[:-1]
        return pd.DataFrame(
            {
                "origin": np.split(origin, boundaries),
                "destination": np.split(destination, boundaries),
            }
        )

    line_months = _collect_station_arrays(df, MONTH_KEYS)
    return _explode_factors(
        line_months.withColumn(
            "fit", fit_udf("line.ride_count", "line.alight_count", "line.is_hub")
        ),
        MONTH_KEYS,
    )


def _fit_distributed(df: DataFrame, passes: int) -> DataFrame:
    """Fit large lines across the cluster, with their stations staged once as one row of arrays per slice.

    Each step needs only two sums per month. These are the only state carried between steps, and each
    slice recomputes its factors from them.
    """

    @pandas_udf("origin array<double>, destination array<double>")
    def replay_udf(
        rides: pd.Series, alights: pd.Series, is_hub: pd.Series, sums: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(replayed_factors, rides, alights, is_hub, sums),
            columns=["origin", "destination"],
        )

    slices = staged(
        _collect_station_arrays(
            slice_by_range(df, MONTH_KEYS, LINE_ORDER_COLUMNS),
            [*MONTH_KEYS, SLICE_COLUMN],
        )
    )
    fit = replay_udf("line.ride_count", "line.alight_count", "line.is_hub", "sums")
    fitted = slices.withColumn("sums", array().cast("array<double>")).withColumn(
        "fit", fit
    )
    for factor_name in ["origin", "destination"] * passes:
        factors = fitted.select(
            *MONTH_KEYS, "sums", inline(arrays_zip("line.is_hub", f"fit.{factor_name}"))
        )
        hub_factor, non_hub_sum = (
            sum_where(condition, factor_name)
            for condition in (col("is_hub"), ~col("is_hub"))
        )
        month_sums = factors.groupBy(*MONTH_KEYS, "sums").agg(
            concat("sums", array(hub_factor, non_hub_sum)).alias("more")
        )
        fitted = slices.join(
            staged(month_sums.selectExpr(*MONTH_KEYS, "more AS sums")), MONTH_KEYS
        ).withColumn("fit", fit)
    return _explode_factors(fitted, [*MONTH_KEYS, SLICE_COLUMN])


def _collect_station_arrays(df: DataFrame, keys: list[str]) -> DataFrame:
    station = struct(*LINE_ORDER_COLUMNS, "ride_count", "alight_count", "is_hub")
    return (
        _with_hub_flag(df)
        .groupBy(*keys)
        .agg(sort_array(collect_list(station)).alias("line"))
    )


def _explode_factors(fitted: DataFrame, keys: list[str]) -> DataFrame:
    factors = arrays_zip(
        "line.line_order", "line.station_id", "fit.origin", "fit.destination"
    )
    return checkpointed(fitted.select(*keys, inline(factors)))


def _with_hub_flag(df: DataFrame) -> DataFrame:
    """Flag the station with the largest combined share of boardings and alightings in each line month.

    If the combined share exceeds 1, the counts can't all be matched and the hub's factors diverge from
    the others' with every pass. This can only happen to the hub.
    """
    totals = with_group_totals(
        df, MONTH_KEYS, {"rides": "ride_count", "alights": "alight_count"}
    )
    combined_share = divide_or_zero("ride_count", "rides") + divide_or_zero(
        "alight_count", "alights"
    )
    with_max_share = with_group_totals(
        totals, MONTH_KEYS, {"heaviest": struct(combined_share, "station_id")}, F.max
    )
    return with_max_share.select(
        *df.columns, (col("station_id") == col("heaviest.station_id")).alias("is_hub")
    )


def _compute_loads(fitted: DataFrame) -> DataFrame:
    prefix_sums = {
        "place": lit(1),
        "earlier_origins": "origin",
        "earlier_destinations": "destination",
    }
    df = with_exclusive_prefix_sums(fitted, MONTH_KEYS, LINE_ORDER_COLUMNS, prefix_sums)
    next_stations = df.selectExpr(
        *MONTH_KEYS, "place - 1 AS place", "station_id AS next_station_id"
    )
    suffix_sums = {"later_origins": "origin", "later_destinations": "destination"}
    df = with_exclusive_prefix_sums(
        df, MONTH_KEYS, LINE_ORDER_COLUMNS, suffix_sums, backwards=True
    )
    return df.join(next_stations, [*MONTH_KEYS, "place"]).selectExpr(
        "station_id",
        "period",
        "next_station_id",
        "(earlier_origins + origin) * later_destinations AS forward_load",
        "later_origins * (earlier_destinations + destination) AS backward_load",
    )
