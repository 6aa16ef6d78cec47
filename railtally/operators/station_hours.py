"""Hourly ridership patterns by station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from railtally.functions.columns import named
from railtally.functions.dates import truncate_to_month, to_period
from railtally.functions.numbers import sum_where
from railtally.operators.calendar import filter_working_days, with_day_type
from railtally.operators.groups import top_n_per_group
from railtally.operators.rollups import direction_sums, is_directional
from railtally.operators.stations import with_station_id
from railtally.operators.summaries import counts_by_hour, explode_hour_grid
from railtally.vocabulary import (
    ALIGHTING,
    BOARDING,
    EVENING_HOURS,
    HOURS_PER_DAY,
    MONTH_KEYS,
    MORNING_HOURS,
    STATION_KEYS,
    STATION_DAY_KEYS,
)

PROFILE_SIZE = 2 * HOURS_PER_DAY

# Service days commonly run to hour 24; any later hours overflow into additional rows.
HOURS_PER_ROW = HOURS_PER_DAY + 1


def compute_typical_days(
    counts: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute mean boardings and alightings per station, day type and hour.

    Grouping sets produce both the hourly sums and the distinct dates for the denominator in one pass.
    """
    group_keys = [*STATION_KEYS, "day_type"]
    flow_cols = ["ride_count", "alight_count"]
    hour_and_date_sums = (
        with_day_type(counts, holidays)
        .groupingSets(
            [[*group_keys, "hour_of_day"], [*group_keys, "service_date"]],
            *group_keys,
            "hour_of_day",
            "service_date",
        )
        .agg(*direction_sums())
    )
    day_type_sums = hour_and_date_sums.groupBy(*group_keys).agg(
        count("service_date").alias("day_count"), counts_by_hour(*flow_cols)
    )
    return explode_hour_grid(
        with_station_id(day_type_sums, stations), *flow_cols
    ).select(
        "station_id",
        "day_type",
        "hour_of_day",
        "day_count",
        (col("ride_count") / col("day_count")).alias("mean_rides"),
        (col("alight_count") / col("day_count")).alias("mean_alights"),
    )


def compute_commute_balance(
    counts: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    flow_aggs = {
        f"{band}_{flow}": sum_where(
            col("hour_of_day").between(*hour_range) & (col("direction") == direction)
        )
        for band, hour_range in {
            "morning": MORNING_HOURS,
            "evening": EVENING_HOURS,
        }.items()
        for flow, direction in {"rides": BOARDING, "alights": ALIGHTING}.items()
    }
    monthly_flows = (
        filter_working_days(counts, holidays)
        .groupBy(*STATION_KEYS, truncate_to_month("service_date").alias("month"))
        .agg(*named(flow_aggs))
    )
    net_outflow = col("morning_rides") - col("morning_alights")
    net_inflow = col("evening_alights") - col("evening_rides")
    role = when((net_outflow > 0) & (net_inflow > 0), "home").when(
        (net_outflow < 0) & (net_inflow < 0), "work"
    )
    return with_station_id(monthly_flows, stations).select(
        "station_id",
        to_period("month").alias("period"),
        *flow_aggs,
        role.otherwise("mixed").alias("station_role"),
    )


def find_busiest_hours(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the station hours with the most boardings and alightings in each month.

    Hourly sums are pivoted into an array per station day, so about 20x fewer rows are shuffled
    and sorted. A month's top N hours always fall within the N station days with the highest
    hourly peaks, so only those rows are exploded back into hours.
    """
    hourly_sums = [
        expr(f"sum(if(hour_of_day - first_hour = {offset}, riders, NULL))")
        for offset in range(HOURS_PER_ROW)
    ]
    pivoted_df = (
        counts.where(is_directional())
        .withColumn(
            "first_hour", col("hour_of_day") - col("hour_of_day") % HOURS_PER_ROW
        )
        .groupBy(*STATION_DAY_KEYS, "first_hour")
        .agg(array(*hourly_sums).alias("sums"))
        .withColumns(
            {"period": to_period("service_date"), "total_count": array_max("sums")}
        )
        .withColumn("step", array_position("sums", col("total_count")) - 1)
    )
    hour = col("first_hour") + col("step")
    order_by = [desc("total_count"), "service_date", hour, "station_name"]
    candidate_hours = top_n_per_group(pivoted_df, MONTH_KEYS, order_by, top_n).select(
        *STATION_DAY_KEYS,
        "period",
        "first_hour",
        posexplode("sums").alias("step", "total_count"),
    )
    return top_n_per_group(
        candidate_hours.where("total_count IS NOT NULL"), MONTH_KEYS, order_by, top_n
    ).select(
        *MONTH_KEYS,
        "position",
        "station_name",
        "service_date",
        hour.alias("hour_of_day"),
        "total_count",
    )


def build_working_day_profiles(
    counts: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return station_id, profile and profile_riders for stations with riders on working days.

    A profile holds 24 hourly boarding shares followed by 24 hourly alighting shares, as fractions of profile_riders.
    """
    hour = col("hour_of_day")
    slot = when(col("direction") == BOARDING, hour).otherwise(hour + HOURS_PER_DAY)
    station_sums = (
        filter_working_days(
            counts.where(is_directional() & (hour < HOURS_PER_DAY)), holidays
        )
        .groupBy(*STATION_KEYS, slot.alias("slot"))
        .agg(F.sum("riders").alias("riders"))
        .groupBy(*STATION_KEYS)
        .agg(
            map_from_entries(collect_list(struct("slot", "riders"))).alias("by_slot"),
            F.sum("riders").alias("profile_riders"),
        )
        .where("profile_riders > 0")
    )

    def compute_share(index: Column) -> Column:
        return coalesce(col("by_slot")[index], lit(0)) / col("profile_riders")

    profile = transform(sequence(lit(0), lit(PROFILE_SIZE - 1)), compute_share)
    return with_station_id(station_sums, stations).select(
        "station_id", profile.alias("profile"), "profile_riders"
    )
