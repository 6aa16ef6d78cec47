"""Monthly totals, ranks, zone summaries and concentration metrics for each line's official stations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    try_divide,
    when,
)

from railtally.functions.dates import period_start_date
from railtally.functions.numbers import to_wide_decimal, percentage, divide_or_zero
from railtally.operators.groups import (
    SLICE_COLUMN,
    first_row_per_group,
    get_max_group_rows,
    find_oversized_groups,
    slice_by_range,
    top_n_per_group,
    with_group_totals,
    with_exclusive_prefix_sums,
)
from railtally.operators.rollups import sum_columns
from railtally.operators.summaries import COUNT_COLUMNS
from railtally.sources.schemas import get_column_names
from railtally.sources.scratch import write_with_metrics, run_through
from railtally.vocabulary import MONTH_KEYS, STATION_KEYS

LINE_ORDER_COLUMNS = ["line_order", "station_id"]


def deduplicate_stations(stations: DataFrame) -> DataFrame:
    """Keep one station per line and name. Riders for a duplicate name are attributed to the first in line order."""
    return first_row_per_group(stations, STATION_KEYS, LINE_ORDER_COLUMNS).select(
        *STATION_KEYS, *LINE_ORDER_COLUMNS, "zone_name"
    )


def with_station_id(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station_id, dropping rows whose line and name are not in the official station list."""
    return df.join(stations.select(*STATION_KEYS, "station_id"), STATION_KEYS)


def has_large_network(stations: DataFrame) -> bool:
    """Return whether any line has more stations than a single task should process."""
    _, metrics = write_with_metrics(
        run_through, stations.select("line_id"), stations=count("*")
    )
    total_exceeds_limit = metrics["stations"] > get_max_group_rows(
        stations.sparkSession
    )
    return (
        total_exceeds_limit
        and not find_oversized_groups(stations, ["line_id"]).isEmpty()
    )


def compute_listed_totals(station_months: DataFrame, stations: DataFrame) -> DataFrame:
    """Return totals for every official station in every month its line has data, filling missing counts with zero.

    Reads `station_months` twice, so it should be checkpointed.
    """
    grid = deduplicate_stations(stations).join(
        station_months.select(*MONTH_KEYS).distinct(), "line_id"
    )
    counts = station_months.select(*MONTH_KEYS, "station_name", *COUNT_COLUMNS)
    return grid.join(counts, [*MONTH_KEYS, "station_name"], "left").fillna(
        0, COUNT_COLUMNS
    )


def rank_stations(station_months: DataFrame, stations: DataFrame) -> DataFrame:
    """Extend `compute_listed_totals` with station_rank, share_ratio, line_total and busier_total.

    busier_total is the cumulative ridership of all higher-ranked stations.
    """
    df = compute_listed_totals(station_months, stations)
    order_by = [-col("total_count"), *LINE_ORDER_COLUMNS]
    if has_large_network(stations):
        df = slice_by_range(df, MONTH_KEYS, order_by)
    df = with_exclusive_prefix_sums(
        df,
        MONTH_KEYS,
        order_by,
        {"busier_stations": lit(1), "busier_total": "total_count"},
    )
    return (
        with_group_totals(df, MONTH_KEYS, {"line_total": "total_count"})
        .withColumn("station_rank", (col("busier_stations") + 1).cast("int"))
        .withColumn("share_ratio", percentage("total_count", "line_total", 2))
        .drop("busier_stations", SLICE_COLUMN)
    )


def station_summary(ranked: DataFrame) -> DataFrame:
    return ranked.select(*get_column_names("station_summary"))


def select_top_and_bottom(summary: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's highest-ranked stations (side 'top') and lowest-ranked (side 'bottom', lowest first)."""
    rank = col("station_rank")
    exploded_df = summary.withColumn("side", explode(lit(["top", "bottom"])))
    selected_df = top_n_per_group(
        exploded_df,
        [*MONTH_KEYS, "side"],
        [when(col("side") == "top", rank).otherwise(-rank)],
        top_n,
    )
    return selected_df.select(
        *MONTH_KEYS,
        "side",
        "position",
        *[name for name in summary.columns if name not in MONTH_KEYS],
    )


def zone_summary(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy(*MONTH_KEYS, "zone_name").agg(
        count("*").alias("station_count"),
        *sum_columns(*COUNT_COLUMNS),
        divide_or_zero(F.sum("total_count"), F.max("line_total")).alias("share"),
        min_by("station_name", "station_rank").alias("top_station"),
    )


def compute_concentration(ranked: DataFrame) -> DataFrame:
    """Compute each month's top station share, number of stations covering half the riders, and Gini coefficient.

    Among n stations, the one with rank r is above n - r others and below r - 1. The pairwise
    differences therefore add up to the sum of (n + 1 - 2r) * total, which avoids a self-join.
    """
    station_count = count("*")
    total = to_wide_decimal(F.sum("total_count"))
    pairwise_diff_sum = total * (station_count + 1) - 2 * F.sum(
        to_wide_decimal("total_count") * col("station_rank")
    )
    is_below_half = col("busier_total") < col("line_total") - col("busier_total")
    return ranked.groupBy(*MONTH_KEYS).agg(
        station_count.alias("station_count"),
        try_divide(F.max("total_count"), F.sum("total_count")).alias("top_share"),
        when(total > 0, count_if(is_below_half)).alias("stations_for_half"),
        try_divide(
            pairwise_diff_sum.cast("double"), (total * station_count).cast("double")
        ).alias("gini"),
    )


def compute_rank_changes(summary: DataFrame) -> DataFrame:
    station_window = Window.partitionBy(*STATION_KEYS).orderBy("period")
    month = period_start_date("period")

    def lag_one_month(name: str) -> Column:
        return when(
            lag(month).over(station_window) == add_months(month, -1),
            lag(name).over(station_window),
        )

    return summary.select(
        *MONTH_KEYS,
        "station_name",
        "station_rank",
        "total_count",
        lag_one_month("station_rank").alias("previous_rank"),
        lag_one_month("total_count").alias("previous_total"),
        (lag_one_month("station_rank") - col("station_rank")).alias("rank_gain"),
        F.min("station_rank").over(station_window).alias("best_rank"),
    )
