"""Data quality audits of the stored counts: rows excluded from summaries, duplicates, and late or missing data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lag,
    last_day,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from railtally.functions.dates import (
    days_between_inclusive,
    truncate_to_month,
    to_period,
)
from railtally.functions.numbers import sum_where
from railtally.operators.normalize import SLOT_KEYS
from railtally.operators.rollups import is_directional, sum_columns
from railtally.operators.stations import with_station_id
from railtally.sources.scratch import checkpointed, staged
from railtally.vocabulary import (
    HOURS_PER_DAY,
    LINE_DAY_KEYS,
    STATION_KEYS,
    STATION_DAY_KEYS,
)


def reconcile_counts(counts: DataFrame, stations: DataFrame) -> DataFrame:
    listed_stations = stations.select(
        *STATION_KEYS, lit(True).alias("listed")
    ).distinct()
    grand_total = F.sum("grand")
    split_total = F.sum("split")
    grid_total = F.sum("grid")
    listed_total = sum_where(col("listed"), "split")
    return (
        counts.groupBy(*STATION_KEYS, truncate_to_month("service_date").alias("month"))
        .agg(
            F.sum("riders").alias("grand"),
            sum_where(is_directional()).alias("split"),
            sum_where(is_directional() & (col("hour_of_day") < HOURS_PER_DAY)).alias(
                "grid"
            ),
        )
        .join(listed_stations, STATION_KEYS, "left")
        .groupBy("line_id", to_period("month").alias("period"))
        .agg(
            grand_total.alias("grand_total"),
            split_total.alias("split_total"),
            (grand_total - split_total).alias("unsplit_total"),
            listed_total.alias("listed_total"),
            (split_total - listed_total).alias("unlisted_total"),
            grid_total.alias("grid_total"),
            (split_total - grid_total).alias("off_grid_total"),
        )
    )


def find_unlisted_names(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    name_stats = station_days.groupBy(*STATION_KEYS).agg(
        *sum_columns("row_count", "riders"),
        count("*").alias("day_count"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )
    return name_stats.join(stations, STATION_KEYS, "left_anti")


def is_late() -> Column:
    """Return whether a count was loaded after its due date, the day after its service_date."""
    return datediff("loaded_at", "service_date") > 1


def summarize_timeliness(counts: DataFrame) -> DataFrame:
    """Summarize each month's load delays and the riders that a report run on the first of the next month would miss."""
    is_after_closing = datediff("loaded_at", last_day("service_date")) > 1
    by_load_date = counts.groupBy(
        *LINE_DAY_KEYS, to_date("loaded_at").alias("loaded_at")
    )
    return (
        by_load_date.agg(count("*").alias("row_count"), *sum_columns("riders"))
        .groupBy("line_id", to_period("service_date").alias("period"))
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_where(is_late(), "row_count").alias("late_rows"),
            F.max(datediff("loaded_at", "service_date")).alias("longest_delay_days"),
            F.max("loaded_at").alias("last_loaded_on"),
            F.sum("riders").alias("riders"),
            sum_where(is_after_closing).alias("riders_after_closing"),
        )
    )


def find_coverage_gaps(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Find runs of dates, within the line's date range, on which an official station has no rows.

    Gaps are found between a station's successive dates, which avoids a cross join of stations and dates.
    Each station also gets a sentinel date just outside each end of the range. The line's dates are
    numbered, so the jump in that number gives the days of a gap on which other stations did report.
    """
    observed_days = checkpointed(station_days.select(*STATION_DAY_KEYS))
    day_no = row_number().over(Window.partitionBy("line_id").orderBy("service_date"))
    line_days = checkpointed(
        observed_days.select(*LINE_DAY_KEYS).distinct().withColumn("day_no", day_no)
    )

    start_sentinel = struct(
        (F.min("service_date") - 1).alias("service_date"), lit(0).alias("day_no")
    )
    end_sentinel = struct(
        (F.max("service_date") + 1).alias("service_date"),
        (F.max("day_no") + 1).alias("day_no"),
    )
    sentinels = (
        line_days.groupBy("line_id")
        .agg(array(start_sentinel, end_sentinel).alias("ends"))
        .select("line_id", inline("ends"))
    )

    columns = ["station_id", "service_date", "day_no"]
    reported = (
        with_station_id(observed_days, stations)
        .join(line_days, LINE_DAY_KEYS)
        .select(*columns)
    )
    with_sentinels = reported.union(
        stations.join(checkpointed(sentinels), "line_id").select(*columns)
    )

    date_window = Window.partitionBy("station_id").orderBy("service_date")
    intervals = with_sentinels.select(
        "station_id",
        (lag("service_date").over(date_window) + 1).alias("gap_start"),
        (col("service_date") - 1).alias("gap_end"),
        (col("day_no") - lag("day_no").over(date_window) - 1).alias("line_active_days"),
    )
    gap_days = days_between_inclusive("gap_start", "gap_end").cast("long")
    gaps = intervals.where(gap_days > 0).withColumn("gap_days", gap_days)
    return gaps.withColumn("line_silent_days", gap_days - col("line_active_days")).drop(
        "line_active_days"
    )


def summarize_duplicate_counts(counts: DataFrame) -> DataFrame:
    """Count each month's rows and slots, including repeated slots, conflicting slots and exact duplicates.

    Grouping by slot would shuffle every row, as nearly all are unique. Instead, a first pass builds a
    bitmap of the hours for each station day and direction. A second pass inspects individual slots
    only in groups that have more rows than set bits.
    """
    bitmap_keys = [*STATION_DAY_KEYS, "direction", "word"]
    counts = counts.withColumn("word", expr("hour_of_day div 64"))
    distinct_hours = expr("bit_count(bit_or(shiftleft(1L, hour_of_day % 64)))")
    group_sizes = counts.groupBy(*bitmap_keys).agg(
        count("*").alias("row_count"), distinct_hours.alias("slot_count")
    )
    duplicate_key = when(
        col("row_count") > col("slot_count"), struct(*bitmap_keys)
    ).alias("suspect")
    month = truncate_to_month("service_date").alias("month")
    first_pass = checkpointed(
        group_sizes.groupBy("line_id", month, duplicate_key).agg(
            *sum_columns("row_count", "slot_count")
        )
    )

    # Spark pushes the semi join below the aggregation if the keys are few enough to broadcast. Otherwise
    # the aggregation runs first, so large numbers of exact duplicates are never shuffled.
    duplicate_keys = staged(first_pass.where("suspect IS NOT NULL").select("suspect.*"))
    slots = (
        counts.groupBy(*bitmap_keys, "hour_of_day", "riders")
        .agg((count("*") - 1).alias("copies"))
        .join(duplicate_keys, bitmap_keys, "left_semi")
        .groupBy(*SLOT_KEYS)
        .agg(
            (count("*") > 1).alias("conflicting"),
            F.sum("copies").alias("copy_rows"),
            F.sum(col("copies") * col("riders")).alias("copy_riders"),
        )
    )
    duplicate_stats = slots.groupBy("line_id", month).agg(
        count_if(expr("conflicting OR copy_rows > 0")).alias("repeated_slots"),
        count_if("conflicting").alias("conflicting_slots"),
        *sum_columns("copy_rows", "copy_riders"),
    )
    totals = first_pass.groupBy("line_id", "month").agg(
        *sum_columns("row_count", "slot_count")
    )
    audit = totals.join(duplicate_stats, ["line_id", "month"], "left").fillna(0)
    return audit.withColumn("month", to_period("month")).withColumnRenamed(
        "month", "period"
    )
