"""Daily, hourly and weekday summary tables and KPIs for each month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    format_number,
    lit,
    map_from_entries,
    sequence,
    struct,
    weekday,
    when,
)

from railtally.functions.columns import named
from railtally.functions.dates import (
    partition_period,
    format_korean_period,
    truncate_to_month,
    weekday_name,
)
from railtally.functions.numbers import percentage, divide_and_round, sum_where
from railtally.operators.calendar import with_day_type
from railtally.operators.rollups import sum_columns
from railtally.sources.schemas import get_column_names
from railtally.vocabulary import (
    EVENING_HOURS,
    HOURS_PER_DAY,
    MONTH_KEYS,
    MORNING_HOURS,
    WORKING_DAY,
)

COUNT_COLUMNS = ["ride_count", "alight_count", "total_count"]


def get_distinct_months(counts: DataFrame) -> DataFrame:
    """Return the distinct (line_id, period) pairs, deriving period from service_date."""
    months = counts.select(
        "line_id", truncate_to_month("service_date").alias("month")
    ).distinct()
    return months.select("line_id", partition_period("month").alias("period"))


def daily_summary(line_days: DataFrame) -> DataFrame:
    return line_days.select(*get_column_names("daily_summary"))


def counts_by_hour(*count_cols: str) -> Column:
    """Aggregate rows into a map from hour (0 to 23) to `count_cols`. hour_of_day must be unique within each group."""
    entry = when(
        col("hour_of_day") < HOURS_PER_DAY, struct("hour_of_day", struct(*count_cols))
    )
    return map_from_entries(collect_list(entry)).alias("by_hour")


def explode_hour_grid(df: DataFrame, *count_cols: str) -> DataFrame:
    """Explode the `counts_by_hour` map into 24 rows, filling missing hours with zeros."""
    hour_grid = df.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    )
    hour_counts = col("by_hour")[col("hour_of_day")]
    return hour_grid.withColumns(
        {name: coalesce(hour_counts[name], lit(0)) for name in count_cols}
    ).drop("by_hour")


def hourly_summary(hour_months: DataFrame) -> DataFrame:
    """Return 24 rows per month. Riders outside hours 0 to 23 are excluded from both counts and shares."""
    grid_total = sum_where(col("hour_of_day") < HOURS_PER_DAY, "total_count").alias(
        "grid_total"
    )
    hour_grid = explode_hour_grid(
        hour_months.groupBy(*MONTH_KEYS).agg(
            counts_by_hour(*COUNT_COLUMNS), grid_total
        ),
        *COUNT_COLUMNS,
    )
    return hour_grid.select(
        *MONTH_KEYS,
        "hour_of_day",
        *COUNT_COLUMNS,
        percentage("total_count", "grid_total", 2).alias("share_ratio"),
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Return the morning and evening peak hours of an hourly summary, breaking ties by earliest hour."""
    return hourly.groupBy(*MONTH_KEYS).agg(*peak_aggregates())


def peak_aggregates() -> list[Column]:
    """Build the aggregate expressions for `peak_hours`."""
    hour = col("hour_of_day")
    aggs = []
    for band, hour_range in {
        "morning": MORNING_HOURS,
        "evening": EVENING_HOURS,
    }.items():
        peak = F.max(
            when(hour.between(*hour_range), struct("total_count", -hour, hour))
        )
        aggs += [
            peak["hour_of_day"].alias(f"{band}_peak_hour"),
            peak["total_count"].alias(f"{band}_peak_count"),
        ]
    return aggs


def weekday_summary(line_days: DataFrame) -> DataFrame:
    by_weekday = line_days.groupBy(
        *MONTH_KEYS, weekday("service_date").alias("weekday")
    )
    return by_weekday.agg(
        *sum_columns(*COUNT_COLUMNS), count("*").alias("days_count")
    ).select(
        *MONTH_KEYS,
        "weekday",
        weekday_name("weekday").alias("weekday_ko"),
        *COUNT_COLUMNS,
        "days_count",
        divide_and_round("total_count", "days_count", 1).alias("average_daily_count"),
    )


def monthly_kpis(line_days: DataFrame, holidays: DataFrame) -> DataFrame:
    kpis = kpi_aggregates(all_riders(), struct("day_type", "total_count"))
    total = kpis["total_ridership"]
    display_cols = {
        "period_ko": format_korean_period("period"),
        "total_ridership": total,
        "total_text": format_number(total, 0),
    }
    return (
        with_day_type(line_days, holidays)
        .groupBy(*MONTH_KEYS)
        .agg(*named(display_cols | kpis))
    )


def all_riders() -> Column:
    return col("total_count") + col("unsplit_count")


def kpi_aggregates(riders: Column, day_struct: Column) -> dict[str, Column]:
    """Build KPI aggregates from each day's `all_riders` and a struct of its day_type and total_count.

    The total and the daily average include unsplit riders; the averages by day type do not.
    """

    def average_where(condition: Column) -> Column:
        return divide_and_round(
            sum_where(condition, day_struct["total_count"]), count_if(condition)
        )

    is_working_day = day_struct["day_type"] == WORKING_DAY
    return {
        "total_ridership": F.sum(riders),
        "daily_average_ridership": divide_and_round(F.sum(riders), count(riders)),
        "weekday_average": average_where(is_working_day),
        "weekend_average": average_where(~is_working_day),
    }
