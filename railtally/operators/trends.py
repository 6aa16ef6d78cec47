"""Ridership trends. Windows are partitioned by line or station, so their size is bounded by the number of days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    min_by,
    month,
    pmod,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from railtally.functions.dates import truncate_to_month
from railtally.vocabulary import (
    LINE_DAY_KEYS,
    MONTH_KEYS,
    STATION_KEYS,
    STATION_DAY_KEYS,
)

# Maps each grain to (length in months, a calendar month in which one of its spans starts).
GRAINS = {"season": (3, 3), "half": (6, 1), "year": (12, 1)}


def build_long_term_rollup(line_days: DataFrame) -> DataFrame:
    def build_span(grain: str, num_months: int, start_month: int) -> Column:
        start_date = add_months(
            truncate_to_month("service_date"),
            -pmod(month("service_date") - start_month, lit(num_months)),
        )
        calendar_days = datediff(add_months(start_date, num_months), start_date)
        return struct(
            lit(grain).alias("grain"),
            start_date.alias("start_date"),
            calendar_days.alias("calendar_days"),
        )

    spans = array(*[build_span(grain, *spec) for grain, spec in GRAINS.items()])
    return (
        line_days.select(*LINE_DAY_KEYS, "total_count", inline(spans))
        .groupBy("line_id", "grain", "start_date")
        .agg(
            count("*").alias("day_count"),
            F.sum("total_count").alias("total_count"),
            (F.sum("total_count") / count("*")).alias("daily_average"),
            (count("*") == F.max("calendar_days")).alias("complete"),
            min_by("service_date", struct(-col("total_count"), "service_date")).alias(
                "peak_date"
            ),
        )
    )


def monthly_trend(line_days: DataFrame) -> DataFrame:
    monthly_totals = line_days.groupBy(*MONTH_KEYS).agg(
        F.sum("total_count").alias("total_count"),
        (F.sum("total_count") / count("*")).alias("daily_average"),
        F.min("service_date").alias("first_date"),
    )
    line_window = Window.partitionBy("line_id").orderBy(
        year("first_date") * 12 + month("first_date")
    )
    ytd_window = Window.partitionBy("line_id", year("first_date")).orderBy("period")

    def compute_growth_ratio(lag_months: int) -> Column:
        previous_average = F.max("daily_average").over(
            line_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("daily_average", previous_average)

    return monthly_totals.select(
        *MONTH_KEYS,
        "total_count",
        "daily_average",
        compute_growth_ratio(1).alias("month_ratio"),
        compute_growth_ratio(12).alias("year_ratio"),
        F.sum("total_count").over(ytd_window).alias("year_to_date"),
    )


def compute_rolling_averages(station_days: DataFrame) -> DataFrame:
    station_window = Window.partitionBy(*STATION_KEYS).orderBy("day_no")
    window_7d = station_window.rangeBetween(-6, 0)
    window_28d = station_window.rangeBetween(-27, 0)
    previous_max = F.max("total_count").over(
        station_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return station_days.withColumn("day_no", unix_date("service_date")).select(
        *STATION_DAY_KEYS,
        "total_count",
        avg("total_count").over(window_7d).alias("average_7"),
        avg("total_count").over(window_28d).alias("average_28"),
        count("*").over(window_28d).alias("days_28"),
        coalesce(col("total_count") > previous_max, lit(False)).alias("record_high"),
    )


def decompose_weekly(line_days: DataFrame) -> DataFrame:
    """Apply a classical multiplicative decomposition: total = trend * weekday_factor * remainder."""
    centred_window = Window.partitionBy("line_id").orderBy("day_no").rangeBetween(-3, 3)
    weekday_window = Window.partitionBy("line_id", weekday("service_date"))
    return (
        line_days.withColumn("day_no", unix_date("service_date"))
        .withColumn(
            "trend",
            when(
                count("*").over(centred_window) == 7,
                avg("total_count").over(centred_window),
            ),
        )
        .withColumn(
            "weekday_factor",
            avg(try_divide("total_count", "trend")).over(weekday_window),
        )
        .withColumn(
            "remainder", try_divide("total_count", col("trend") * col("weekday_factor"))
        )
        .select(*LINE_DAY_KEYS, "total_count", "trend", "weekday_factor", "remainder")
    )
