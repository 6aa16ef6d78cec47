"""Day types and other calendar attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, dayofmonth, last_day, weekday, when

from railtally.functions.dates import is_weekend, weekday_name
from railtally.vocabulary import HOLIDAY, LINE_DAY_KEYS, WEEKEND, WORKING_DAY


def with_day_type(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the day_type of service_date. Holidays take precedence over weekends."""
    day_type = (
        when(col("holiday_date").isNotNull(), HOLIDAY)
        .when(is_weekend("service_date"), WEEKEND)
        .otherwise(WORKING_DAY)
    )
    return (
        _join_holidays(df, holidays, "left")
        .withColumn("day_type", day_type)
        .drop("holiday_date")
    )


def filter_working_days(df: DataFrame, holidays: DataFrame) -> DataFrame:
    return _join_holidays(df.where(~is_weekend("service_date")), holidays, "left_anti")


def _join_holidays(df: DataFrame, holidays: DataFrame, how: str) -> DataFrame:
    # Safe to broadcast: one row per date means at most 366 rows per year.
    holiday_dates = broadcast(holidays.select("holiday_date"))
    return df.join(holiday_dates, col("service_date") == col("holiday_date"), how)


def calendar_flags(days: DataFrame, holidays: DataFrame) -> DataFrame:
    service_date = col("service_date")
    return with_day_type(days, holidays).select(
        *LINE_DAY_KEYS,
        "total_count",
        weekday(service_date).alias("weekday"),
        weekday_name(weekday(service_date)).alias("weekday_ko"),
        "day_type",
        (col("day_type") != WORKING_DAY).alias("is_holiday_or_weekend"),
        (dayofmonth(service_date) == 1).alias("is_month_start"),
        (service_date == last_day(service_date)).alias("is_month_end"),
    )
