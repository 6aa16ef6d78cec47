"""Date parsing and helpers for monthly periods ('yyyy-MM')."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    datediff,
    last_day,
    lit,
    regexp_substr,
    rpad,
    translate,
    trunc,
    try_to_date,
)

from railtally.functions.columns import ColumnOrName, column, label_at_index
from railtally.functions.text import trim_whitespace
from railtally.vocabulary import UNDATED

# Korean weekday names from Monday to Sunday.
WEEKDAY_NAMES = ("월", "화", "수", "목", "금", "토", "일")
SATURDAY = 5

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_period(date: ColumnOrName) -> Column:
    return date_format(date, "yyyy-MM")


def partition_period(date: ColumnOrName) -> Column:
    """Return a row's partition period. Rows with a null date go to the `UNDATED` partition.

    The result is never null, so using it as a join key doesn't make Spark format every raw date for a null check.
    """
    return coalesce(to_period(date), lit(UNDATED))


def parse_period(text: ColumnOrName) -> Column:
    """Return the string if it is a valid 'yyyy-MM' period, otherwise null."""
    return regexp_substr(column(text), lit(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"))


def truncate_to_month(date: ColumnOrName) -> Column:
    """Return the first day of the month, a much cheaper grouping key for raw counts than the period string."""
    return trunc(date, "month")


def period_start_date(period: ColumnOrName) -> Column:
    return concat(period, lit("-01")).cast("date")


def period_end_date(period: ColumnOrName) -> Column:
    return last_day(period_start_date(period))


def days_between_inclusive(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the number of days in a date range, including both endpoints."""
    return datediff(end_date, start_date) + 1


def format_korean_period(period: ColumnOrName) -> Column:
    """Format a period in Korean, e.g. '2024년 5월'."""
    return date_format(period_start_date(period), "yyyy'년 'M'월'")


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the Korean name for a weekday number (Monday = 0)."""
    return label_at_index(WEEKDAY_NAMES, column(weekday))


def is_weekend(date: ColumnOrName) -> Column:
    return F.weekday(date) >= SATURDAY


def matches_iso_date_format(text: ColumnOrName) -> Column:
    return column(text).rlike(ISO_DATE_PATTERN)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict 'yyyy-MM-dd' string. Return null unless it is a valid date in the years 1 to 9999."""
    return regexp_substr(column(text), lit("(?!0000)" + ISO_DATE_PATTERN)).try_cast(
        "date"
    )


def parse_raw_date(cell: ColumnOrName) -> Column:
    """Parse a raw cell as 'yyyyMMdd' or 'yyyyMM' (first day of the month), ignoring '-' and '/'."""
    return _parse_compact_date(translate(trim_whitespace(cell), "-/", ""))


def extract_date_from_file_name(file_name: ColumnOrName) -> Column:
    """Parse the first eight consecutive digits of a file name as a date, or return null if missing or invalid."""
    return _parse_compact_date(regexp_substr(column(file_name), lit("[0-9]{8}")))


def _parse_compact_date(text: Column) -> Column:
    digits = regexp_substr(text, lit(r"\A(?!0000)[0-9]{6}([0-9]{2})?\z"))
    return try_to_date(rpad(digits, 8, "01"), "yyyyMMdd")
