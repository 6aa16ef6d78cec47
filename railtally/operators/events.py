"""Parse portal responses into city event calendars and expand events into the days they cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    date_format,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    map_contains_key,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from railtally.functions.bodies import parse_event_items
from railtally.functions.columns import record
from railtally.functions.dates import (
    days_between_inclusive,
    period_start_date,
    period_end_date,
    to_period,
)
from railtally.functions.text import null_to_empty
from railtally.operators.event_quality import with_parsed_event_fields
from railtally.operators.response_pieces import (
    chunk_event_responses,
    filter_earliest_response,
)
from railtally.sources.schemas import get_column_names
from railtally.vocabulary import (
    FESTIVAL,
    HOLIDAY,
    LINE_DAY_KEYS,
    MONTH_KEYS,
    NO_EVENTS,
    OTHER_CATEGORY,
)

# Constant field values for calendar rows: public holidays first, then portal items.
HOLIDAY_PLACE = "전국"
HOLIDAY_DEPARTMENT = "법정공휴일"
HOLIDAY_SOURCE = "public_holidays"
ITEM_PLACE_SUFFIX = " 관내"
ITEM_DEPARTMENT = "시청 부서"
NOTICE_PATH = "/notice?eventSeq="


def ingest(responses: DataFrame, holidays: DataFrame, lines: DataFrame) -> DataFrame:
    """Build each month's calendar as city_events rows with a validation_status: holidays first, then portal items.

    Only the earliest response is used. If it failed, the calendar contains only holidays.
    """
    # One row per calendar month, so this is safe to broadcast.
    month_holidays = holidays.groupBy(to_period("holiday_date").alias("period")).agg(
        sort_array(collect_list(struct("holiday_date", "holiday_name"))).alias(
            "holidays"
        )
    )
    chunks = (
        filter_earliest_response(chunk_event_responses(responses))
        .join(lines, "line_id")
        .join(broadcast(month_holidays), "period", "left")
    )
    holiday_entries = coalesce(transform("holidays", _build_holiday_entry), array())
    is_first_chunk = col("piece") == 0
    item_entries = coalesce(
        transform(parse_event_items("body"), _build_item_entry), array()
    )
    entries = concat(
        when(is_first_chunk, holiday_entries).otherwise(array()), item_entries
    )
    row_offset = (
        when(is_first_chunk, 0)
        .otherwise(size(holiday_entries) + col("first_index"))
        .alias("before")
    )
    exploded = chunks.select(
        *MONTH_KEYS,
        "fetched_at",
        row_offset,
        posexplode(entries).alias("index", "entry")
    )
    numbered = exploded.selectExpr(
        *MONTH_KEYS,
        "before + index + 1 AS row_no",
        "entry.*",
        "fetched_at AS collected_at"
    )
    return numbered.select(*get_column_names("city_events"), "validation_status")


def find_failed_months(responses: DataFrame) -> DataFrame:
    """Return the months whose earliest response failed, with the error. Their calendars contain only holidays."""
    error = when(
        parse_event_items("body").isNull(),
        concat_ws(": ", lit("The response holds no list"), "error"),
    )
    earliest = F.min(struct("fetched_at", "response_id", error.alias("error"))).alias(
        "earliest"
    )
    months = (
        chunk_event_responses(responses)
        .where("piece = 0")
        .groupBy(*MONTH_KEYS)
        .agg(earliest)
    )
    return months.select(*MONTH_KEYS, "earliest.response_id", "earliest.error").dropna(
        subset="error"
    )


def filter_valid_listings(events: DataFrame) -> DataFrame:
    """Keep calendar rows with a non-empty title and a valid date range. Validation never marks these invalid."""
    return with_parsed_event_fields(events).where(
        (col("title") != "") & (col("start_day") <= col("end_day"))
    )


def explode_event_days(events: DataFrame) -> DataFrame:
    """Explode each listing into one row per service_date that it covers within its own period.

    This yields at most 31 rows per listing regardless of duration, and replaces a date range join
    with an equi-join on line and date.
    """
    first_day = greatest("start_day", period_start_date("period"))
    last_day = least("end_day", period_end_date("period"))
    service_date = explode(
        when(first_day <= last_day, sequence(first_day, last_day))
    ).alias("service_date")
    return filter_valid_listings(events).select(
        *MONTH_KEYS, "row_no", "event_title", "category", service_date
    )


def matching_events() -> Column:
    """Return an aggregate that concatenates a day's titles from `explode_event_days`, ordered by row_no."""
    titles = expr("listagg(event_title, ', ') WITHIN GROUP (ORDER BY row_no)")
    return coalesce(titles, lit(NO_EVENTS)).alias("matching_events")


def with_event_matches(days: DataFrame, events: DataFrame) -> DataFrame:
    """Add event_count, has_festival and matching_events (titles ordered by row_no) to each line day."""
    matches = (
        explode_event_days(events)
        .groupBy(*LINE_DAY_KEYS)
        .agg(
            count("*").alias("event_count"),
            bool_or(col("category") == FESTIVAL).alias("has_festival"),
            matching_events(),
        )
    )
    no_event_defaults = {
        "event_count": 0,
        "has_festival": False,
        "matching_events": NO_EVENTS,
    }
    return days.join(matches, LINE_DAY_KEYS, "left").fillna(no_event_defaults)


def compute_month_coverage(events: DataFrame, months: DataFrame) -> DataFrame:
    """Pair each distinct event with its line's overlapping `months`, flagging whether each calendar lists it.

    Join fan-out is bounded by the line's months, twelve per year, even if an event runs until 9999.
    """
    distinct_events = (
        filter_valid_listings(events)
        .groupBy("line_id", "title", "start_day", "end_day")
        .agg(collect_set("period").alias("filed_under"))
    )
    overlap_days = days_between_inclusive(
        greatest("start_day", period_start_date("period")),
        least("end_day", period_end_date("period")),
    )
    return (
        distinct_events.join(months, "line_id")
        .where(overlap_days > 0)
        .select(
            "line_id",
            col("title").alias("event_title"),
            col("start_day").alias("start_date"),
            col("end_day").alias("end_date"),
            "period",
            overlap_days.alias("overlap_days"),
            array_contains("filed_under", col("period")).alias("listed"),
        )
    )


def _build_holiday_entry(holiday: Column) -> Column:
    holiday_date = holiday["holiday_date"]
    return record(
        event_id=date_format(holiday_date, "'HOL_'yyyyMMdd"),
        event_title=holiday["holiday_name"],
        start_date=holiday_date.cast("string"),
        end_date=holiday_date.cast("string"),
        place=HOLIDAY_PLACE,
        department=HOLIDAY_DEPARTMENT,
        category=HOLIDAY,
        detail_url="",
        source_url=HOLIDAY_SOURCE,
        validation_status="VALIDATED",
    )


def _build_item_entry(item: Column, index: Column) -> Column:
    return record(
        event_id=format_string(
            "EVT_%s_%03d", translate("period", "-", ""), col("first_index") + index + 1
        ),
        event_title=null_to_empty(item["colTitle"]),
        start_date=null_to_empty(item["colSday"]),
        end_date=null_to_empty(item["colEday"]),
        place=concat("city", lit(ITEM_PLACE_SUFFIX)),
        department=ITEM_DEPARTMENT,
        category=when(
            map_contains_key(item, "colCate"), null_to_empty(item["colCate"])
        ).otherwise(OTHER_CATEGORY),
        detail_url=concat("portal_url", lit(NOTICE_PATH), null_to_empty(item["idx"])),
        source_url=col("portal_url"),
        validation_status="UNVALIDATED",
    )
