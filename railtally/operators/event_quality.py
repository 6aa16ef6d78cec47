"""Repairs and data quality checks for the monthly event calendars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    size,
    when,
)

from railtally.functions.columns import (
    content_digest,
    named,
    collect_sorted_list,
    present,
    with_computed_columns,
)
from railtally.functions.dates import (
    period_start_date,
    matches_iso_date_format,
    parse_iso_date,
    period_end_date,
)
from railtally.functions.text import format_template, null_to_empty, trim_whitespace
from railtally.operators.groups import (
    SLICE_COLUMN,
    gathered,
    slice_by_row_number,
    stacked,
    with_group_totals,
)
from railtally.operators.quality_reports import QualityReports
from railtally.sources.schemas import get_column_names
from railtally.vocabulary import FAIL, MONTH_KEYS, PASS, WARNING

VALID = "VALID"
INVALID = "INVALID"

ISSUES = (
    "empty_title",
    "bad_start",
    "unreal_date",
    "end_before_start",
    "repeat",
    "outside_month",
)

# The `with_validation_status` output columns that reports require.
REPORTED_COLUMNS = [*MONTH_KEYS, "row_no", "event_id", "issues", "validation_status"]

# Map each report list to the validation status of the rows it includes.
ID_LIST_STATUSES = {"invalid_ids": INVALID, "warning_ids": WARNING}
MESSAGE_LIST_STATUSES = {"errors": INVALID, "warnings": WARNING}


def with_parsed_event_fields(events: DataFrame) -> DataFrame:
    """Add the trimmed title, start_text and end_text, and the parsed start_day and end_day (null if invalid).

    A blank end date defaults to the start date.
    """
    start = trim_whitespace("start_date")
    end = trim_whitespace("end_date")
    text_columns = {
        "title": trim_whitespace("event_title"),
        "start_text": start,
        "end_text": when(end == "", start).otherwise(end),
    }
    date_columns = {
        "start_day": parse_iso_date("start_text"),
        "end_day": parse_iso_date("end_text"),
    }
    return with_computed_columns(
        with_computed_columns(events, text_columns), date_columns
    )


def with_validation_status(events: DataFrame, sliced: bool = True) -> DataFrame:
    """Add the `with_parsed_event_fields` columns, the list of issues and the validation_status.

    Duplicates and events outside their month get a warning status regardless of any other issues. Calendars
    parsed directly from responses are already co-located and need not be `sliced` and shuffled.
    """
    df = with_parsed_event_fields(events).withColumn("venue", trim_whitespace("place"))
    df = slice_by_row_number(df, "row_no") if sliced else df
    df = with_group_totals(
        df,
        [*MONTH_KEYS, "title", "start_text", "venue"],
        {"first_row_no": "row_no"},
        F.min,
    )

    start, end = col("start_day"), col("end_day")
    has_valid_dates = start.isNotNull() & end.isNotNull()
    checks = {
        "empty_title": col("title") == "",
        "bad_start": ~matches_iso_date_format("start_text"),
        "unreal_date": matches_iso_date_format("start_text")
        & matches_iso_date_format("end_text")
        & ~has_valid_dates,
        "end_before_start": end < start,
        "repeat": col("row_no") > col("first_row_no"),
        "outside_month": has_valid_dates
        & ((start > period_end_date("period")) | (end < period_start_date("period"))),
    }
    status = when(checks["repeat"] | checks["outside_month"], WARNING).when(
        size("issues") > 0, INVALID
    )
    return (
        df.withColumn(
            "issues", present(*[when(checks[issue], issue) for issue in ISSUES])
        )
        .withColumn("validation_status", status.otherwise(VALID))
        .drop("venue", "first_row_no", SLICE_COLUMN)
    )


def repair_and_validate(
    events: DataFrame, lines: DataFrame, sliced: bool = True
) -> DataFrame:
    """Fill blank end dates, resolve relative URLs, and add issues and validation_status."""
    url = trim_whitespace("detail_url")
    repairs = {
        "end_date": when(trim_whitespace("end_date") == "", col("end_text")).otherwise(
            col("end_date")
        ),
        "detail_url": coalesce(
            when(url.startswith("/"), concat(null_to_empty("portal_url"), url)),
            "detail_url",
        ),
    }
    validated_events = with_validation_status(events, sliced).join(
        lines.select("line_id", "portal_url"), "line_id", "left"
    )
    return validated_events.withColumns(repairs).select(
        *get_column_names("city_events"), "issues", "validation_status"
    )


def month_reports(validated_events: DataFrame, months: DataFrame) -> QualityReports:
    """Report row counts, status, ids and messages for each month in `months` or the `with_validation_status` output."""
    warning_count = count_if(_has_status(WARNING))
    invalid_count = count_if(_has_status(INVALID))
    metrics = (
        stacked(validated_events, months.select(*MONTH_KEYS))
        .groupBy(*MONTH_KEYS)
        .agg(
            when(invalid_count > 0, FAIL)
            .when(warning_count > 0, WARNING)
            .otherwise(PASS)
            .alias("status"),
            count("validation_status").alias("total_events"),
            count_if(_has_status(VALID)).alias("valid_events"),
            warning_count.alias("warning_events"),
            invalid_count.alias("invalid_events"),
            content_digest(
                "row_no", "event_id", "issues", where=~_has_status(VALID)
            ).alias("findings_digest"),
        )
    )
    message = format_template("{event_id}: {named}", named=array_join("issues", ", "))
    ids = {
        name: when(_has_status(status), array("event_id"))
        for name, status in ID_LIST_STATUSES.items()
    }
    messages = {
        name: when(_has_status(status), array(message))
        for name, status in MESSAGE_LIST_STATUSES.items()
    }
    findings = validated_events.where(~_has_status(VALID)).select(
        *MONTH_KEYS, col("row_no").alias("position"), *named(ids | messages)
    )
    return QualityReports(metrics, lambda _: findings)


def with_id_lists(reports: DataFrame, validated_events: DataFrame) -> DataFrame:
    """Add each month's invalid_ids and warning_ids from the `with_validation_status` output, ordered by row_no."""
    list_aggs = {
        name: collect_sorted_list("event_id", "row_no", where=_has_status(status))
        for name, status in ID_LIST_STATUSES.items()
    }
    id_lists = gathered(
        slice_by_row_number(validated_events.where(~_has_status(VALID)), "row_no"),
        MONTH_KEYS,
        {},
        list_aggs,
    )
    return reports.join(id_lists, MONTH_KEYS, "left").withColumns(
        {name: coalesce(name, array()) for name in list_aggs}
    )


def _has_status(status: str) -> Column:
    return col("validation_status") == status
