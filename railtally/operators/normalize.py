"""Unpivot the wide records of delivered files into long-format counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    lit,
    nvl2,
    size,
    when,
)

from railtally.functions.columns import with_computed_columns
from railtally.functions.dates import parse_raw_date, truncate_to_month, to_period
from railtally.functions.numbers import with_parsed_count
from railtally.functions.text import parse_direction
from railtally.operators.delivered_files import (
    rank_candidate_files,
    cell_at,
    join_file_records,
    with_layout,
)
from railtally.operators.station_names import resolve_names, with_station_names
from railtally.sources.scratch import staged
from railtally.vocabulary import ALIGHTING, MONTH_KEYS

SLOT_KEYS = ["line_id", "service_date", "station_name", "direction", "hour_of_day"]
COUNT_COLUMNS = [
    *MONTH_KEYS,
    "service_date",
    "station_name",
    "direction",
    "hour_of_day",
    "riders",
]

DataFrameTransform = Callable[[DataFrame], DataFrame]


def get_in_period_records(
    files: DataFrame, rows: DataFrame, files_staged: bool = False
) -> DataFrame:
    """Return the records of usable candidate files dated within their file's period, with the file's layout."""
    layouts = with_layout(files).where("usable").drop("header_cells")
    records = with_computed_columns(
        join_file_records(rows, layouts if files_staged else staged(layouts)),
        {
            "service_date": parse_raw_date(cell_at("date_position")),
            "raw_name": cell_at("station_position"),
        },
    )
    return records.where(
        truncate_to_month("service_date") == truncate_to_month("as_of_date")
    )


def to_long_counts(
    records: DataFrame,
    stations: DataFrame,
    name_lookup: DataFrame | None = None,
    repartition: DataFrameTransform | None = None,
) -> DataFrame:
    """Unpivot `get_in_period_records` to one row per record and hour column: `COUNT_COLUMNS`, loaded_at and file_id.

    No rows are aggregated or dropped. Counts from a file without a direction column default to alightings.
    A `build_name_lookup` result covering the records avoids resolving their names again. The optional
    `repartition` transform runs before the unpivot, as shuffling records is far cheaper than shuffling counts.
    """
    counts = _unpivot_hours(records, stations, name_lookup, repartition)
    return counts.select(
        *COUNT_COLUMNS, col("received_at").alias("loaded_at"), "file_id"
    )


def find_months_with_counts(records: DataFrame) -> DataFrame:
    """Return the months for which `to_long_counts` produces rows, without unpivoting."""
    return records.where(size("hour_columns") > 0).select(*MONTH_KEYS).distinct()


def unusable_files(files: DataFrame) -> DataFrame:
    """Return the candidate files whose header lacks required columns, with an error naming those columns."""
    missing_roles = [
        when(col(f"{role}_position").isNull(), role) for role in ("date", "station")
    ]
    error = format_string(
        "The header has no %s column", concat_ws(" and no ", *missing_roles)
    )
    unusable = with_layout(files).where("NOT usable")
    return unusable.select(
        *MONTH_KEYS, "file_id", "file_name", "header_cells", error.alias("error")
    )


def diff_redeliveries(
    files: DataFrame, rows: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the slots whose rider counts differ between a month's selected file and its second-ranked file."""
    top_files = rank_candidate_files(files, 2)
    file_pairs = top_files.join(
        top_files.where("delivery_rank = 2").select(*MONTH_KEYS),
        MONTH_KEYS,
        "left_semi",
    )
    slot_totals = (
        _unpivot_hours(get_in_period_records(file_pairs, rows), stations)
        .groupBy(*SLOT_KEYS)
        .agg(
            F.sum(when(col("delivery_rank") == 2, col("riders"))).alias("old_riders"),
            F.sum(when(col("delivery_rank") == 1, col("riders"))).alias("new_riders"),
        )
    )
    old_riders = col("old_riders")
    new_riders = col("new_riders")
    change_type = (
        when(old_riders.isNull(), "added")
        .when(new_riders.isNull(), "removed")
        .otherwise("changed")
    )
    return slot_totals.where(~old_riders.eqNullSafe(new_riders)).select(
        *SLOT_KEYS, change_type.alias("change_type"), old_riders, new_riders
    )


def summarize_date_formats(files: DataFrame, rows: DataFrame) -> DataFrame:
    raw_dates = (
        _select_cells_by_role(files, rows, "date", "raw_date")
        .groupBy("raw_date")
        .agg(count("*").alias("record_count"))
    )
    parsed_dates = raw_dates.withColumn("service_date", parse_raw_date("raw_date"))
    return parsed_dates.select(
        "raw_date",
        "service_date",
        to_period("service_date").alias("period"),
        "record_count",
    )


def summarize_count_formats(files: DataFrame, rows: DataFrame) -> DataFrame:
    layouts = with_layout(files).select(
        "file_id", col("hour_columns.position").alias("positions")
    )
    cells = rows.join(layouts, "file_id").select(
        "cells", explode("positions").alias("position")
    )
    raw_counts = cells.groupBy(cell_at("position").alias("raw_count")).agg(
        count("*").alias("cell_count")
    )
    return with_parsed_count(raw_counts, "raw_count").select(
        "raw_count", "outcome", "riders", "cell_count"
    )


def summarize_raw_station_names(
    files: DataFrame, rows: DataFrame, stations: DataFrame
) -> DataFrame:
    cells = _select_cells_by_role(files, rows, "station", "raw_name")
    raw_names = cells.groupBy("line_id", "raw_name").agg(
        count("*").alias("record_count")
    )
    return resolve_names(raw_names, stations).select(
        "line_id",
        "raw_name",
        "station_name",
        "listed",
        "station_code",
        "zone_name",
        "line_order",
        "record_count",
    )


def _select_cells_by_role(
    files: DataFrame, rows: DataFrame, role: str, output_column: str
) -> DataFrame:
    layouts = with_layout(files).select(
        "file_id", "line_id", col(f"{role}_position").alias("position")
    )
    records = rows.join(layouts.where("position IS NOT NULL"), "file_id")
    return records.select("line_id", cell_at("position").alias(output_column))


def _unpivot_hours(
    records: DataFrame,
    stations: DataFrame,
    name_lookup: DataFrame | None = None,
    repartition: DataFrameTransform | None = None,
) -> DataFrame:
    """Resolve the station name and direction once per record, then explode it into one row per hour column."""
    direction = nvl2(
        "direction_position",
        parse_direction(cell_at("direction_position")),
        lit(ALIGHTING),
    )
    resolved_records = with_station_names(records, stations, name_lookup).withColumn(
        "direction", direction
    )
    resolved_records = (
        repartition(resolved_records) if repartition else resolved_records
    )
    return with_parsed_count(
        resolved_records.select("*", inline("hour_columns")), cell_at("position")
    )
