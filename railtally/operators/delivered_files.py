"""Metadata derived from the names and headers of delivered ridership files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    desc,
    get,
    lit,
    map_from_entries,
    posexplode,
    regexp_substr,
    transform,
    when,
)

from railtally.functions.columns import (
    ColumnOrName,
    column,
    record,
    with_computed_columns,
)
from railtally.functions.dates import extract_date_from_file_name, to_period
from railtally.functions.text import null_to_empty, remove_spaces
from railtally.operators.groups import top_n_per_group
from railtally.vocabulary import MONTH_KEYS

# Header keywords that identify the date, station and direction columns. A cell gets the first matching role.
ROLE_KEYWORDS = {
    "date": ("일자", "날짜", "사용일"),
    "station": ("역명",),
    "direction": ("구분", "승하차"),
}


def with_file_dates(files: DataFrame) -> DataFrame:
    """Add as_of_date and period from the file name, and flag whether the file is a candidate for its month."""
    dated_files = files.withColumn(
        "as_of_date", extract_date_from_file_name("file_name")
    )
    is_candidate = col("as_of_date").isNotNull() & col("file_name").endswith(".csv")
    return dated_files.withColumns(
        {"period": to_period("as_of_date"), "candidate": is_candidate}
    )


def filter_candidate_files(files: DataFrame) -> DataFrame:
    return with_file_dates(files).where("candidate").drop("candidate")


def get_precedence_columns(tiebreaker: str = "file_id") -> list[str]:
    """Return the columns that rank a month's files when sorted in descending order.

    The latest as-of date takes precedence, so a late-arriving partial extract never replaces the full month,
    while a correction with the same date does.
    """
    return ["as_of_date", "received_at", tiebreaker]


def rank_candidate_files(files: DataFrame, limit: int) -> DataFrame:
    """Return each month's top `limit` candidates by `get_precedence_columns`, with their delivery_rank."""
    return top_n_per_group(
        filter_candidate_files(files),
        MONTH_KEYS,
        [desc(name) for name in get_precedence_columns()],
        limit,
        "delivery_rank",
    )


def join_file_records(
    rows: DataFrame, files: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ridership_rows to a `staged` files table. If partitioned by file, only matching partitions are read.

    Dynamic partition pruning requires a filter on the other side of the join, so an always-true one is added.
    """
    return rows.join(files.where(col("file_id") >= -(2**63)), "file_id", how)


def select_monthly_files(files: DataFrame, period: str | None = None) -> DataFrame:
    """Return the top-ranked file for each month, optionally restricted to one period."""
    selected_files = rank_candidate_files(files, 1).drop("delivery_rank")
    return selected_files.where(col("period") == period) if period else selected_files


def summarize_file_selection(files: DataFrame) -> DataFrame:
    selected_files = select_monthly_files(files).select(
        "file_id", lit(True).alias("chosen")
    )
    flagged_files = (
        with_file_dates(files)
        .join(selected_files, "file_id", "left")
        .fillna({"chosen": False})
    )
    return flagged_files.select(
        "file_id", "line_id", "as_of_date", "period", "candidate", "chosen"
    )


def mentions(header_cell: Column, role: str) -> Column:
    return remove_spaces(header_cell).rlike("|".join(ROLE_KEYWORDS[role]))


def with_layout(files: DataFrame) -> DataFrame:
    """Add the column layout inferred from each file's header.

    date_position, station_position and direction_position hold the 1-based position of the last matching
    header cell, or null if none matches. hour_columns lists the position and hour_of_day of every other
    cell containing a digit. A file is usable if it has a date and a station column.
    """

    def infer_role(cell: Column) -> Column:
        return coalesce(*[when(mentions(cell, role), role) for role in ROLE_KEYWORDS])

    def find_last_position(role: str) -> Column:
        return array_max(
            transform(
                "cell_roles",
                lambda cell_role, index: when(cell_role == role, index + 1),
            )
        )

    def parse_hour_column(cell: Column, index: Column) -> Column:
        hour = regexp_substr(cell, lit("[0-9]{1,2}")).cast("int")
        is_role_column = coalesce((index + 1).isin(*map(col, positions)), lit(False))
        return when(
            hour.isNotNull() & ~is_role_column,
            record(position=index + 1, hour_of_day=hour),
        )

    positions = {f"{role}_position": find_last_position(role) for role in ROLE_KEYWORDS}
    files = with_computed_columns(
        files, {"cell_roles": transform("header_cells", infer_role)}
    )
    files = with_computed_columns(files, positions).drop("cell_roles")
    files = with_computed_columns(
        files,
        {"hour_columns": array_compact(transform("header_cells", parse_hour_column))},
    )
    return files.withColumn(
        "usable", col("date_position").isNotNull() & col("station_position").isNotNull()
    )


def classify_header_roles(files: DataFrame) -> DataFrame:
    cells = with_layout(files).select(
        "*", posexplode("header_cells").alias("index", "header_cell")
    )
    position = col("index") + 1
    hour = map_from_entries("hour_columns")[position]
    role_exprs = [
        when(position == col(f"{role}_position"), role) for role in ROLE_KEYWORDS
    ]
    return cells.select(
        "file_id",
        position.alias("position"),
        "header_cell",
        coalesce(
            *role_exprs, when(hour.isNotNull(), "hour").otherwise("ignored")
        ).alias("role"),
        hour.alias("hour_of_day"),
        "usable",
    )


def cell_at(position: ColumnOrName) -> Column:
    """Return a record's cell at a 1-based position, or '' if it is null or the record is too short."""
    return null_to_empty(get("cells", column(position) - 1))
