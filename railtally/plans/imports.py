"""Jobs that load raw files from a landing directory into the delivery tables.

Each line's files are stored under `<data_dir>/line_id=<n>/`. A file's arrival time is its modification
time, unless an ancestor directory specifies one, such as `at=20240905T101500`. Files are identified by
line, name and arrival time, so imports are idempotent regardless of the landing directory's location,
while a modified file is a new delivery. Source files are never changed. A file that fails to load is
reported without blocking the others and is retried on the next import.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    nvl2,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    substring_index,
    when,
    xxhash64,
)

from railtally.functions.dates import extract_date_from_file_name, partition_period
from railtally.operators import csv_records
from railtally.parallel import run_concurrently
from railtally.session import configure_session
from railtally.sources.outputs import Outputs
from railtally.sources.schemas import get_column_names
from railtally.sources.scratch import staged
from railtally.sources.store import VersionedStore, get_bucket_count
from railtally.sources.text_files import list_files, read_lines, read_whole_files
from railtally.vocabulary import MONTH_KEYS, UNDATED

RESPONSE_FILENAME_PATTERN = r"\A([0-9]{4}-(?:0[1-9]|1[0-2]))_(weather|events)\.json\z"
RESPONSE_TABLES = {"weather": "weather_responses", "events": "event_responses"}


def ridership_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV files under `<data_dir>/line_id=<n>/` into the ridership_files and ridership_rows tables.

    All files ending in .csv are loaded. Cell values and each record's cell count are preserved. Empty lines
    are skipped, and a file with no records gets a null header. Files that cannot be opened, are not UTF-8,
    have an unterminated quote or have no line_id are listed in unreadable_files.json instead. Returns the
    new files, each with its error, if any.
    """
    outputs = Outputs(configure_session(spark), output_dir)
    files_store = outputs.store("ridership_files.parquet")
    files = _list_deliveries(
        list_files(spark, [data_dir], ".csv"), "file_id", "received_at"
    )
    files = _filter_new_files([files_store], files, "file_id").withColumn(
        "period", partition_period(extract_date_from_file_name("file_name"))
    )
    lines = read_lines(files)
    records = csv_records.parse_raw_records(lines)
    quote_errors = records.where("cut_off").select(
        "path", lit("The file ends inside quotes")
    )
    files = _with_read_errors(files, lines.select("path", "error").union(quote_errors))
    files = staged(files.join(csv_records.headers(records), "path", "left"))

    def replace_rows(
        store: VersionedStore, df: DataFrame, columns: list[str], keys: list[str]
    ) -> None:
        store.replace(
            files.select(*keys, "file_id"),
            df.select(*dict.fromkeys([*columns, *MONTH_KEYS])),
        )

    readable = files.where("error IS NULL")
    unreadable = files.where("error IS NOT NULL")
    data_rows = records.where("row_no > 1").join(readable, "path")
    result_columns = [*get_column_names("ridership_files"), "error"]
    # Partition by file_id so that jobs scan only the records of the files they select.
    rows_store = outputs.store(
        "ridership_rows.parquet", buckets=get_bucket_count(spark), split_by=["file_id"]
    )
    run_concurrently(
        spark,
        partial(
            replace_rows,
            rows_store,
            data_rows,
            get_column_names("ridership_rows"),
            MONTH_KEYS,
        ),
        partial(
            replace_rows,
            outputs.store("unreadable_files.json"),
            unreadable,
            [*result_columns, "path"],
            ["period"],
        ),
    )
    # Register files last so that none is listed before its records exist and an interrupted import is retried.
    replace_rows(files_store, readable, get_column_names("ridership_files"), ["period"])
    return files.select(*result_columns)


def response_json_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new responses under `<data_dir>/line_id=<n>/` into the weather_responses and event_responses tables.

    File names encode the period and kind, e.g. 2024-06_weather.json or 2024-06_events.json. The text is
    stored verbatim, even if it is not valid JSON, except that a bare event list is wrapped in the portal's
    response envelope. An empty file gets a null body. Unreadable files are listed in
    unreadable_responses.json instead. Returns the new files, each with its error, if any.
    """
    outputs = Outputs(configure_session(spark), output_dir)
    text = col("text")
    stores = {
        kind: outputs.store(f"{table}.parquet")
        for kind, table in RESPONSE_TABLES.items()
    }
    period, kind = (
        nullif(regexp_extract("file_name", RESPONSE_FILENAME_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    deliveries = _list_deliveries(
        list_files(spark, [data_dir], ".json"), "response_id", "fetched_at"
    )
    deliveries = deliveries.withColumns(
        {"period": coalesce(period, lit(UNDATED)), "kind": kind}
    )
    # An empty file_name marks a directory that could not be listed.
    files = _filter_new_files(
        list(stores.values()),
        deliveries.where("kind IS NOT NULL OR file_name = ''"),
        "response_id",
    )
    file_contents = read_whole_files(files)
    files = staged(_with_read_errors(files, file_contents))
    is_bare_list = (col("kind") == "events") & text.startswith("[")
    body = when(is_bare_list, concat(lit('{"list":'), text, lit("}"))).otherwise(text)
    result_columns = ["kind", "response_id", *MONTH_KEYS, "fetched_at", "error"]

    def write_responses(kind: str) -> None:
        readable = files.where((col("kind") == kind) & col("error").isNull())
        responses = readable.join(
            file_contents.select("path", "text"), "path", "left"
        ).withColumn("body", body)
        stores[kind].replace(
            readable.select("period", "response_id"),
            responses.select(*get_column_names(RESPONSE_TABLES[kind])),
        )

    def write_error_report() -> None:
        unreadable = files.where("error IS NOT NULL").select(*result_columns, "path")
        outputs.store("unreadable_responses.json").replace(
            files.select("period", "response_id"), unreadable
        )

    run_concurrently(
        spark, write_error_report, *[partial(write_responses, kind) for kind in stores]
    )
    return files.select(*result_columns)


def _list_deliveries(
    manifest: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Return one row per delivery in a manifest, with its ID, line_id, file_name, arrival time, path, size and error."""
    line_id = regexp_substr("path", lit("(?<=/line_id=)-?[0-9]+(?=/)")).try_cast("long")
    file_name = substring_index("path", "/", -1)
    path_timestamp = regexp_substr("path", lit("(?<=/at=)[0-9]{8}T[0-9]{6}(?=/)"))
    formatted_timestamp = regexp_replace(
        path_timestamp, "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    arrival_time = nvl2(
        path_timestamp,
        formatted_timestamp.try_cast("timestamp_ntz"),
        col("modified_at").cast("timestamp_ntz"),
    )
    error = coalesce(
        "error",
        when(line_id.isNull(), "The file lies in no folder named line_id=<n>"),
        when(arrival_time.isNull(), "The file's folder names no real time"),
    )
    by_delivery = manifest.groupBy(
        line_id.alias("line_id"),
        file_name.alias("file_name"),
        arrival_time.alias(time_column),
    )
    deduplicated = by_delivery.agg(
        F.min(struct(error.alias("error"), "path", "size")).alias("best")
    )
    delivery_id = xxhash64("line_id", "file_name", time_column).alias(id_column)
    return deduplicated.select(
        delivery_id, "line_id", "file_name", time_column, "best.*"
    )


def _filter_new_files(
    stores: list[VersionedStore], files: DataFrame, id_column: str
) -> DataFrame:
    for store in filter(VersionedStore.exists, stores):
        files = files.join(store.read(), id_column, "left_anti")
    return staged(files)


def _with_read_errors(files: DataFrame, read_results: DataFrame) -> DataFrame:
    """Set each file's error to one of its read errors, unless it already has an error."""
    errors = (
        read_results.where("error IS NOT NULL")
        .groupBy("path")
        .agg(F.min("error").alias("read_error"))
    )
    return (
        files.join(errors, "path", "left")
        .withColumn("error", coalesce("error", "read_error"))
        .drop("read_error")
    )
