"""Load cached CSV files that may have been corrupted by manual edits or in transit."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, when

from railtally.operators import csv_records, stored_records
from railtally.parallel import run_concurrently
from railtally.session import configure_session
from railtally.sources import files
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import staged
from railtally.sources.store import get_current_folders
from railtally.sources.text_files import list_files, read_lines
from railtally.vocabulary import MONTH_KEYS

# Tables stored as CSV, mapped to their short source labels.
SOURCE_LABELS = {
    "weather_days": "weather",
    "city_events": "events",
    "daily_summary": "daily",
    "station_summary": "station",
    "hourly_summary": "hourly",
    "weekday_summary": "weekday",
    "day_context": "context",
}
# Overview columns for loaded records, mapped to their data type and candidate source columns.
OVERVIEW_COLUMNS = {
    "record_date": ("date", ["weather_date", "service_date"]),
    "precipitation_sum": ("double", ["precipitation_sum"]),
    "event_title": ("string", ["event_title"]),
    "total_count": ("long", ["total_count"]),
}


def stored_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the weather, event and summary CSV files into typed tables and quarantine malformed records.

    Each file is parsed using its own header. Valid records overwrite their months in `<table>.parquet`.
    Invalid records and unreadable files are written to the quarantine.parquet store with their source file,
    record number, raw text and rejection reason; the store is overwritten on every run. Returns one row per
    written record, with its outcome and selected values.
    """
    if not files.exists(spark, str(data_dir)):
        raise FileNotFoundError(f"There is no folder {data_dir}")
    outputs = Outputs(configure_session(spark), output_dir)
    table_paths = {
        table: path
        for table in SOURCE_LABELS
        if files.exists(spark, path := f"{data_dir}/{table}.csv")
    }
    manifest = list_files(
        spark,
        [
            folder
            for path in table_paths.values()
            for folder in get_current_folders(spark, path)
        ],
        ".csv",
    )
    lines = read_lines(manifest)
    table_cases = [
        when(col("path").startswith(files.qualify_path(spark, path)), table)
        for table, path in table_paths.items()
    ]
    table_name_expr = coalesce(*table_cases, lit(None).cast("string"))
    records = csv_records.parse_raw_records(lines, with_text=True).withColumn(
        "table", table_name_expr
    )
    records = stored_records.attach_headers(records)

    def load_table(table: str) -> tuple[DataFrame, DataFrame]:
        validated_records = staged(
            stored_records.judged(records.where(col("table") == table), table)
        )
        scoped_outputs = outputs.over(
            stored_records.get_record_months(validated_records)
        )
        loaded = scoped_outputs.write(
            f"{table}.parquet",
            stored_records.loaded(validated_records, table),
            ["source_file", "record_no"],
        )
        metadata_columns = {"table": lit(table), "outcome": lit(stored_records.LOADED)}
        return loaded.withColumns(metadata_columns), stored_records.rejected(
            validated_records
        )

    results = run_concurrently(
        spark, *[partial(load_table, table) for table in table_paths]
    )
    read_errors = (
        manifest.select("path", "error")
        .union(lines.where("text IS NULL").select("path", "error"))
        .dropna()
    )
    unreadable_files = stored_records.unreadable(
        read_errors.withColumn("table", table_name_expr)
    )
    quarantine_store = outputs.store("quarantine.parquet", ["source_file", "record_no"])
    quarantine_store.replace_all(
        reduce(DataFrame.union, [rejected for _, rejected in results], unreadable_files)
    )
    return reduce(
        DataFrame.union,
        map(
            _build_overview,
            [quarantine_store.read(), *(loaded for loaded, _ in results)],
        ),
    )


def _build_overview(rows: DataFrame) -> DataFrame:
    source_label = map_from_arrays(
        lit(list(SOURCE_LABELS)), lit(list(SOURCE_LABELS.values()))
    )[col("table")]
    value_columns = [
        coalesce(
            *[name for name in source_columns if name in rows.columns],
            lit(None).cast(data_type),
        ).alias(column)
        for column, (data_type, source_columns) in {
            "bad_column": ("string", ["bad_column"]),
            **OVERVIEW_COLUMNS,
        }.items()
    ]
    return rows.select(
        source_label.alias("source"),
        *MONTH_KEYS,
        "record_no",
        "outcome",
        *value_columns,
    )
