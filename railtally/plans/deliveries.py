"""Jobs that select, parse and validate delivered ridership files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtally.operators import (
    delivered_files,
    name_suggestions,
    normalize,
    ridership_quality,
    rollups,
    summaries,
)
from railtally.parallel import run_concurrently
from railtally.plans import inputs
from railtally.sources.outputs import Outputs
from railtally.sources.published import Scope
from railtally.sources.scratch import write_with_metrics, staged
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS


def ridership_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered file's date from its name and flag the file selected for each line and month."""
    return delivered_files.summarize_file_selection(
        Tables(spark, data_dir).read("ridership_files")
    )


def ridership_header_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each header cell as a date, station, direction, hour or unused column."""
    return delivered_files.classify_header_roles(
        Tables(spark, data_dir).read("ridership_files")
    )


def ridership_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw date string with its parsed value and frequency."""
    tables = Tables(spark, data_dir)
    return normalize.summarize_date_formats(
        tables.read("ridership_files"), tables.read("ridership_rows")
    )


def ridership_count_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw count string with its parsed value to show which are zeroed or truncated."""
    tables = Tables(spark, data_dir)
    return normalize.summarize_count_formats(
        tables.read("ridership_files"), tables.read("ridership_rows")
    )


def station_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw station name with the official station it resolves to."""
    tables = Tables(spark, data_dir)
    return normalize.summarize_raw_station_names(
        *tables.read_all("ridership_files", "ridership_rows", "stations")
    )


def station_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended station for misspelled or mismatched names so that deliveries can be corrected."""
    resolved = station_name_resolution(spark, data_dir)
    return name_suggestions.suggest_names(
        resolved, Tables(spark, data_dir).read("stations")
    )


def ridership_normalize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Unpivot each month's selected file into long-format counts by date, station, direction and hour.

    Writes hourly_counts.parquet and daily_summary.csv. Selected files whose header yields no counts
    are listed in unusable_files.json.
    """
    tables = Tables(spark, data_dir, period)
    selected_files = delivered_files.select_monthly_files(
        tables.read("ridership_files"), period
    )
    files, scope_metrics = write_with_metrics(staged, selected_files, **Scope.extent())
    outputs = Outputs(
        spark, output_dir, Scope(files.select(*MONTH_KEYS), **scope_metrics)
    )
    counts, _ = run_concurrently(
        spark,
        lambda: outputs.write(
            "hourly_counts.parquet",
            outputs.clustered(inputs.delivered_counts(tables, files)),
            gathered=True,
        ),
        lambda: outputs.write("unusable_files.json", normalize.unusable_files(files)),
    )
    outputs.write(
        "daily_summary.csv",
        summaries.daily_summary(rollups.line_days(counts)),
        ["service_date"],
    )
    return counts.select(*normalize.COUNT_COLUMNS)


def ridership_row_issues(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """List invalid dates, out-of-period dates, unlisted stations and negative values in the selected files."""
    tables = Tables(spark, data_dir, period)
    files = delivered_files.select_monthly_files(tables.read("ridership_files"), period)
    return ridership_quality.row_issues(inputs.checked_records(tables, files))


def ridership_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    file_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Grade each chosen file by its findings. Writes the reports with their messages to ridership_validation.json.

    With `file_ids` the choice is among those files alone, which lets a displaced one be checked too.
    """
    tables = Tables(spark, data_dir, period)
    files = tables.read("ridership_files")
    files = delivered_files.select_monthly_files(
        files.where(col("file_id").isin(*file_ids)) if file_ids else files, period
    )
    reports = ridership_quality.file_reports(
        files, staged(inputs.checked_records(tables, files))
    ).settled()
    Outputs(spark, output_dir, reports.figures).write_files(
        {"ridership_validation.json": reports.documents()}
    )
    return reports.grades().drop("file_error")


def ridership_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which counts a corrected or completed file added, removed or changed."""
    tables = Tables(spark, data_dir)
    return normalize.diff_redeliveries(
        *tables.read_all("ridership_files", "ridership_rows", "stations")
    )
