"""Jobs that audit the stored counts."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import anomalies, audits, delivered_files, rollups
from railtally.plans import inputs
from railtally.sources.formats import collect_periods
from railtally.sources.scratch import checkpointed
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS


def totals_reconciliation(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Reconcile each month's total with its daily, station and hourly summaries, accounting for excluded riders."""
    return audits.reconcile_counts(
        *Tables(spark, data_dir, period).read_all("hourly_counts", "stations")
    )


def unlisted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored names that match no official station, with the ridership excluded from station reports."""
    tables = Tables(spark, data_dir)
    return audits.find_unlisted_names(
        inputs.station_days(tables), tables.read("stations")
    )


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which an official station has no data."""
    tables = Tables(spark, data_dir)
    return audits.find_coverage_gaps(
        inputs.station_days(tables), tables.read("stations")
    )


def repeated_counts_audit(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Count each month's duplicate and conflicting rows, which all summaries include without deduplication."""
    return audits.summarize_duplicate_counts(
        Tables(spark, data_dir, period).read("hourly_counts")
    )


def load_timeliness(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Summarize each month's load latency to help decide when to run its report and whether to rerun it."""
    return audits.summarize_timeliness(
        Tables(spark, data_dir, period).read("hourly_counts")
    )


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which daily totals, surges and drops would change if the delivered months replaced the stored ones."""
    tables = Tables(spark, data_dir)
    files = checkpointed(
        delivered_files.select_monthly_files(tables.read("ridership_files"))
    )
    tables = tables.within(collect_periods(files))
    stored_days = checkpointed(inputs.line_days(tables))
    delivered_counts = inputs.delivered_counts(
        tables, files.join(stored_days, MONTH_KEYS, "left_semi")
    )
    return anomalies.find_revised_days(
        stored_days, rollups.line_days(delivered_counts), tables.read("public_holidays")
    )
