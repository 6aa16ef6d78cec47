"""Jobs that process portal responses and monthly event calendars."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import event_quality, event_series, events
from railtally.parallel import run_concurrently
from railtally.plans import inputs
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import checkpointed
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS


def events_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Build each month's calendar from the public holidays and the portal's event list.

    Writes city_events.csv, and event_errors.json for the months whose response failed.
    """
    tables = Tables(spark, data_dir, period)
    responses = tables.read("event_responses")
    calendars = events.ingest(
        responses, tables.read("public_holidays"), tables.read("rail_lines")
    )
    outputs = Outputs(spark, output_dir, months=responses)
    written_events, _ = run_concurrently(
        spark,
        lambda: outputs.write("city_events.csv", calendars, ["row_no"]),
        lambda: outputs.write(
            "event_errors.json", events.find_failed_months(responses)
        ),
    )
    return written_events.drop("source_url", "collected_at", "validation_status")


def events_validate_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Fill in blank end dates, complete relative links and give each row a status. Writes city_events.csv."""
    tables = Tables(spark, data_dir, period)
    validated = checkpointed(
        event_quality.repair_and_validate(
            tables.read("city_events"), tables.read("rail_lines")
        )
    )
    Outputs(spark, output_dir, months=validated).write(
        "city_events.csv", validated.drop("issues"), ["row_no"]
    )
    return validated.select(
        *MONTH_KEYS, "row_no", "end_date", "detail_url", "issues", "validation_status"
    )


def events_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Grade each month's calendar. Writes the reports with their messages to events_validation.json."""
    tables = Tables(spark, data_dir, period)
    calendars = event_quality.with_validation_status(tables.read("city_events"))
    validated = checkpointed(calendars.select(*event_quality.REPORTED_COLUMNS))
    reports = event_quality.month_reports(
        validated, inputs.load_ridership_months(tables)
    ).settled()
    Outputs(spark, output_dir, reports.figures).write_files(
        {"events_validation.json": reports.documents()}
    )
    return event_quality.with_id_lists(reports.grades(), validated)


def event_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each event to the ridership months it overlaps to find calendars that omit it."""
    tables = Tables(spark, data_dir)
    return events.compute_month_coverage(
        tables.read("city_events"), inputs.load_ridership_months(tables)
    )


def event_series_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link listings of the same event (repeats, monthly relistings and extensions) into a series."""
    return event_series.link_series(Tables(spark, data_dir).read("city_events"))
