"""End-to-end pipeline from delivered source data to monthly reports for all rail lines."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    when,
)

from railtally.functions.columns import named
from railtally.functions.numbers import to_wide_decimal
from railtally.operators import (
    anomalies,
    delivered_files,
    documents,
    effects,
    event_quality,
    events,
    normalize,
    pages,
    ridership_quality,
    rollups,
    station_names,
    weather,
    weather_quality,
)
from railtally.operators.groups import stacked
from railtally.operators.quality_reports import QualityReports, context_documents
from railtally.operators.response_pieces import chunk_weather_responses
from railtally.parallel import run_concurrently
from railtally.plans import imports, inputs, publication, reports
from railtally.plans.publication import Report
from railtally.sources.outputs import Outputs
from railtally.sources.published import Scope
from railtally.sources.scratch import checkpointed, write_with_metrics, staged
from railtally.sources.store import VersionedStore
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS

# Output tables that must exist for a month to be considered complete.
REQUIRED_TABLES = ("hourly_counts.parquet", "report_data.json", "external_context.json")

REFERENCE_TABLES = ("stations", "rail_lines", "public_holidays")

# Lineage columns identifying the inputs that determine a month's outcome.
SOURCE_ID_COLUMNS = ["file_id", "weather_response_id", "event_response_id"]

# Output table for each quality report, keyed by external context section.
REPORT_TABLES = {
    "ridership_validation": "ridership_validation.json",
    "event_validation": "events_validation.json",
    "weather_validation": "weather_validation.json",
}

MAX_RIDERSHIP_TOTAL = 2**63 - 1


class PublishResult(NamedTuple):
    outcomes: DataFrame
    report: Report


def end_to_end_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    settings_dir: str | None = None,
    responses_dir: str | None = None,
) -> DataFrame:
    """Ingest raw CSV and JSON files and publish each month's charts, brief, narrative and page.

    The two import jobs load new files into the output directory, and all files imported there are used as input.
    Ties between a month's equally recent files are broken by the greatest file name. Reference tables and responses
    are read from `data_dir` unless `settings_dir` or `responses_dir` is set. An unreadable file or a failed month
    does not block the others. Returns each month's outcome and file name, plus the key metrics of completed months
    as read back from the output files.
    """
    settings = Tables(spark, settings_dir or data_dir, period)
    output_path = Outputs(spark, output_dir).folder
    reference_tables = dict(
        zip(REFERENCE_TABLES, settings.read_all(*REFERENCE_TABLES)),
        weather_codes=inputs.weather_codes(settings),
    )
    run_concurrently(
        spark,
        partial(imports.ridership_csv_import, spark, data_dir, output_path),
        partial(
            imports.response_json_import, spark, responses_dir or data_dir, output_path
        ),
    )

    tables = Tables(spark, output_path, period).replacing(**reference_tables)
    outcomes = staged(
        _publish(
            tables,
            output_path,
            _get_delivered_months(tables, "file_name"),
            with_texts=True,
        ).outcomes
    )
    completed_months = outcomes.where("outcome = 'done'")
    page_values = pages.shown(
        Outputs(spark, output_path, completed_months).read_lines("pages")
    ).join(tables.read("external_context"), MONTH_KEYS)
    return (
        outcomes.select(*MONTH_KEYS, "outcome", "file_name")
        .join(page_values, MONTH_KEYS, "left")
        .select(
            *[
                *MONTH_KEYS,
                "outcome",
                "file_name",
                "total_ridership",
                "daily_average_ridership",
                "top_station",
            ],
            *[
                "morning_peak_hour",
                "evening_peak_hour",
                "surge_count",
                "drop_count",
                "weather_summary.total_precipitation",
            ],
            *[*named(documents.statuses()), "chart_points", "executive_summary"],
        )
    )


def monthly_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    with_texts: bool = False,
) -> DataFrame:
    """Validate the delivered ridership, weather and event data, and publish each month's tables and documents.

    A month requires a usable ridership file and usable weather data; data quality findings are non-blocking.
    Reruns overwrite only the processed months. `with_texts` also renders each report's charts, brief,
    narrative and web page. If the output directory already contains any of these, they are always rendered
    so that none becomes stale. Returns one row of key metrics per report.
    """
    tables = Tables(spark, data_dir, period)
    report = _publish(
        tables,
        Outputs(spark, output_dir).folder,
        _get_delivered_months(tables),
        with_texts,
    ).report
    return documents.overview(report.report_data, report.external_context)


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods_per_step: int = 12,
    max_steps: int | None = None,
) -> DataFrame:
    """Backfill all incomplete months and return each month's outcome.

    Periods are processed in batches of `periods_per_step`. Each batch ends by committing its outcomes to
    the report_outcomes.parquet store, so an interruption loses at most one batch. The next run skips completed
    months unless their selected file or response has changed, and retries failed months whose inputs have
    changed. A month whose total ridership overflows a bigint is marked 'too_large'. `max_steps` limits the
    number of batches per run.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    outcome_store = outputs.store("report_outcomes.parquet")
    incomplete_months = _unfinished(
        _get_delivered_months(tables), outcome_store, outputs
    )
    pending_months, metrics = write_with_metrics(
        staged, incomplete_months, periods=collect_set("period")
    )
    periods = sorted(metrics["periods"])
    batches = [
        periods[start : start + periods_per_step]
        for start in range(0, len(periods), periods_per_step)
    ]
    if not batches and not outcome_store.exists():
        batches = [[]]
    for batch in batches[:max_steps]:
        months = pending_months.where(col("period").isin(batch))
        result = _publish(tables.within(batch), outputs.folder, months)
        outcome_store.replace(
            months.select(*MONTH_KEYS), result.outcomes.drop("file_name")
        )
    return outcome_store.read().select(
        *MONTH_KEYS, "outcome", "file_id", "fact_rows", "total_ridership"
    )


def _get_delivered_months(
    tables: Tables, tiebreaker_column: str = "file_id"
) -> DataFrame:
    """Return each month with any delivery, its selected file, `SOURCE_ID_COLUMNS` and any precheck failure reason."""
    files = delivered_files.with_layout(
        delivered_files.filter_candidate_files(tables.read("ridership_files"))
    )
    files = files.where(col("period") == tables.period) if tables.period else files
    file_columns = [
        *delivered_files.get_precedence_columns(tiebreaker_column),
        "file_id",
        "file_name",
        "header_cells",
        "usable",
    ]
    response_sort_key = struct("fetched_at", "response_id")
    weather_responses = chunk_weather_responses(tables.read("weather_responses"))
    deliveries = stacked(
        files.select(*MONTH_KEYS, struct(*dict.fromkeys(file_columns)).alias("file")),
        weather_responses.select(
            *MONTH_KEYS, when(weather.is_usable(), response_sort_key).alias("sky")
        ),
        tables.optional("event_responses").select(
            *MONTH_KEYS, response_sort_key.alias("portal")
        ),
    )
    months = deliveries.groupBy(*MONTH_KEYS).agg(
        F.max("file").alias("file"),
        F.min("sky")["response_id"].alias("weather_response_id"),
        F.min("portal")["response_id"].alias("event_response_id"),
    )
    failure_reason = (
        when(col("file").isNull(), "no_file")
        .when(col("weather_response_id").isNull(), "no_weather")
        .when(~col("file.usable"), "bad_header")
    )
    return months.select("*", "file.*", failure_reason.alias("obstacle")).drop(
        "file", "usable"
    )


def _unfinished(
    months: DataFrame, outcome_store: VersionedStore, outputs: Outputs
) -> DataFrame:
    """Return the months with no recorded outcome, changed inputs or missing output files."""
    if not outcome_store.exists():
        return months
    complete_periods = set.intersection(
        *[set(outputs.periods(table)) for table in REQUIRED_TABLES]
    )
    valid_outcomes = outcome_store.read().where(
        (col("outcome") != "done") | col("period").isin(sorted(complete_periods))
    )
    failure_reason = when(
        ~col("outcome").isin("done", "no_rows", "too_large"), col("outcome")
    )
    input_state = struct(*SOURCE_ID_COLUMNS, "obstacle").alias("basis")
    valid_outcomes = valid_outcomes.withColumn("obstacle", failure_reason).select(
        *MONTH_KEYS, input_state
    )
    return (
        months.select("*", input_state)
        .join(valid_outcomes, [*MONTH_KEYS, "basis"], "left_anti")
        .drop("basis")
    )


def _publish(
    tables: Tables,
    output_dir: str,
    delivered_months: DataFrame,
    with_texts: bool = False,
) -> PublishResult:
    """Write the tables for months from `_get_delivered_months`. Each stage reads the previous stage's output.

    A month still missing its ridership file or weather data keeps its published outputs. If the selected
    file is unusable, the month's report is removed, because falling back to an earlier file is not allowed.
    """
    spark = tables.spark
    should_process = expr("obstacle IS NULL OR obstacle = 'bad_header'")
    delivered_months, metrics = write_with_metrics(
        staged, delivered_months, files=count("file_id"), **Scope.extent(should_process)
    )
    if not metrics.pop("files") and tables.period:
        raise FileNotFoundError(
            f"No ridership file has been delivered for {tables.period}"
        )
    months = delivered_months.where(should_process)
    month_keys = months.select(*MONTH_KEYS)
    outputs = Outputs(spark, output_dir, Scope(month_keys, **metrics))
    rail_lines, holidays, weather_codes = *tables.read_all(
        "rail_lines", "public_holidays"
    ), inputs.weather_codes(tables)

    def ingest_weather() -> DataFrame:
        daily_weather = weather.ingest(
            tables.read("weather_responses").join(month_keys, MONTH_KEYS, "left_semi")
        )
        return outputs.write("weather_days.csv", daily_weather, ["row_no"])

    def ingest_events() -> DataFrame:
        responses = tables.optional("event_responses").join(
            month_keys, MONTH_KEYS, "left_semi"
        )
        validated_events = checkpointed(
            event_quality.repair_and_validate(
                events.ingest(responses, holidays, rail_lines), rail_lines, sliced=False
            )
        )
        outputs.publish("city_events.csv", validated_events.drop("issues"), ["row_no"])
        return validated_events

    (aggregates, overflow_months, file_reports), weather_days, city_events = (
        run_concurrently(
            spark,
            partial(_publish_ridership, tables, outputs, months),
            ingest_weather,
            ingest_events,
        )
    )

    def write_report_data() -> tuple[DataFrame, ...]:
        classified_days = anomalies.classify_days(aggregates.line_days, holidays)
        summary_tables = outputs.gathered(
            **reports.summarize(aggregates, tables.read("stations"))._asdict(),
            day_context=effects.day_context(
                classified_days, weather_days, weather_codes, city_events
            ),
        )
        report_data, _ = run_concurrently(
            spark,
            lambda: outputs.write(
                "report_data.json", documents.report_data(*summary_tables.values())
            ),
            partial(
                publication.write_summaries,
                outputs,
                summary_tables,
                gathered=True,
                read_back=False,
            ),
        )
        return report_data, *[summary_tables[name] for name in Report._fields[2:]]

    def write_external_context() -> DataFrame:
        quality_reports = {
            "ridership_validation": file_reports,
            "event_validation": event_quality.month_reports(city_events, month_keys),
            "weather_validation": weather_quality.month_reports(
                weather_days, month_keys
            ),
        }
        return _write_contexts(
            outputs,
            aggregates.line_days,
            weather.build_monthly_summary(weather_days, weather_codes, month_keys),
            quality_reports,
        )

    (report_data, *detail_tables), contexts = run_concurrently(
        spark, write_report_data, write_external_context
    )
    report = Report(report_data, contexts, *detail_tables)
    if with_texts or publication.has_rendered_outputs(outputs):
        report = report._replace(report_data=checkpointed(report_data))
        publication.render(outputs, report, report.digests())
    return PublishResult(
        _build_month_outcomes(delivered_months, aggregates.line_days, overflow_months),
        report,
    )


def _write_contexts(
    outputs: Outputs,
    reported_months: DataFrame,
    monthly_weather: DataFrame,
    quality_reports: dict[str, QualityReports],
) -> DataFrame:
    """Write the quality reports for all processed months and the external context for `reported_months`."""
    sections = {"weather_summary": monthly_weather} | {
        name: report.figures for name, report in quality_reports.items()
    }
    all_contexts = checkpointed(documents.nested(reported_months, **sections))
    quality_reports = {
        name: report._replace(figures=documents.section(all_contexts, name))
        for name, report in quality_reports.items()
    }
    contexts = all_contexts.where("listed").drop("listed")
    context_docs = context_documents(
        contexts,
        {
            name: report.findings(report.figures)
            for name, report in quality_reports.items()
        },
    )
    quality_docs = {
        REPORT_TABLES[name]: report.documents()
        for name, report in quality_reports.items()
    }
    outputs.write_files({"external_context.json": context_docs, **quality_docs})
    return contexts


def _build_month_outcomes(
    delivered_months: DataFrame, line_days: DataFrame, overflow_months: DataFrame
) -> DataFrame:
    agg_exprs = {
        "ending": lit("done"),
        "fact_rows": F.sum("row_count"),
        "total_ridership": F.sum("riders"),
    }
    month_results = stacked(
        line_days.groupBy(*MONTH_KEYS).agg(*named(agg_exprs)),
        overflow_months.withColumn("ending", lit("too_large")),
    )
    outcome = coalesce("obstacle", "ending", lit("no_rows")).alias("outcome")
    months = delivered_months.join(month_results, MONTH_KEYS, "left")
    return months.select(
        *MONTH_KEYS,
        *SOURCE_ID_COLUMNS,
        "fact_rows",
        "total_ridership",
        outcome,
        "file_name",
    )


def _publish_ridership(
    tables: Tables, outputs: Outputs, files: DataFrame
) -> tuple[rollups.Rollups, DataFrame, QualityReports]:
    """Write the hourly counts and return their rollups, the months that overflow and the quality reports.

    The record scan and station name resolution run once and are shared by all three results.
    """
    stations = tables.read("stations")
    raw_rows = inputs.load_file_rows(tables, files)
    in_period_records = normalize.get_in_period_records(
        files, raw_rows, files_staged=True
    )
    records_to_validate = ridership_quality.records_to_check(
        files, raw_rows, files_staged=True
    )
    name_lookup = station_names.build_name_lookup(
        stations, in_period_records, records_to_validate
    )

    def write_and_aggregate_counts() -> tuple[rollups.Rollups, DataFrame]:
        counts = normalize.to_long_counts(
            in_period_records, stations, name_lookup, outputs.clustered
        )
        counts, overflow_months = _write_counts(outputs, counts.drop("file_id"))
        return rollups.build_report_rollups(counts), overflow_months

    def validate_records() -> QualityReports:
        validated_records = staged(
            ridership_quality.checked_records(
                records_to_validate, stations, name_lookup
            )
        )
        return ridership_quality.file_reports(files, validated_records)

    count_results, file_reports = run_concurrently(
        tables.spark, write_and_aggregate_counts, validate_records
    )
    return *count_results, file_reports


def _write_counts(outputs: Outputs, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The written counts, and the months too large to add up, which are listed in count_errors.json instead.

    The riders of all months are added up during the write. Only if that sum comes near the limit can any one
    month exceed it, and only then are the months looked at. The counts must come `clustered`.
    """
    write = partial(outputs.write, "hourly_counts.parquet", gathered=True)
    written_counts, metrics = write_with_metrics(
        write, counts, riders=F.sum(col("riders").cast("double"))
    )
    overflow_months = outputs.scope.months.limit(0)
    has_overflow = False
    if (metrics["riders"] or 0) > MAX_RIDERSHIP_TOTAL / 2:
        monthly_totals = written_counts.groupBy(*MONTH_KEYS).agg(
            F.sum(to_wide_decimal("riders")).alias("total")
        )
        overflow_months, metrics = write_with_metrics(
            staged,
            monthly_totals.where(col("total") > MAX_RIDERSHIP_TOTAL).drop("total"),
            n=count("*"),
        )
        has_overflow = metrics["n"] > 0
    if has_overflow or outputs.periods("count_errors.json"):
        outputs.write(
            "count_errors.json",
            overflow_months.withColumn(
                "error", lit("The counts are too large to add up")
            ),
        )
    if has_overflow:
        written_counts = write(
            outputs.clustered(counts.join(overflow_months, MONTH_KEYS, "left_anti"))
        )
    return written_counts, overflow_months
