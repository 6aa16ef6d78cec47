"""Jobs that build report data, charts, narratives and pages.

Jobs read the stored counts or, with `from_summaries`, the tables and documents that an
earlier run wrote to the input directory.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import (
    chart_images,
    charts,
    delivered_files,
    documents,
    event_quality,
    pages,
    prose,
    ridership_quality,
    rollups,
    stations,
    summaries,
    supplied_narratives,
    weather,
    weather_quality,
)
from railtally.operators.quality_reports import context_documents
from railtally.parallel import run_concurrently
from railtally.plans import inputs, publication
from railtally.plans.publication import Report
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import checkpointed, staged
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS

# Data quality findings, keyed by external context section name.
Findings = dict[str, DataFrame]


class Summaries(NamedTuple):
    daily_summary: DataFrame
    station_summary: DataFrame
    hourly_summary: DataFrame
    weekday_summary: DataFrame


def summarize(aggregates: rollups.Rollups, stations_df: DataFrame) -> Summaries:
    """Build the four summary tables from rollups computed in a single pass over the counts."""
    return Summaries(
        summaries.daily_summary(aggregates.line_days),
        stations.station_summary(
            stations.rank_stations(aggregates.station_months, stations_df)
        ),
        summaries.hourly_summary(aggregates.hour_months),
        summaries.weekday_summary(aggregates.line_days),
    )


def build_report(tables: Tables) -> tuple[Report, Findings]:
    """Build the report and quality findings for every month with stored counts, without publishing them."""
    daily_summary, station_summary, hourly_summary, weekday_summary = _build_summaries(
        tables
    )

    def build_report_tables() -> list[DataFrame]:
        detail_tables = (
            station_summary,
            hourly_summary,
            inputs.day_context(tables, daily_summary),
        )
        detail_tables = run_concurrently(
            tables.spark, *[partial(checkpointed, table) for table in detail_tables]
        )
        return [
            checkpointed(
                documents.report_data(
                    daily_summary, *detail_tables[:2], weekday_summary, detail_tables[2]
                )
            ),
            *detail_tables,
        ]

    build_context = partial(
        _build_external_context, tables, summaries.get_distinct_months(daily_summary)
    )
    (report_df, *detail_tables), (contexts, findings) = run_concurrently(
        tables.spark, build_report_tables, build_context
    )
    return Report(report_df, contexts, *detail_tables), findings


def chart_series(
    spark: SparkSession,
    data_dir: str,
    period: str | None = None,
    from_summaries: bool = False,
) -> DataFrame:
    """Return the data points, highlights and axis limits for the station, hourly, weekday and daily charts."""
    tables = Tables(spark, data_dir, period)
    daily_summary, *other_summaries = (
        tables.read_all(*Summaries._fields)
        if from_summaries
        else _build_summaries(tables)
    )
    return charts.chart_series(
        *other_summaries,
        weather.with_rain(daily_summary, tables.optional("weather_days"))
    )


def report_chart_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    from_summaries: bool = False,
) -> DataFrame:
    """Render each month's station, hourly, weekday and daily charts as SVG files under charts/.

    Charts are rendered from stored summaries, which are written first unless `from_summaries` is set. Returns
    each chart's path relative to the output directory and its data point count.
    """
    tables = Tables(spark, data_dir, period)
    outputs = Outputs(spark, output_dir)
    if from_summaries:
        daily_summary, *other_summaries = tables.read_all(*Summaries._fields)
        outputs = outputs.over(daily_summary)
    else:
        summary_tables = _build_summaries(tables)
        outputs = outputs.over(summary_tables.daily_summary)
        daily_summary, *other_summaries = publication.write_summaries(
            outputs, summary_tables._asdict()
        )
    points = charts.chart_series(
        *other_summaries,
        weather.with_rain(daily_summary, tables.optional("weather_days"))
    )
    outputs.write_files(
        {"charts": chart_images.chart_files(checkpointed(chart_images.marks(points)))}
    )
    return chart_images.drawn(outputs.read_lines("charts"))


def report_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Gather the figures of each stored month into one nested document. Writes report_data.json."""
    tables = Tables(spark, data_dir, period)
    report_df = _build_report_data(tables, _build_summaries(tables))
    return (
        Outputs(spark, output_dir)
        .write("report_data.json", report_df)
        .drop("report_date")
    )


def external_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Gather each stored month's weather summary and quality reports into one document. Writes external_context.json.

    The ridership report is null for a month without a delivered file. The written reports have all their
    messages; the returned ones have their status and counts.
    """
    tables = Tables(spark, data_dir, period)
    contexts, findings = _build_external_context(
        tables, inputs.load_ridership_months(tables)
    )
    Outputs(spark, output_dir, contexts).write_files(
        {"external_context.json": context_documents(contexts, findings)}
    )
    return contexts


def narrative_facts(
    spark: SparkSession,
    data_dir: str,
    period: str | None = None,
    from_summaries: bool = False,
) -> DataFrame:
    """Extract each month's narrative facts: top and bottom stations, peak hours, rainy-day drops and event surges."""
    tables = Tables(spark, data_dir, period)
    report_df = (
        tables.read("report_data")
        if from_summaries
        else _build_report_data(tables, _build_summaries(tables))
    )
    return documents.narrative_facts(report_df)


def report_narrative(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    from_summaries: bool = False,
) -> DataFrame:
    """Word each month's report by rule, in eight Korean sections. Writes report_narrative.json."""
    narratives = prose.narrative(
        *_get_documents(Tables(spark, data_dir, period), from_summaries)
    )
    return Outputs(spark, output_dir).write("report_narrative.json", narratives)


def report_writer_brief(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    from_summaries: bool = False,
) -> DataFrame:
    """Lay out each month's facts as a Markdown brief for whoever words the report. Writes writer_brief.json."""
    briefs = prose.writer_brief(
        *_get_documents(Tables(spark, data_dir, period), from_summaries)
    )
    return Outputs(spark, output_dir).write("writer_brief.json", briefs)


def report_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    from_summaries: bool = False,
) -> DataFrame:
    """Render each month's metrics, four charts, quality reports and narrative as a web page under pages/.

    Also writes the month's chart files, brief and narrative. An accepted narrative is retained if the report data
    is unchanged. Returns each page's path relative to the output directory and the values it displays.
    """
    outputs, report, digests = _ensure_report_written(
        Tables(spark, data_dir, period), output_dir, from_summaries
    )
    publication.render(outputs, report, digests)
    return pages.shown(outputs.read_lines("pages"))


def supplied_narrative_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    from_summaries: bool = False,
    narratives_dir: str | None = None,
) -> DataFrame:
    """Check the narratives in supplied_narratives.json, and publish each valid one on its month's page.

    Valid ones go to the store accepted_narratives.json, and stay on the page until the month's figures change.
    Months without one get the rule-based text. Rejected narratives are listed, with the reason, in
    rejected_narratives.json. Returns each month's outcome, and the opening texts of the pages that carry a
    narrative supplied now, as they stand in the written files.
    """
    outputs, report, digests = _ensure_report_written(
        Tables(spark, data_dir, period), output_dir, from_summaries
    )
    submissions = Tables(spark, narratives_dir or data_dir, period).optional(
        "supplied_narratives"
    )
    validation_results = checkpointed(supplied_narratives.judged(submissions, digests))
    valid_narratives = supplied_narratives.accepted(validation_results)
    filed_narratives = supplied_narratives.filed(validation_results)
    run_concurrently(
        spark,
        partial(
            outputs.over(filed_narratives).publish,
            "rejected_narratives.json",
            supplied_narratives.rejections(filed_narratives),
        ),
        partial(
            publication.accepted_narratives(outputs).replace,
            valid_narratives.select(*MONTH_KEYS),
            valid_narratives,
        ),
    )
    publication.render(outputs, report, digests)
    return supplied_narratives.outcomes(
        validation_results, pages.shown(outputs.read_lines("pages"))
    )


def published_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Sync the reports in the output directory with the stored counts, weather, events and deliveries.

    A month is 'added' if it was not yet published, 'renewed' if its report has changed, 'withdrawn' if it no longer
    has counts, and otherwise 'kept' unchanged, including its report date and supplied narrative. Returns each
    month's action, previous and current totals, chart point count and supplied summary, if any.
    """
    outputs = Outputs(spark, output_dir)
    actions = publication.refresh_reports(
        outputs, *build_report(Tables(spark, data_dir, period)), period
    )
    return publication.with_published_state(outputs, actions)


def _ensure_report_written(
    tables: Tables, output_dir: str | None, from_summaries: bool
) -> tuple[Outputs, Report, DataFrame]:
    """Load the stored report, or build and write it, so pages are always rendered from the two stored documents."""
    report, findings = (
        (_load_stored_report(tables), {}) if from_summaries else build_report(tables)
    )
    digests = report.digests()
    outputs = Outputs(tables.spark, output_dir, digests)
    if not from_summaries:
        report = publication.write_report(outputs, report, findings)
        output_tables = Tables(tables.spark, outputs.folder)
        contexts = output_tables.within(outputs.scope.periods).read("external_context")
        report = report._replace(external_context=checkpointed(contexts))
    return outputs, report, digests


def _load_stored_report(tables: Tables) -> Report:
    """Load a report from an earlier run, checkpointed so its many small files are parsed once for all render steps."""

    def read_and_checkpoint(name: str) -> DataFrame:
        return checkpointed(tables.read(name))

    return Report(
        *run_concurrently(
            tables.spark,
            *[partial(read_and_checkpoint, name) for name in Report._fields]
        )
    )


def _build_external_context(
    tables: Tables, months: DataFrame
) -> tuple[DataFrame, Findings]:
    weather_days = tables.optional("weather_days")
    months = staged(months)
    files = delivered_files.select_monthly_files(
        tables.optional("ridership_files")
    ).join(months, MONTH_KEYS, "left_semi")

    def validate_files() -> DataFrame:
        records = ridership_quality.records_to_check(
            files, tables.optional("ridership_rows")
        )
        return staged(
            ridership_quality.checked_records(records, tables.read("stations"))
        )

    validated_events = event_quality.with_validation_status(
        tables.optional("city_events")
    ).select(*event_quality.REPORTED_COLUMNS)
    validated_records, validated_events = run_concurrently(
        tables.spark, validate_files, partial(checkpointed, validated_events)
    )
    quality_reports = {
        "ridership_validation": ridership_quality.file_reports(
            files, validated_records
        ),
        "event_validation": event_quality.month_reports(validated_events, months),
        "weather_validation": weather_quality.month_reports(weather_days, months),
    }
    sections = {name: report.figures for name, report in quality_reports.items()}
    monthly_weather = weather.build_monthly_summary(
        weather_days, inputs.weather_codes(tables), months
    )
    contexts = checkpointed(
        documents.external_context(months, weather_summary=monthly_weather, **sections)
    )
    return contexts, {
        name: report.findings(documents.section(contexts, name))
        for name, report in quality_reports.items()
    }


def _build_summaries(tables: Tables) -> Summaries:
    return summarize(
        rollups.build_report_rollups(tables.read("hourly_counts")),
        tables.read("stations"),
    )


def _build_report_data(tables: Tables, summary_tables: Summaries) -> DataFrame:
    return documents.report_data(
        *summary_tables, inputs.day_context(tables, summary_tables.daily_summary)
    )


def _build_weather_context(tables: Tables, summary_tables: Summaries) -> DataFrame:
    """Build an external context with only the weather summary, which is all that narratives and briefs need."""
    months = summaries.get_distinct_months(summary_tables.daily_summary)
    monthly_weather = weather.build_monthly_summary(
        tables.optional("weather_days"), inputs.weather_codes(tables), months
    )
    return documents.external_context(months, weather_summary=monthly_weather)


def _get_documents(tables: Tables, from_summaries: bool) -> tuple[DataFrame, DataFrame]:
    if from_summaries:
        return tables.read("report_data"), tables.optional("external_context")
    summary_tables = _build_summaries(tables)
    return _build_report_data(tables, summary_tables), _build_weather_context(
        tables, summary_tables
    )
