"""Publish reports and keep the published outputs in sync with their data.

A published month consists of its tables, two documents and the *rendered outputs* built from them: four charts, a
brief, a narrative and a page. Rendered outputs are always written together, by `render`. Their digest is committed
to editions.parquet last, so a month is only considered up to date once all of its outputs have been written.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, when, zeroifnull

from railtally.operators import (
    chart_images,
    charts,
    editions,
    pages,
    prose,
    supplied_narratives,
)
from railtally.operators.quality_reports import context_documents
from railtally.parallel import run_concurrently
from railtally.sources.outputs import Outputs
from railtally.sources.published import Scope
from railtally.sources.schemas import NARRATIVE_SECTIONS
from railtally.sources.scratch import checkpointed, write_with_metrics, staged
from railtally.sources.store import VersionedStore
from railtally.vocabulary import MONTH_KEYS

EDITIONS_TABLE = "editions.parquet"
RENDERED_OUTPUTS = ("pages", "charts", "report_narrative.json", "writer_brief.json")

# Sort key for each summary's rows within a month.
SORT_COLUMNS = {
    "daily_summary": "service_date",
    "station_summary": "station_rank",
    "hourly_summary": "hour_of_day",
    "weekday_summary": "weekday",
    "day_context": "service_date",
}


class Report(NamedTuple):
    """Input tables for rendering monthly reports. Quality reports include only their metrics, not their findings."""

    report_data: DataFrame
    external_context: DataFrame
    station_summary: DataFrame
    hourly_summary: DataFrame
    day_context: DataFrame

    def digests(self) -> DataFrame:
        return staged(editions.digests(**self._asdict()))

    def of_months(self, months: DataFrame) -> "Report":
        return Report(
            *[
                table.join(months, MONTH_KEYS, "left_semi").select(*table.columns)
                for table in self
            ]
        )

    def chart_points(self) -> DataFrame:
        weekday_summary = self.report_data.select(*MONTH_KEYS, inline("weekday_data"))
        return charts.chart_series(
            self.station_summary, self.hourly_summary, weekday_summary, self.day_context
        )


def write_summaries(
    outputs: Outputs,
    tables: Mapping[str, DataFrame],
    gathered: bool = False,
    read_back: bool = True,
) -> list[DataFrame | None]:
    """Write each summary as CSV and, if `read_back` is set, return the written tables."""
    write = outputs.write if read_back else outputs.publish
    write_tasks = [
        partial(write, f"{name}.csv", df, [SORT_COLUMNS[name]], gathered)
        for name, df in tables.items()
    ]
    return run_concurrently(outputs.spark, *write_tasks)


def write_report(
    outputs: Outputs, report: Report, findings: Mapping[str, DataFrame]
) -> Report:
    """Write a report's tables and documents so that it can be rendered later."""
    report_data, contexts, *detail_tables = report
    written_data, _, _ = run_concurrently(
        outputs.spark,
        lambda: checkpointed(outputs.write("report_data.json", report_data)),
        lambda: outputs.write_files(
            {"external_context.json": context_documents(contexts, findings)}
        ),
        partial(
            write_summaries,
            outputs,
            dict(zip(Report._fields[2:], detail_tables)),
            read_back=False,
        ),
    )
    return report._replace(report_data=written_data)


def has_rendered_outputs(outputs: Outputs) -> bool:
    return any(outputs.periods(name) for name in RENDERED_OUTPUTS)


def accepted_narratives(outputs: Outputs) -> VersionedStore:
    """Return the store of accepted writer-supplied narratives, each with the digest of the data it describes."""
    return outputs.store("accepted_narratives.json")


def render(outputs: Outputs, report: Report, digests: DataFrame) -> None:
    """Write each processed month's charts, brief, narrative and page, or remove them if it has no report.

    A month uses its accepted narrative while the digest matches, and otherwise falls back to the rule-based text.
    """
    spark = outputs.spark
    report_data = report.report_data.join(digests, MONTH_KEYS)

    def build_narratives() -> DataFrame:
        generated_narratives = prose.with_narrative(
            report_data, report.external_context
        )
        return checkpointed(
            supplied_narratives.with_accepted_texts(
                generated_narratives, _prune_stale_narratives(outputs, digests)
            )
        )

    reports_with_narratives, chart_marks, _ = run_concurrently(
        spark,
        build_narratives,
        lambda: checkpointed(chart_images.marks(report.chart_points())),
        lambda: outputs.publish(
            "writer_brief.json",
            prose.writer_brief(report_data, report.external_context),
        ),
    )

    def write_charts_and_pages() -> None:
        page_files = pages.report_pages(
            reports_with_narratives, chart_marks, *report[2:]
        )
        outputs.write_files(
            {
                "charts": chart_images.chart_files(chart_marks, digests),
                "pages": page_files,
            }
        )

    narratives = reports_with_narratives.select(*MONTH_KEYS, *NARRATIVE_SECTIONS)
    run_concurrently(
        spark,
        write_charts_and_pages,
        partial(outputs.publish, "report_narrative.json", narratives),
    )
    outputs.publish(EDITIONS_TABLE, digests)


def refresh_reports(
    outputs: Outputs,
    report: Report,
    findings: Mapping[str, DataFrame],
    period: str | None = None,
) -> DataFrame:
    """Publish new or changed months and remove published months that are no longer in `report`.

    If `period` is set, the report covers only that period. Returns line_id, period, action and, for changed months,
    previous_total (the total on the page before the refresh). Files of unchanged months keep their content.
    """
    current_digests = report.digests()
    editions_table = outputs.table(EDITIONS_TABLE)
    published_digests = (
        editions_table.read(current_digests)
        if editions_table.periods
        else current_digests.limit(0)
    )
    actions = editions.changes(
        current_digests,
        (
            published_digests.where(col("period") == period)
            if period
            else published_digests
        ),
    )
    is_changed = col("action") != editions.KEPT
    actions, metrics = write_with_metrics(staged, actions, **Scope.extent(is_changed))
    changed_outputs = outputs.over(
        Scope(actions.where(is_changed).select(*MONTH_KEYS), **metrics)
    )
    previous_totals = pages.shown(changed_outputs.read_lines("pages")).select(
        *MONTH_KEYS, col("total_ridership").alias("previous_total")
    )
    actions = staged(actions.join(previous_totals, MONTH_KEYS, "left"))

    if changed_outputs.scope.periods or not editions_table.periods:
        if editions_table.periods:
            # Invalidate the digests first so a rerun after an interruption reprocesses these months, whatever their data.
            stale_months = actions.where(is_changed & (col("action") != editions.ADDED))
            changed_outputs.publish(
                EDITIONS_TABLE,
                stale_months.select(
                    *MONTH_KEYS, lit(None).cast("string").alias("digest")
                ),
            )
        findings = {
            name: df.join(changed_outputs.scope.months, MONTH_KEYS, "left_semi")
            for name, df in findings.items()
        }
        report = write_report(
            changed_outputs, report.of_months(changed_outputs.scope.months), findings
        )
        render(
            changed_outputs,
            report,
            actions.where(is_changed).select(*MONTH_KEYS, "digest").dropna(),
        )
    return actions.drop("digest")


def with_published_state(outputs: Outputs, actions: DataFrame) -> DataFrame:
    """Add each month's published total, chart point count and supplied summary to the result of `refresh_reports`."""
    outputs = outputs.over(actions)
    point_counts = (
        chart_images.drawn(outputs.read_lines("charts"))
        .groupBy(*MONTH_KEYS)
        .agg(F.sum("point_count").alias("drawn"))
    )
    months = actions.join(
        pages.shown(outputs.read_lines("pages")), MONTH_KEYS, "left"
    ).join(point_counts, MONTH_KEYS, "left")
    unchanged_total = when(col("action") == editions.KEPT, col("total_ridership"))
    return months.select(
        *MONTH_KEYS,
        "action",
        coalesce("previous_total", unchanged_total).alias("previous_total"),
        "total_ridership",
        zeroifnull("drawn").alias("chart_points"),
        when(col("supplied"), col("executive_summary")).alias("supplied_summary"),
    )


def _prune_stale_narratives(outputs: Outputs, digests: DataFrame) -> DataFrame | None:
    """Delete accepted narratives of processed months whose digest has changed or is missing, and return the rest."""
    store = accepted_narratives(outputs)
    if not store.exists():
        return None
    narratives = store.read(outputs.scope.periods).join(
        outputs.scope.months, MONTH_KEYS, "left_semi"
    )
    stale_months = narratives.join(
        digests, [*MONTH_KEYS, "digest"], "left_anti"
    ).select(*MONTH_KEYS)
    stale_months, metrics = write_with_metrics(staged, stale_months, months=count("*"))
    if metrics["months"]:
        store.replace(stale_months, narratives.limit(0))
    return store.read(outputs.scope.periods)
