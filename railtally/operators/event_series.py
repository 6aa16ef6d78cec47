"""Link the duplicates, relistings and extensions of an event into series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_substr,
    struct,
)

from railtally.functions.text import trim_whitespace
from railtally.operators.components import find_connected_components
from railtally.operators.events import filter_valid_listings
from railtally.sources.scratch import checkpointed
from railtally.vocabulary import MONTH_KEYS

NOTICE_NUMBER_PATTERN = r"(?<=eventSeq=)[0-9]+\z"
TITLE_START_KEYS = ["line_id", "title", "start_day"]


def link_series(events: DataFrame) -> DataFrame:
    """Return each listing with the first listing, listing count and date range of its series.

    Listings are linked if they share a notice number, or have the same title and overlapping dates. To avoid
    pairwise comparisons, a gaps-and-islands pass merges each title's overlapping listings into runs. Only
    notices that appear in several runs become edges, leaving a much smaller graph for connected components.
    """
    notice = regexp_substr(
        trim_whitespace("detail_url"), lit(NOTICE_NUMBER_PATTERN)
    ).alias("notice")
    listings = filter_valid_listings(events).select(
        *MONTH_KEYS, "row_no", "title", "start_day", "end_day", notice
    )
    listings = checkpointed(
        listings.join(_group_overlapping_listings(listings), TITLE_START_KEYS)
    )

    components = find_connected_components(
        _build_notice_edges(listings)
    ).withColumnRenamed("node", "run")
    members = listings.join(components, "run", "left").withColumn(
        "series", coalesce("root", "run")
    )
    series_stats = members.groupBy("series").agg(
        count("*").alias("listing_count"),
        F.min("start_day").alias("series_start"),
        F.max("end_day").alias("series_end"),
    )
    return members.join(checkpointed(series_stats), "series").select(
        *MONTH_KEYS,
        "row_no",
        col("series.period").alias("series_period"),
        col("series.row_no").alias("series_row_no"),
        "listing_count",
        "series_start",
        "series_end",
    )


def _group_overlapping_listings(listings: DataFrame) -> DataFrame:
    """Map each title and start day to its run of overlapping listings, identified by the run's first listing.

    Listings with the same start day are pre-aggregated, so a window holds at most one row per calendar day.
    """
    intervals = listings.groupBy(*TITLE_START_KEYS).agg(
        F.max("end_day").alias("end_day"),
        F.min(struct(*MONTH_KEYS, "row_no")).alias("first_listing"),
    )
    title_window = Window.partitionBy("line_id", "title").orderBy("start_day")
    previous_max_end = F.max("end_day").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = intervals.withColumn(
        "after_pause", col("start_day") > previous_max_end
    ).withColumn("run_no", count_if("after_pause").over(title_window))
    run_id = F.min("first_listing").over(
        Window.partitionBy("line_id", "title", "run_no")
    )
    return numbered.select(*TITLE_START_KEYS, run_id.alias("run"))


def _build_notice_edges(listings: DataFrame) -> DataFrame:
    """Build an edge from each run with a shared notice number to the first run with that number."""
    notice_runs = (
        listings.where("notice IS NOT NULL")
        .select("line_id", "notice", "run")
        .distinct()
    )
    first_runs = notice_runs.groupBy("line_id", "notice").agg(
        F.min("run").alias("first_run"), count("*").alias("runs")
    )
    return notice_runs.join(
        checkpointed(first_runs.where("runs > 1")), ["line_id", "notice"]
    ).select("run", "first_run")
