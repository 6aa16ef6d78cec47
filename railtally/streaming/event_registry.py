"""Build a deduplicated registry of city events from streaming portal responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, posexplode, struct

from railtally.functions.bodies import parse_event_items
from railtally.functions.dates import partition_period, parse_iso_date
from railtally.functions.text import trim_whitespace
from railtally.operators.response_pieces import chunk_event_responses
from railtally.sources.outputs import Outputs
from railtally.streaming.arrivals import LandingConfig, StreamingRun
from railtally.streaming.running_totals import RunningTotals, create_stateful_session

EVENT_KEYS = ["line_id", "event_title", "start_date"]


def registered_events(outputs: Outputs) -> RunningTotals:
    return RunningTotals(outputs, "registered_events", ["period", *EVENT_KEYS])


def stream_event_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Upsert each event's occurrence count, first response ID and most recent end date into registered_events."""
    streaming_run = StreamingRun(create_stateful_session(spark), data_dir, arrivals)
    entries = build_registry_entries(streaming_run.stream("event_responses"))
    return (
        registered_events(Outputs(spark, output_dir))
        .follow(entries, streaming_run)
        .drop("period")
    )


def build_registry_entries(responses: DataFrame) -> DataFrame:
    """Aggregate responses to one row per event, with the partition period derived from its start date.

    The first and last occurrences are determined by fetch time, not arrival order.
    """
    source_fields = {
        "event_title": "colTitle",
        "start_date": "colSday",
        "end": "colEday",
    }
    sort_key = struct("fetched_at", "response_id", "index", "end")
    return (
        chunk_event_responses(responses)
        .select("*", posexplode(parse_event_items("body")).alias("index", "item"))
        .withColumn("index", (col("first_index") + col("index")).cast("int"))
        .withColumns(
            {
                name: trim_whitespace(col("item")[field])
                for name, field in source_fields.items()
            }
        )
        .where(col("event_title") != "")
        .groupBy(*EVENT_KEYS)
        .agg(
            count("*").alias("sightings"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .select(
            partition_period(parse_iso_date("start_date")).alias("period"),
            *EVENT_KEYS,
            coalesce(nullif("last.end", lit("")), "start_date").alias("end_date"),
            "sightings",
            col("first.response_id").alias("first_response_id"),
        )
    )
