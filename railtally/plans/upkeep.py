"""Jobs that incrementally update the persistent stores.

A missing store is seeded from the input table of the same name. Every update is
atomic, so an interrupted job can safely be rerun.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from railtally.functions.columns import named
from railtally.functions.dates import to_period
from railtally.operators import (
    delivered_files,
    event_quality,
    events,
    normalize,
    rollups,
    weather,
)
from railtally.parallel import run_concurrently
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import checkpointed, staged
from railtally.sources.store import VersionedStore, get_bucket_count
from railtally.sources.tables import Tables
from railtally.vocabulary import MONTH_KEYS, STATION_DAY_KEYS


def hourly_counts_replace_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Put each delivered month in place of the stored one in hourly_counts.parquet, and say what changed.

    A chosen file that gives no counts leaves its month as it was.
    """
    tables = Tables(spark, data_dir)
    store = Outputs(spark, output_dir).store(
        "hourly_counts.parquet", buckets=get_bucket_count(spark)
    )
    files = delivered_files.select_monthly_files(tables.read("ridership_files"))
    records = normalize.get_in_period_records(files, tables.read("ridership_rows"))
    _, months, delivered_counts = run_concurrently(
        spark,
        lambda: store.seed(
            tables.optional("hourly_counts").withColumn(
                "period", to_period("service_date")
            )
        ),
        lambda: staged(normalize.find_months_with_counts(records)),
        lambda: normalize.to_long_counts(records, tables.read("stations")).drop(
            "file_id"
        ),
    )
    before = (
        store.read(store.parts_of(months))
        .groupBy(*MONTH_KEYS)
        .agg(F.sum("riders").alias("stored_riders"))
    )
    store.replace(months, delivered_counts)

    after = (
        rollups.line_days(store.read())
        .groupBy(*MONTH_KEYS)
        .agg(*rollups.sum_columns("row_count", "riders"), count("*").alias("day_count"))
    )
    previous = when(col("touched"), col("stored_riders")).otherwise(col("riders"))
    return _with_touched_flag(after.join(before, MONTH_KEYS, "left"), months).select(
        *MONTH_KEYS,
        _merge_action(previous),
        "row_count",
        "day_count",
        "riders",
        previous.alias("previous_riders")
    )


def weather_cache_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the fetched months that weather_days.csv lacks. A cached month is never overwritten, even a faulty one."""
    tables = Tables(spark, data_dir)
    store = Outputs(spark, output_dir).store("weather_days.csv", ["row_no"])
    _, fetched = run_concurrently(
        spark,
        lambda: store.seed(tables.optional("weather_days")),
        lambda: checkpointed(weather.ingest(tables.read("weather_responses"))),
    )
    cached_months = (
        store.read().select(*MONTH_KEYS, lit(True).alias("cached")).distinct()
    )
    fetched_months = checkpointed(
        fetched.select(*MONTH_KEYS).distinct().join(cached_months, MONTH_KEYS, "left")
    )
    new_months = fetched_months.where("cached IS NULL").select(*MONTH_KEYS)
    store.replace(new_months, fetched.join(new_months, MONTH_KEYS, "left_semi"))

    metrics = {
        "row_count": count("*"),
        "first_date": F.min("weather_date"),
        "last_date": F.max("weather_date"),
        "total_precipitation": weather.exact_sum(col("precipitation_sum")),
    }
    after = store.read().groupBy(*MONTH_KEYS).agg(*named(metrics))
    actions = fetched_months.select(
        *MONTH_KEYS, when(col("cached"), "hit").otherwise("added").alias("action")
    )
    return (
        after.join(actions, MONTH_KEYS, "left")
        .fillna({"action": "kept"})
        .select(*MONTH_KEYS, "action", *metrics)
    )


def city_events_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each fetched month in city_events.csv, where every row is kept repaired and with its status."""
    tables = Tables(spark, data_dir)
    store = Outputs(spark, output_dir).store("city_events.csv", ["row_no"])
    responses, holidays, lines = tables.read_all(
        "event_responses", "public_holidays", "rail_lines"
    )

    def validate_events(calendars: DataFrame) -> DataFrame:
        return event_quality.repair_and_validate(calendars, lines).drop("issues")

    _, fetched = run_concurrently(
        spark,
        lambda: store.seed(validate_events(tables.optional("city_events"))),
        lambda: checkpointed(events.ingest(responses, holidays, lines)),
    )
    before = store.read().groupBy(*MONTH_KEYS).agg(count("*").alias("previous_events"))
    months = (
        responses.select(*MONTH_KEYS).distinct().join(lines, "line_id", "left_semi")
    )
    store.replace(months, validate_events(fetched))

    usable = count_if(col("validation_status") != event_quality.INVALID)
    after = (
        store.read()
        .groupBy(*MONTH_KEYS)
        .agg(count("*").alias("total_events"), usable.alias("usable_events"))
    )
    changes = _with_touched_flag(after.join(before, MONTH_KEYS, "full"), months)
    previous = col("previous_events")
    return changes.select(
        *MONTH_KEYS, _merge_action(previous), previous, "total_events", "usable_events"
    ).fillna(0)


def station_day_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, load_id: str
) -> DataFrame:
    """Upsert a folder of newly loaded counts into station_days.parquet. Idempotent per `load_id`.

    `load_id` is required because only the caller can distinguish a new load from a replay.
    """
    store = get_station_day_store(spark, output_dir)
    return merge_station_day_load(
        store, Tables(spark, data_dir).read("hourly_counts"), load_id
    )


def get_station_day_store(
    spark: SparkSession, output_dir: str | None = None
) -> VersionedStore:
    return Outputs(spark, output_dir).store(
        "station_days.parquet", buckets=get_bucket_count(spark)
    )


def merge_station_day_load(
    store: VersionedStore, counts: DataFrame, load_id: str
) -> DataFrame:
    """Add counts, including late-arriving ones, to the stored station-day totals. Idempotent per `load_id`.

    Only the affected partitions are rewritten. Returns the full table, with this load's action
    for each row: 'inserted', 'updated' or 'unchanged'.
    """
    load_number = lit(store.load_number(load_id))
    merge_functions = {
        "ride_count": F.sum,
        "alight_count": F.sum,
        "first_load": F.min,
        "last_load": F.max,
    }
    daily_totals = rollups.station_days(counts).withColumns(
        {"first_load": load_number, "last_load": load_number}
    )
    if not store.has_load(load_id):
        store.upsert(daily_totals, STATION_DAY_KEYS, merge_functions, load_id)
    action = when(col("first_load") == load_number, "inserted").when(
        col("last_load") == load_number, "updated"
    )
    merged = store.read().withColumn("action", action.otherwise("unchanged"))
    return merged.select(*STATION_DAY_KEYS, "ride_count", "alight_count", "action")


def _with_touched_flag(figures: DataFrame, months: DataFrame) -> DataFrame:
    return figures.join(months.withColumn("touched", lit(True)), MONTH_KEYS, "left")


def _merge_action(previous: Column) -> Column:
    return (
        when(previous.isNull(), "added")
        .when(col("touched"), "replaced")
        .otherwise("kept")
        .alias("action")
    )
