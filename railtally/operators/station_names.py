"""Resolve raw station names against the official station list."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
)

from railtally.functions.columns import named
from railtally.functions.text import clean_station_name
from railtally.operators.groups import stacked
from railtally.sources.scratch import write_with_metrics, staged

# Default code, zone and line order for names that match no station.
UNLISTED_CODE = "LRT999"
UNLISTED_ZONE = "기타권역"
UNLISTED_ORDER = 999

RAW_NAME_KEYS = ["line_id", "raw_name"]


def resolve_names(raw_names: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station_name, listed, station_code, zone_name and line_order to distinct (line_id, raw_name) rows.

    A cleaned name matches the first station along its line whose name contains it or is
    contained in it. Comparing every raw name with every station would be quadratic on a large
    network, so each side is exploded into substrings and equi-joined to the other instead.
    """
    indexed_names, official_lengths, cleaned_lengths = _index_raw_names(
        raw_names, stations
    )
    cleaned_names = indexed_names.select("line_id", "cleaned", "number").where(
        col("cleaned") != ""
    )
    station = struct(
        "line_order", "station_id", "station_name", "station_code", "zone_name"
    )
    official_names = stations.select(
        "line_id", "station_name", station.alias("station")
    )
    first_station = F.min("station").alias("station")

    substrings = (
        _explode_substrings(official_names, "station_name", cleaned_lengths, "cleaned")
        .groupBy("line_id", "cleaned")
        .agg(first_station)
    )
    cleaned_in_official = substrings.join(cleaned_names, ["line_id", "cleaned"])
    official_in_cleaned = _explode_substrings(
        cleaned_names, "cleaned", official_lengths, "station_name"
    ).join(official_names, ["line_id", "station_name"])
    matches = [
        df.select("number", "station")
        for df in (cleaned_in_official, official_in_cleaned)
    ]
    input_df = indexed_names.select(
        "number", struct(*raw_names.columns, "cleaned").alias("given")
    )
    resolved_df = (
        stacked(input_df, *matches)
        .groupBy("number")
        .agg(first("given", True).alias("given"), first_station)
    )
    resolved_cols = {
        "station_name": coalesce("station.station_name", "cleaned"),
        "listed": col("station").isNotNull(),
        "station_code": coalesce("station.station_code", lit(UNLISTED_CODE)),
        "zone_name": coalesce("station.zone_name", lit(UNLISTED_ZONE)),
        "line_order": coalesce("station.line_order", lit(UNLISTED_ORDER)),
    }
    return resolved_df.select("given.*", "station").select(
        *raw_names.columns, *named(resolved_cols)
    )


def build_name_lookup(stations: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Build a lookup from each distinct (line_id, raw_name) in `dfs` to station_name and listed."""
    raw_names = reduce(
        DataFrame.union, [df.select(*RAW_NAME_KEYS) for df in dfs]
    ).distinct()
    return staged(
        resolve_names(raw_names, stations).select(
            *RAW_NAME_KEYS, "station_name", "listed"
        )
    )


def with_station_names(
    records: DataFrame, stations: DataFrame, name_lookup: DataFrame | None = None
) -> DataFrame:
    """Add station_name and listed by joining on line_id and raw_name. Each distinct name is resolved once."""
    return records.join(
        build_name_lookup(stations, records) if name_lookup is None else name_lookup,
        RAW_NAME_KEYS,
        "left",
    )


def _index_raw_names(
    raw_names: DataFrame, stations: DataFrame
) -> tuple[DataFrame, list[int], list[int]]:
    """Return a staged table of cleaned names with IDs, and the distinct lengths of official and cleaned names.

    Cleaned lengths exceeding the longest official name are omitted. Both lists stay small regardless of row count.
    Stations are unioned in only to collect their name lengths as a metric during the write.
    """
    extra_cols = {
        "cleaned": clean_station_name("raw_name"),
        "number": monotonically_increasing_id(),
    }
    indexed_names, lengths = write_with_metrics(
        lambda df: staged(df.where("number IS NOT NULL").drop("name_length")),
        stacked(
            raw_names.withColumns(extra_cols),
            stations.select(F.length("station_name").alias("name_length")),
        ),
        names=collect_set("name_length"),
        texts=collect_set(F.length("cleaned")),
    )
    max_length = max(lengths["names"], default=0)
    return (
        indexed_names,
        sorted(lengths["names"]),
        sorted(length for length in lengths["texts"] if length <= max_length),
    )


def _explode_substrings(
    df: DataFrame, input_col: str, lengths: list[int], output_col: str
) -> DataFrame:
    """Replace `input_col` with `output_col`, emitting one row per substring of each given length."""
    last_start = F.length(input_col) - col("piece_length") + 1
    return (
        df.withColumn("piece_length", explode(lit(lengths).cast("array<int>")))
        .where(last_start >= 1)
        .withColumn("piece_start", explode(sequence(lit(1), last_start)))
        .withColumn(output_col, substring(input_col, "piece_start", "piece_length"))
        .drop(input_col, "piece_start", "piece_length")
    )
