"""Suggest official stations for unmatched or mismatched raw names using fuzzy matching."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    pandas_udf,
    sequence,
    struct,
    substr,
    transform,
    translate,
)

from railtally.functions.columns import record
from railtally.functions.text import WHITESPACE, clean_station_name
from railtally.sources.scratch import checkpointed


def suggest_names(resolved_names: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the `resolve_names` rows that need review, with a suggested_name and its edit distance (0 or 1).

    Comparison ignores case, whitespace and Unicode normalization form. An unlisted name gets the
    closest station within edit distance 1, with ties broken by line order. A listed name gets a
    suggestion only if it matches that station exactly but was resolved to a different one.
    """
    station = struct(
        "line_order", "station_id", col("station_name").alias("suggested_name")
    ).alias("station")
    official_names = checkpointed(
        stations.select(
            "line_id", _normalize_name("station_name").alias("text"), station
        )
    )
    max_lengths = checkpointed(
        official_names.groupBy("line_id").agg(F.max(length("text")).alias("longest"))
    )
    raw_names = resolved_names.withColumn("text", _normalize_name("raw_name")).join(
        max_lengths, "line_id"
    )

    # Any two names that share a pattern are within the edit distance limit, so one station per pattern is enough.
    join_keys = ["line_id", "distance", "before", "after"]
    pattern_lookup = (
        _explode_wildcard_patterns(official_names)
        .groupBy(*join_keys)
        .agg(F.min("station").alias("station"))
    )
    return (
        _explode_wildcard_patterns(
            raw_names.where(length("text").between(1, col("longest") + 1))
        )
        .join(pattern_lookup, join_keys)
        .groupBy("line_id", "raw_name", "record_count", "station_name", "listed")
        .agg(F.min(struct("distance", "station")).alias("best"))
        .withColumns(
            {
                "suggested_name": col("best.station.suggested_name"),
                "distance": col("best.distance"),
            }
        )
        .where("NOT listed OR (distance = 0 AND suggested_name != station_name)")
        .drop("best")
    )


def _normalize_name(column_name: str) -> Column:
    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return clean_station_name(
        lower(translate(normalize_nfc(column_name), WHITESPACE, ""))
    )


def _explode_wildcard_patterns(df: DataFrame) -> DataFrame:
    """Emit one row for the exact text and one for each single-character wildcard substitution or insertion."""
    text = col("text")

    def build_wildcard_patterns(replaced_length: int) -> Column:
        def build_pattern(prefix_length: Column) -> Column:
            return record(
                distance=1,
                before=left(text, prefix_length),
                after=substr(text, prefix_length + replaced_length + 1),
            )

        return transform(
            sequence(lit(0), greatest(length(text) - replaced_length, lit(0))),
            build_pattern,
        )

    exact_pattern = array(record(distance=0, before=text, after=""))
    return df.select(
        "*",
        inline(
            concat(
                exact_pattern, build_wildcard_patterns(1), build_wildcard_patterns(0)
            )
        ),
    )
