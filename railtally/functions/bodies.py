"""Parsers for the JSON bodies of weather and event responses."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    concat,
    forall,
    lit,
    map_values,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from railtally.functions.columns import ColumnOrName, evaluate_once
from railtally.session import ALLOW_DUPLICATE_KEYS_CONF

END_SENTINEL = "end of the response body"


def parse_json_field(body: ColumnOrName, name: str, data_type: str) -> Column:
    """Extract a field from the JSON object in `body`, or null if the body is malformed or the cast fails.

    Spark's parser ignores trailing text after the first value. To detect it, the body is parsed as the first
    element of an array and is valid only if the sentinel is the second. For duplicate keys, the last value
    is used. Bodies of unknown size must first be split with `response_pieces`.
    """
    SparkSession.active().conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")

    def extract_field(parsed: Column) -> Column:
        is_well_formed = try_variant_get(parsed, "$[1]", "string") == END_SENTINEL
        return when(is_well_formed, try_variant_get(parsed, f"$[0].{name}", data_type))

    return evaluate_once(
        try_parse_json(concat(lit("["), body, lit(f',"{END_SENTINEL}"]'))),
        extract_field,
    )


def parse_daily_arrays(body: ColumnOrName) -> Column:
    """Parse a weather body's daily arrays into a map, or null if 'time' is missing or the lengths differ."""

    def validate_lengths(daily: Column) -> Column:
        length = array_size(daily["time"])
        lengths_match = forall(
            map_values(daily), lambda values: array_size(values) == length
        )
        return when(length.isNotNull() & lengths_match, daily)

    return evaluate_once(
        parse_json_field(body, "daily", "map<string, array<variant>>"), validate_lengths
    )


def parse_json_number(value: Column) -> Column:
    """Convert a JSON number to a double. Any other value, including a quoted number, becomes null."""
    return to_json(value).try_cast("double")


def parse_event_items(body: ColumnOrName) -> Column:
    """Parse the objects in an event body's 'list' as string maps, or return null if there is no such array."""
    return array_compact(parse_json_field(body, "list", "array<map<string, string>>"))
