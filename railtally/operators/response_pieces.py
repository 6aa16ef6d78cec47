"""Split very large JSON responses into chunks that Spark's built-in parser can handle.

Spark parses each body into a single value with a size limit. Large bodies are therefore scanned one array element
at a time, and their arrays are split at element boundaries into smaller bodies with the same structure. Chunks go
through the same expressions as any other body, so results do not depend on size. An invalid large body produces a
row with an `error` and a null body, so only its own month fails.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length, rank

from railtally.operators.groups import first_row_per_group
from railtally.vocabulary import MONTH_KEYS
from railtally.workers import configure_workers

CHUNK_BYTES_CONF = "spark.railtally.responsePieceBytes"
DEFAULT_CHUNK_BYTES = 2 << 20

# A chunk holds at least one element of each array, and Spark's parser rejects text longer than this.
MAX_CHUNK_SIZE = 20_000_000

RESPONSE_COLUMNS = ["response_id", *MONTH_KEYS, "fetched_at"]

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")

# For an object, the outlines of its members. For an array, each element's start offset, then the array's end offset.
JsonOutline = dict | np.ndarray | None


def chunk_weather_responses(responses: DataFrame) -> DataFrame:
    """Return `RESPONSE_COLUMNS`, piece, first_index (the index of the chunk's first day), body and error."""
    return _chunk_responses(responses, cut_weather)


def chunk_event_responses(responses: DataFrame) -> DataFrame:
    """Return `RESPONSE_COLUMNS`, piece, first_index (the number of items before the chunk), body and error."""
    return _chunk_responses(responses, cut_events)


def filter_earliest_response(chunks: DataFrame) -> DataFrame:
    """Return the deduplicated chunks of each month's earliest response."""
    response_rank = rank().over(
        Window.partitionBy(*MONTH_KEYS).orderBy("fetched_at", "response_id")
    )
    earliest = (
        chunks.withColumn("place", response_rank).where("place = 1").drop("place")
    )
    return first_row_per_group(earliest, [*MONTH_KEYS, "piece"], ["first_index"])


def cut_weather(body: str, piece_size: int) -> list[tuple[int, str]]:
    """Return (first_index, body) for each chunk. Raise ValueError on malformed JSON or an unusable structure."""
    daily = _get_top_level_member(body, "daily")
    if not isinstance(daily, dict) or "time" not in daily:
        raise ValueError("The body has no object 'daily' with a member 'time'")
    if (
        not all(isinstance(offsets, np.ndarray) for offsets in daily.values())
        or len(set(map(len, daily.values()))) > 1
    ):
        raise ValueError("The members of 'daily' aren't arrays of one length")

    def build_chunk(start: int, stop: int) -> str:
        members = (
            f"{json.dumps(name)}:{_slice_json_array(body, offsets, start, stop)}"
            for name, offsets in daily.items()
        )
        return f'{{"daily":{{{",".join(members)}}}}}'

    return [
        (start, build_chunk(start, stop))
        for start, stop in _compute_chunk_bounds(sum(daily.values()), piece_size)
    ]


def cut_events(body: str, piece_size: int) -> list[tuple[int, str]]:
    """Return (first_index, body) for each chunk. Raise ValueError on malformed JSON or a missing 'list' array."""
    offsets = _get_top_level_member(body, "list")
    if not isinstance(offsets, np.ndarray):
        raise ValueError("The body has no array 'list'")
    chunks, item_count = [], 0
    for start, stop in _compute_chunk_bounds(offsets, piece_size):
        chunks.append(
            (item_count, f'{{"list":{_slice_json_array(body, offsets, start, stop)}}}')
        )
        item_count += sum(
            body[offset] == "{" for offset in offsets[start:stop].tolist()
        )
    return chunks


def _chunk_responses(
    responses: DataFrame, split_fn: Callable[[str, int], list[tuple[int, str]]]
) -> DataFrame:
    piece_size = int(
        configure_workers(responses.sparkSession).conf.get(
            CHUNK_BYTES_CONF, str(DEFAULT_CHUNK_BYTES)
        )
    )

    def chunk_body(body: str) -> list[dict]:
        try:
            chunks = enumerate(split_fn(body, piece_size))
            return [
                {"piece": index, "first_index": start, "body": text}
                for index, (start, text) in chunks
            ]
        except (ValueError, RecursionError) as error:
            return [{"body": None, "error": str(error)}]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for response in batch.to_pylist():
                for chunk in chunk_body(response.pop("body")):
                    yield pa.RecordBatch.from_pylist([response | chunk], batch.schema)

    unsplit_df = responses.selectExpr(
        *RESPONSE_COLUMNS,
        "0 AS piece",
        "0L AS first_index",
        "body",
        "string(NULL) AS error",
    )
    is_large = coalesce(octet_length("body") > piece_size, lit(False))
    large_df = unsplit_df.where(is_large).withColumn("body", make_valid_utf8("body"))
    return unsplit_df.where(~is_large).union(
        large_df.mapInArrow(chunk_batches, unsplit_df.schema)
    )


def _compute_chunk_bounds(
    offsets: np.ndarray, piece_size: int
) -> list[tuple[int, int]]:
    """Compute each chunk's (start, stop) indices from the elements' text offsets. Always return at least one pair."""
    if np.diff(offsets).max(initial=0) > MAX_CHUNK_SIZE:
        raise ValueError(f"An element is longer than {MAX_CHUNK_SIZE:,} characters")
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // piece_size)) + 1
    return list(pairwise([0, *split_indices.tolist(), len(offsets) - 1]))


def _slice_json_array(body: str, offsets: np.ndarray, start: int, stop: int) -> str:
    return "[" + body[offsets[start] : offsets[stop]].rstrip(", \t\n\r") + "]"


def _get_top_level_member(body: str, name: str) -> JsonOutline:
    scanner = _JsonScanner(body)
    outline = scanner.outline()
    scanner.expect("")
    return outline.get(name) if isinstance(outline, dict) else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON number")


class _JsonScanner:
    """Validates a JSON document incrementally, holding at most one parsed array element in memory."""

    _decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_json_constant
    )

    def __init__(self, text: str):
        self.text, self.at = text, 0

    def outline(self) -> JsonOutline:
        if self._next() == "{":
            return {self._name(): self.outline() for _ in self._entries("}")}
        if self._next() != "[":
            self._value()
            return None
        offsets = array("q")
        for offset in self._entries("]"):
            offsets.append(offset)
            self._value()
        offsets.append(self.at - 1)
        return np.asarray(offsets)

    def expect(self, *tokens: str) -> str:
        if (token := self._next()) not in tokens:
            raise json.JSONDecodeError(
                f"Expecting {' or '.join(tokens) or 'the end'}", self.text, self.at
            )
        self.at += 1
        return token

    def _entries(self, closing_token: str) -> Iterator[int]:
        """Yield the start offset of each object or array entry. The caller must consume the entry."""
        self.at += 1
        token = self.expect(closing_token) if self._next() == closing_token else ","
        while token == ",":
            self._next()
            yield self.at
            token = self.expect(",", closing_token)

    def _name(self) -> str:
        self.expect('"')
        name, self.at = json.decoder.scanstring(self.text, self.at)
        self.expect(":")
        return name

    def _value(self) -> None:
        self.at = self._decoder.raw_decode(self.text, self.at)[1]

    def _next(self) -> str:
        self.at = _WHITESPACE_PATTERN.match(self.text, self.at).end()
        return self.text[self.at : self.at + 1]
