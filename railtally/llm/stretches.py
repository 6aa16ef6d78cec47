"""Split documents into segments so that identical word windows are partitioned into the same small shard.

A window's anchor is the minimum hash of its word n-grams (winnowing; Schleimer, Wilkerson and
Aiken, 2003). It depends only on the window's words, so identical windows have the same anchor, and
adjacent windows usually do too. A segment is the text of a run of consecutive windows with the same
anchor. Every window of a document belongs to exactly one segment.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    size,
    split,
    xxhash64,
)

from railtally.llm.blocks import (
    TokenizedBlock,
    block_slices,
    paired,
    find_run_starts,
    sliding_window_reduce,
)
from railtally.llm.frames import prepare_document_join, salted_join
from railtally.llm.runtime import Materializer

SEGMENT_DDL = "anchor long, doc_id long, doc_key long, first_word int, words string"


class _AnchorRuns(NamedTuple):
    anchor: np.ndarray
    row: np.ndarray
    first_word: np.ndarray
    end_word: np.ndarray


def find_shared_segments(
    texts: DataFrame, window: int, max_variants: int, materialize: Materializer
) -> DataFrame:
    """Return the segments whose anchor occurs in more than one `doc_id`; only these can contain a duplicate window.

    `texts` must have `doc_id`, `doc_key` and `text` columns. A segment's `words` are joined by single spaces.
    Each anchor in the result has at most roughly `max_variants` distinct segments.
    """
    doc_anchors = materialize(
        texts.select("doc_id", "text").mapInArrow(
            partial(_extract_anchors, window), "anchor long, doc_id long"
        )
    )
    is_shared = F.min("doc_id") < F.max("doc_id")
    anchor_stats = doc_anchors.groupBy("anchor").agg(
        count("*").alias("uses"), is_shared.alias("shared")
    )
    shared_anchors = salted_join(
        doc_anchors,
        materialize(anchor_stats.where("shared").drop("shared")),
        ["anchor"],
        "uses",
        ["doc_id"],
    )
    anchors_by_doc = materialize(
        shared_anchors.groupBy("doc_id").agg(collect_set("anchor").alias("anchors"))
    )
    candidates = texts.join(prepare_document_join(anchors_by_doc), "doc_id")
    segments = materialize(
        candidates.mapInArrow(partial(_extract_segments, window), SEGMENT_DDL)
    )
    return _split_hot_anchors(segments, window, max_variants, materialize)


def _split_hot_anchors(
    segments: DataFrame, window: int, max_variants: int, materialize: Materializer
) -> DataFrame:
    """Split the segments of hot anchors into single windows, each anchored by its own hash.

    This limits skew: a common phrase can be the anchor of a very large number of distinct segments.
    """
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("uses"), count_distinct(xxhash64("words")).alias("variants")
    )
    hot_anchors = materialize(
        anchor_stats.where(col("variants") > max_variants).drop("variants")
    )
    if hot_anchors.isEmpty():
        return segments
    flagged = salted_join(
        segments, hot_anchors, ["anchor"], "uses", ["doc_key"], "left"
    )
    windows = (
        flagged.where("uses IS NOT NULL")
        .withColumn("split", split("words", " "))
        .withColumn("skipped", explode(sequence(lit(0), size("split") - window)))
        .withColumn(
            "words", array_join(F.slice("split", col("skipped") + 1, window), " ")
        )
        .withColumns(
            {
                "anchor": xxhash64("words"),
                "first_word": col("first_word") + col("skipped"),
            }
        )
    )
    return materialize(
        flagged.where("uses IS NULL")
        .select(*segments.columns)
        .union(windows.select(*segments.columns))
    )


def _find_anchor_runs(texts: pa.Array, window: int) -> _AnchorRuns:
    words = TokenizedBlock(texts)
    ngram_size = max(window // 5, 1)
    min_hashes = sliding_window_reduce(
        np.minimum,
        sliding_window_reduce(paired, words.hashes(), ngram_size),
        window - ngram_size + 1,
    )
    rows, positions = words.windows(window)
    anchors = min_hashes[positions].view(np.int64)
    run_starts = find_run_starts(rows, anchors)
    first_words = positions[run_starts] - words.bounds[rows[run_starts]]
    end_words = first_words + np.diff(run_starts, append=len(rows)) + window - 1
    return _AnchorRuns(anchors[run_starts], rows[run_starts], first_words, end_words)


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in block_slices(batch["text"]))


def _extract_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _split_into_blocks(batches):
        runs = _find_anchor_runs(block["text"], window)
        yield pa.record_batch(
            {"anchor": runs.anchor, "doc_id": block["doc_id"].take(runs.row)}
        )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _split_into_blocks(batches):
        runs = _find_anchor_runs(block["text"], window)
        is_shared = np.isin(runs.anchor, block["anchors"].flatten().to_numpy())
        anchors, rows, starts, ends = (values[is_shared] for values in runs)
        words = [text.split() for text in block["text"].cast(pa.binary()).to_pylist()]
        segments = [
            b" ".join(words[row][start:end])
            for row, start, end in zip(rows, starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "anchor": anchors,
                "doc_id": block["doc_id"].take(rows),
                "doc_key": block["doc_key"].take(rows),
                "first_word": starts.astype(np.int32),
                "words": pa.array(segments, pa.string()),
            }
        )
