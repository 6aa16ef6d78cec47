"""Substring deduplication: remove passages found in an earlier document, using sharded Aho-Corasick automata.

1. Split all documents into anchored segments (see the `stretches` module) and shard them by anchor.
2. Among each shard's distinct segments, find the passages that occur in multiple documents.
3. Compile each shard's passages into an automaton, and stream the documents through the automata to
   locate every occurrence. A segment is routed only to the one shard that can match it, so the total
   work doesn't grow with the number of shards.

Hashes only identify candidate passages. A word is removed only where an automaton finds an exact match.
"""

from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from railtally.llm.blocks import (
    TokenizedBlock,
    counts_to_group_ids,
    paired,
    find_run_starts,
    sliding_window_reduce,
)
from railtally.llm.frames import (
    apply_blockwise_udf,
    estimate_num_partitions,
    prepare_document_join,
    restore_input_columns,
    salted_join,
    stash_input_columns,
)
from railtally.llm.runtime import Materializer, kept, working_tables
from railtally.llm.stretches import find_shared_segments
from railtally.workers import configure_workers

PASSAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "passage": pa.string(), "first_id": pa.int64()}
)
MATCH_SCHEMA = pa.schema(
    {"doc_key": pa.int64(), "first_word": pa.int32(), "end_word": pa.int32()}
)
SPAN_ARROW_TYPE = pa.struct({"first_word": pa.int32(), "end_word": pa.int32()})
RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(SPAN_ARROW_TYPE),
    }
)
RESULT_DDL = "text string, n_words long, n_removed long, removed_spans array<struct<first_word int, end_word int>>"

# Target input size per task, as a multiple of the shard size. Shards that receive more input are split
# across several tasks, each of which compiles its own copy of the automaton.
STREAMED_PER_SHARD = 8


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 2 << 20,
    max_variants: int = 1000,
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly; windows are matched against the original input.
    Adds `n_words` (before removal), `n_removed` and `removed_spans` (word indices, end exclusive). The remaining
    text keeps its whitespace. `shard_bytes` and `max_variants` limit task memory and never affect the result.

    Null texts become empty, and texts shorter than `window` words are unchanged. Duplicates within a document,
    or between rows with the same `doc_id`, are kept. Rows with a null `doc_id` are excluded from matching, so
    they neither lose words nor cause removals from other rows. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    keyed_docs = stash_input_columns(docs).withColumn(
        "doc_key", xxhash64("doc_id", "text")
    )
    with working_tables(configure_workers(docs.sparkSession)) as materialize:
        texts = keyed_docs.where("doc_id IS NOT NULL").select(
            "doc_id", "doc_key", "text"
        )
        segments = find_shared_segments(texts, window, max_variants, materialize)
        num_shards = estimate_num_partitions(
            segments, octet_length("words"), shard_bytes
        )
        segments = segments.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(num_shards))
        ).drop("anchor")
        passages = materialize(_find_repeated_passages(segments, window))
        matches = _find_duplicate_occurrences(
            segments, passages, STREAMED_PER_SHARD * shard_bytes, materialize
        )
        spans = kept(
            matches.groupBy("doc_key").agg(
                collect_set(struct("first_word", "end_word")).alias("spans")
            )
        )
    result_col = apply_blockwise_udf(
        _remove_spans, RESULT_DDL, col("text"), col("spans")
    )
    deduplicated = keyed_docs.join(
        prepare_document_join(spans), "doc_key", "left"
    ).withColumn("remainder", result_col)
    return restore_input_columns(
        deduplicated,
        docs,
        **{name: f"remainder.{name}" for name in RESULT_ARROW_TYPE.names},
    )


def _find_repeated_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return (shard, passage, first_id) for passages in multiple documents; `first_id` is the smallest `doc_id`."""
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    distinct_segments = stretches.groupBy("shard", "words").agg(*id_bounds)
    return distinct_segments.groupBy("shard").applyInArrow(
        lambda shard: _merge_repeated_windows(shard, window),
        "shard long, passage string, first_id long",
    )


def _merge_repeated_windows(segments: pa.Table, window: int) -> pa.Table:
    """Merge a shard's adjacent repeated windows into passages when they always occur together.

    Any occurrence of one window implies the whole passage, so matching whole passages misses no duplicates.
    """
    words = TokenizedBlock(segments["words"].combine_chunks())
    rows, positions = words.windows(window)
    hashes = sliding_window_reduce(paired, words.hashes(), window)[positions]
    _, first_indices, window_ids, window_counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )

    first_ids, last_ids = (
        segments[name].to_numpy()[rows] for name in ("first_id", "last_id")
    )
    min_doc_ids = first_ids[first_indices]
    max_doc_ids = last_ids[first_indices]
    np.minimum.at(min_doc_ids, window_ids, first_ids)
    np.maximum.at(max_doc_ids, window_ids, last_ids)

    pair_starts = np.flatnonzero(rows[:-1] == rows[1:])
    left_ids = window_ids[pair_starts]
    right_ids = window_ids[pair_starts + 1]
    _, pair_ids, pair_counts = np.unique(
        left_ids * len(window_counts) + right_ids,
        return_inverse=True,
        return_counts=True,
    )
    is_passage_start = np.ones(len(window_ids), bool)
    is_passage_start[pair_starts + 1] = pair_counts[pair_ids] < np.maximum(
        window_counts[left_ids], window_counts[right_ids]
    )

    first_windows = np.flatnonzero(is_passage_start)
    last_windows = np.append(first_windows[1:], len(window_ids)) - 1
    keep_mask = (first_indices[window_ids[first_windows]] == first_windows) & (
        min_doc_ids < max_doc_ids
    )[window_ids[first_windows]]
    first_windows = first_windows[keep_mask]
    last_windows = last_windows[keep_mask]
    byte_ranges = zip(
        words.starts[positions[first_windows]].tolist(),
        words.ends[positions[last_windows] + window - 1].tolist(),
    )
    passages = [words.data[start:end].tobytes() for start, end in byte_ranges]
    return pa.table(
        [
            segments["shard"].take(rows[first_windows]),
            passages,
            min_doc_ids[window_ids[first_windows]],
        ],
        PASSAGE_SCHEMA,
    )


def _find_duplicate_occurrences(
    stretches: DataFrame,
    passages: DataFrame,
    task_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return (doc_key, first_word, end_word) for every occurrence of a passage outside its first document."""
    required_copies = ceil(F.sum(octet_length("words")) / task_bytes).alias("copies")
    hot_shards = materialize(
        stretches.groupBy("shard")
        .agg(count("*").alias("uses"), required_copies)
        .where("copies > 1")
    )
    copy_count = coalesce("copies", lit(1))
    salted_segments = salted_join(
        stretches, hot_shards, ["shard"], "uses", ["doc_key"], "left"
    )
    salted_segments = salted_segments.withColumn(
        "copy", pmod(xxhash64("doc_key", "first_word"), copy_count)
    )
    replicated_passages = passages.join(hot_shards, "shard", "left").withColumn(
        "copy", explode(sequence(lit(0), copy_count - 1))
    )
    grouped = [
        df.drop("uses", "copies").groupBy("shard", "copy")
        for df in (replicated_passages, salted_segments)
    ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(_match_passages, "doc_key long, first_word int, end_word int")
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Find duplicate passages in the segments, padding both with spaces so that only whole words match."""
    if not len(passages):
        return MATCH_SCHEMA.empty_table()
    automaton = ahocorasick.Automaton()
    for passage, first_id in zip(
        passages["passage"].to_pylist(), passages["first_id"].to_pylist()
    ):
        automaton.add_word(f" {passage} ", (first_id, passage.count(" ") + 1))
    automaton.make_automaton()

    doc_keys, starts, ends = [], [], []
    columns = (
        stretches[name].to_numpy().tolist()
        for name in ("doc_id", "doc_key", "first_word", "words")
    )
    for doc_id, doc_key, end_word, words in zip(*columns):
        text, scan_offset = f" {words} ", 0
        for match_end, (first_id, num_words) in automaton.iter(text):
            if first_id < doc_id:
                end_word = end_word + text.count(" ", scan_offset, match_end)
                scan_offset = match_end
                doc_keys.append(doc_key)
                starts.append(end_word - num_words)
                ends.append(end_word)
    return pa.table([doc_keys, starts, ends], MATCH_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = TokenizedBlock(texts)
    rows = counts_to_group_ids(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        spans.flatten().field(name).to_numpy() + words.bounds[rows]
        for name in SPAN_ARROW_TYPE.names
    )
    order = np.argsort(starts)
    rows, starts, ends = rows[order], starts[order], np.maximum.accumulate(ends[order])
    span_group_ids = np.cumsum(starts > np.roll(ends, 1))

    merged_spans = [[] for _ in range(len(texts))]
    for run_start, run_end in pairwise(
        [*find_run_starts(rows, span_group_ids).tolist(), len(rows)]
    ):
        merged_spans[rows[run_start]].append(
            (int(starts[run_start]), int(ends[run_end - 1]))
        )
    text_bytes = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [
            _remove_row_spans(words, row, text_bytes[row], row_spans)
            for row, row_spans in enumerate(merged_spans)
        ],
        RESULT_ARROW_TYPE,
    )


def _remove_row_spans(
    words: TokenizedBlock, row: int, text: bytes, spans: list[tuple[int, int]]
) -> tuple:
    """Remove each span and its trailing whitespace from one row. `spans` holds block-relative word indices."""
    word_offset = int(words.bounds[row])
    byte_offset = words.text_starts[row]
    parts, cursor = [], 0
    for start, end in spans:
        parts.append(text[cursor : words.starts[start] - byte_offset])
        cursor = (
            words.starts[end] - byte_offset
            if end < words.bounds[row + 1]
            else len(text)
        )
    removed_spans = [(start - word_offset, end - word_offset) for start, end in spans]
    return (
        b"".join([*parts, text[cursor:]]),
        words.counts[row],
        sum(end - start for start, end in spans),
        removed_spans,
    )
