"""TF-IDF weights for word shingles, with document frequencies counted over the whole corpus.

Nearly all shingles occur only once, so one Spark row per shingle would be many times the size of the corpus.
Instead, each block of texts pre-aggregates its counts and shuffles them as packed arrays into hash buckets. Each
bucket sums the partial counts and returns per-block totals for only those shingles that occur in multiple texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railtally.llm.blocks import (
    TokenizedBlock,
    counts_to_offsets,
    counts_to_group_ids,
    paired,
    ranges,
    find_run_starts,
    sliding_window_reduce,
)
from railtally.llm.runtime import release_unused_memory

# A shingle is identified by its bucket and this many bytes of its hash. Because bucket size is constant, the
# collision rate stays at about one shingle in 500 million regardless of corpus size.
KEY_BYTES = 6

SHINGLE_COUNT_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
SHINGLE_COUNT_DDL = "block long, bucket long, keys binary, counts binary"


class Shingles(NamedTuple):
    """The shingles of a block of texts, as a sparse count matrix in coordinate format.

    `hashes` holds the sorted distinct shingle hashes. For each (text, shingle) pair, `rows` is the text's index,
    `kinds` is the index into `hashes`, and `repeats` is the term frequency.
    """

    hashes: np.ndarray
    rows: np.ndarray
    kinds: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Extract case-insensitive shingles. A text with fewer than `shingle_words` words is padded to one shingle."""
        words = TokenizedBlock(pc.utf8_lower(texts))
        lengths = np.maximum(words.counts, shingle_words)
        starts = counts_to_offsets(lengths)[:-1]
        padded_hashes = np.zeros(lengths.sum(), np.uint64)
        padded_hashes[ranges(starts, words.counts)] = words.hashes()
        counts = lengths - shingle_words + 1
        hashes, shingle_ids = np.unique(
            sliding_window_reduce(paired, padded_hashes, shingle_words)[
                ranges(starts, counts)
            ],
            return_inverse=True,
        )
        pair_keys, term_freqs = np.unique(
            counts_to_group_ids(counts) << 32 | shingle_ids, return_counts=True
        )
        return cls(hashes, pair_keys >> 32, pair_keys & 0xFFFFFFFF, term_freqs)

    def frequencies(self, shared_counts: pa.Table, buckets: int) -> np.ndarray:
        """Return the document frequency of each of `hashes`, given this block's rows from `find_shared_shingles`."""
        doc_freqs = np.ones(len(self.hashes), np.int64)
        if len(shared_counts):
            keys, sizes = _unpack_keys(shared_counts["keys"])
            shared_keys = paired(
                np.repeat(shared_counts["bucket"].to_numpy(), sizes).astype(np.uint64),
                keys,
            )
            block_keys = paired(
                _assign_buckets(self.hashes, buckets),
                self.hashes & np.uint64((1 << 8 * KEY_BYTES) - 1),
            )
            indices = (
                pc.index_in(block_keys, pa.array(shared_keys)).fill_null(-1).to_numpy()
            )
            doc_freqs[indices >= 0] = unpack_binary_rows(
                shared_counts["counts"], np.int64
            )[indices[indices >= 0]]
        return doc_freqs


def compute_damped_idf(doc_freqs: np.ndarray, corpus_size: int) -> np.ndarray:
    """Return the smoothed IDF, damped by a second logarithm.

    In a large cluster of near-duplicates, the shared shingles are frequent and each member's edits are rare.
    Without damping, a few edits would outweigh the shared content, and the largest clusters would be missed.
    """
    return np.log(2 + np.log((1 + corpus_size) / (1 + doc_freqs)))


def find_shared_shingles(
    texts: DataFrame, shingle_words: int, buckets: int
) -> DataFrame:
    """For each `block` of `texts`, return its shingles that occur in multiple texts and their document frequencies."""
    partial_counts = texts.select("block", "text").mapInArrow(
        partial(_count_shingles, shingle_words, buckets), SHINGLE_COUNT_DDL
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_shared_counts, SHINGLE_COUNT_DDL
    )


def _count_shingles(
    shingle_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_unused_memory()
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, end in pairwise([*find_run_starts(block_ids), len(block_ids)]):
            shingles = Shingles.of(batch["text"][start:end], shingle_words)
            bucket_ids = _assign_buckets(shingles.hashes, buckets).astype(np.int64)
            bucket_starts = find_run_starts(bucket_ids)
            counts = np.bincount(shingles.kinds).astype(np.uint16)
            offsets = np.append(bucket_starts, len(bucket_ids))
            yield _build_count_batch(
                np.full(len(bucket_starts), block_ids[start]),
                bucket_ids[bucket_starts],
                offsets,
                shingles.hashes,
                counts,
            )


def _aggregate_shared_counts(tallies: pa.Table) -> pa.Table:
    keys, sizes = _unpack_keys(tallies["keys"])
    key_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        key_ids, unpack_binary_rows(tallies["counts"], np.uint16)
    ).astype(np.int64)[key_ids]
    is_shared = totals > 1
    source_rows, sizes = np.unique(
        counts_to_group_ids(sizes)[is_shared], return_counts=True
    )
    id_columns = (tallies[name].to_numpy()[source_rows] for name in ("block", "bucket"))
    return pa.Table.from_batches(
        [
            _build_count_batch(
                *id_columns,
                counts_to_offsets(sizes),
                keys[is_shared],
                totals[is_shared]
            )
        ]
    )


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so that sorted hashes are also sorted by bucket."""
    return (hashes >> 32) * np.uint64(buckets) >> 32


def _build_count_batch(
    blocks: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    return pa.record_batch(
        [
            blocks,
            buckets,
            pack_binary_rows(low_bytes, offsets),
            pack_binary_rows(counts, offsets),
        ],
        SHINGLE_COUNT_SCHEMA,
    )


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary array, with one row for each pair of consecutive `offsets`."""
    byte_offsets = (
        offsets * values.itemsize * np.prod(values.shape[1:], dtype=int)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_keys(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys and the number of keys in each row."""
    low_bytes = unpack_binary_rows(packed, np.uint8).reshape(-1, KEY_BYTES)
    keys = np.pad(low_bytes, ((0, 0), (0, 8 - KEY_BYTES))).view("<u8").ravel()
    return keys, pc.binary_length(packed).to_numpy() // KEY_BYTES


def unpack_binary_rows(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
