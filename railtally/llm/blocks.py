"""Array helpers for tasks that process text in blocks of a few megabytes."""

from collections.abc import Callable, Hashable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20

# Fixed per-row overhead, so that a block of empty strings is also bounded.
ROW_BYTES = 256

_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split an array of strings or id lists into contiguous slices of about one block. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    block_starts = find_run_starts((np.cumsum(sizes) - sizes) // block_bytes).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([*block_starts, len(values)])
    ]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes to the group id of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mixed(first * _GOLDEN_RATIO_MULTIPLIER + second)


def sliding_window_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each window of `width` values by repeatedly doubling the span. The last two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


class TokenizedBlock:
    """A block of texts split into words on ASCII whitespace.

    `starts` and `ends` are byte offsets into `data`, which holds all texts, each padded with spaces. The words
    of text i have indices from `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        # The padding lets `hashes` safely load eight bytes from any offset within a word.
        padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " " * 8, "")
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        self.data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        self.text_starts = offsets[:-1] + 1
        is_whitespace = (self.data == 0x20) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = paired(
            lengths.astype(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[long_word_indices] - byte_offset
            chunk = (
                uint64_view[self.starts[long_word_indices] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[long_word_indices] = paired(hashes[long_word_indices], chunk)
            long_word_indices = long_word_indices[remaining_bytes > 8]
        for word_index in long_word_indices.tolist():
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram of `width` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_group_ids(counts), ranges(self.bounds[:-1], counts)


class BoundedCache(dict):
    """Memoize a function for at most `limit` short keys, computing each value on first lookup.

    When the cache is full, the newest half is evicted, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable, limit: int, longest_key: int | None = 48):
        self._compute = compute
        self._limit = limit
        self._longest_key = longest_key

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if self._longest_key is None or len(key) <= self._longest_key:
            if len(self) >= self._limit:
                for _ in range(len(self) - self._limit // 2):
                    self.popitem()
            self[key] = value
        return value

    def joined(self, key_lists: pa.ListArray) -> list[bytes]:
        """Concatenate the values for each list of keys. Each distinct key is looked up once."""
        keys = key_lists.flatten().dictionary_encode()
        results = pa.array(
            list(map(self.__getitem__, keys.dictionary.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(key_lists.offsets, results.take(keys.indices)), b""
        ).to_pylist()
