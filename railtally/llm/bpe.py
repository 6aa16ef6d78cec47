"""Shuffle-free byte-level BPE encoding and decoding based on a rank file."""

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from railtally.llm.blocks import BoundedCache, counts_to_offsets, ranges
from railtally.llm.frames import apply_blockwise_udf, sanitized_text
from railtally.llm.transducer import MergeTransducer
from railtally.llm.utf8 import streamed
from railtally.llm.vocabularies import read_vocabulary
from railtally.workers import configure_workers

# Pre-tokenization pattern of the 50k byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_PIECES = 500_000
IDS_PER_CHUNK = 256

# Indexed by first byte: ASCII up to 0x20, and the UTF-8 lead bytes of U+0085, U+00A0, U+1680, U+2000-U+205F and U+3000.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an `ids` column with the token IDs of the full `text`. No special tokens are added.

    Each row is encoded independently, including duplicates. Null or empty text yields an empty array. If two
    candidate merges have the same rank, the leftmost is applied. Empty input returns an empty DataFrame.
    """
    codec = _broadcast_codec(docs, ranks_path, pattern)
    return docs.withColumn(
        "ids",
        apply_blockwise_udf(
            lambda texts: codec.value.encode(texts), "array<int>", sanitized_text()
        ),
    )


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`.

    A null array decodes to an empty string. Null IDs, unknown IDs and invalid UTF-8 become U+FFFD.
    """
    codec = _broadcast_codec(df, ranks_path, SPLIT_PATTERN)
    ids = coalesce("ids", array().cast("array<int>"))
    return df.withColumn(
        "decoded",
        apply_blockwise_udf(
            lambda id_lists: codec.value.decode(id_lists), "string", ids
        ),
    )


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Equivalent to `encode_texts` followed by `decode_ids`, but uses one Python worker per task instead of two."""
    codec = _broadcast_codec(docs, ranks_path, pattern)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    results = docs.withColumn(
        "ids",
        apply_blockwise_udf(
            round_trip, "ids array<int>, decoded string", sanitized_text()
        ),
    )
    return results.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})


def _broadcast_codec(df: DataFrame, ranks_path: str, pattern: str) -> Broadcast:
    """Broadcast a `Codec`, so that each worker reuses it and its lazily built state across tasks."""
    spark = configure_workers(df.sparkSession)
    return spark.sparkContext.broadcast(
        Codec(parse_ranks(read_vocabulary(spark, ranks_path)), pattern)
    )


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a rank file in which each line holds a Base64-encoded token and its rank."""
    fields = content.split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[0::2], fields[1::2], strict=True)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must rank all 256 single bytes")
    return ranks


class Codec:
    """BPE encoder and decoder for Arrow arrays. Lookup tables are built lazily on first use."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("A split pattern must have no capturing groups")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._pattern.pattern == SPLIT_PATTERN:
            packed = self._known_parts.joined(_split_before_words(texts))
        else:
            pieces = list(map(self._pattern.findall, texts.to_pylist()))
            packed = self._known_pieces.joined(pa.array(pieces, pa.list_(pa.string())))
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            counts_to_offsets([len(row) // ids.itemsize for row in packed]), ids
        )

    def decode(
        self, id_lists: pa.ListArray, chunk_size: int = IDS_PER_CHUNK
    ) -> pa.Array:
        """Decode each ID list in chunks, buffering incomplete UTF-8 sequences across chunk boundaries."""
        lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
        chunk_counts = -(-lengths // chunk_size)
        offsets = counts_to_offsets(lengths)
        starts = (
            np.repeat(offsets[:-1], chunk_counts)
            + ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_size
        )
        chunks = iter(
            self._spelt(
                pa.ListArray.from_arrays(
                    np.append(starts, offsets[-1]), id_lists.flatten()
                )
            )
        )
        return pa.array(
            [
                "".join(streamed(islice(chunks, count)))
                for count in chunk_counts.tolist()
            ],
            pa.string(),
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each chunk of IDs, then flush the remainder. A chunk may be a single ID."""
        return streamed(
            self._spelt(pa.array([ids], pa.list_(pa.int32())))[0] for ids in chunks
        )

    def _spelt(self, id_lists: pa.ListArray) -> list[bytes]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), b""
        ).to_pylist()

    @cached_property
    def _known_pieces(self) -> BoundedCache:
        transducer = MergeTransducer(self._ranks)
        return BoundedCache(
            lambda piece: transducer.encode(piece.encode()), MAX_CACHED_PIECES
        )

    @cached_property
    def _known_parts(self) -> BoundedCache:
        """Encoding cache like `_known_pieces`, keyed by the parts from `_split_before_words` (mostly single pieces)."""
        transducer = MergeTransducer(self._ranks)
        split = self._pattern.findall

        def encode_part(part: str) -> bytes:
            pieces = split(part)
            return (
                transducer.encode(part.encode())
                if len(pieces) == 1
                else b"".join(map(cache.__getitem__, pieces))
            )

        cache = BoundedCache(encode_part, MAX_CACHED_PIECES)
        return cache

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID. The last entry is the replacement for unknown IDs."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [
                tokens_by_id.get(rank, "�".encode())
                for rank in range(max(tokens_by_id) + 2)
            ],
            pa.binary(),
        )


def _split_before_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before spaces that are not followed by whitespace.

    SPLIT_PATTERN starts a match at every such space, so the parts can be pre-tokenized independently and
    the regex runs only once per distinct part.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.Array.from_buffers(
        pa.string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), texts.buffers()[2]],
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), parts)
