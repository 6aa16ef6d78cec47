"""Cost-balanced packing of documents into training sequences.

With attention masked to each piece, a piece of n tokens costs about n + w n^2. Equally full sequences
can therefore differ widely in cost, and a training step waits for the most expensive one. Pieces are
hash-partitioned into pools of a few hundred sequences. Within a pool they are placed longest first,
each in the lowest-cost sequence that still has room for it.
"""

import heapq
from array import array
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    repeat,
    unhex,
    when,
    xxhash64,
)

from railtally.functions.columns import collect_sorted_list
from railtally.llm.blocks import ROW_BYTES, block_slices
from railtally.llm.frames import estimate_num_partitions, stash_input_columns
from railtally.llm.text_encoder import TextEncoder
from railtally.llm.vocabularies import read_vocabulary
from railtally.workers import configure_workers

CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
CHUNK_DDL = "doc_id long, start long, doc_tokens long, ids binary"
PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    | {"cost": pa.float64(), "ids": pa.binary()}
)
PIECE_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"

ENCODE_BATCH_BYTES = 6 << 20
ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    quadratic_weight: float = 1 / 4096,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (contiguous from 0), `cost` and `ids` (little-endian unsigned 32-bit). A document
    is split only if it exceeds `capacity` or no sequence has room for it. Each pool covers about
    `pool_bytes` of text and wastes less than one sequence.

    A null or empty text encodes to just `end_id`. Every row is packed, even if its `doc_id` is null or
    duplicated. Length ties are broken by `doc_id`, and cost ties in favour of the earlier sequence. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = configure_workers(docs.sparkSession)
    encoder = TextEncoder(read_vocabulary(spark, tokenizer_path), end_id)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_type = encoder.id_type
    texts = stash_input_columns(docs).select("doc_id", "text")
    num_pools = estimate_num_partitions(
        texts, octet_length("text") + ROW_BYTES, pool_bytes
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                _tokenize_into_chunks(batch, broadcast_encoder.value, capacity),
                CHUNK_SCHEMA,
            )

    def pack_pool(
        pool_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = pool_key[0].as_py() << 32
        for chunks in _portions(batches, 4 * pool_bytes):
            pieces = _to_record_batch(
                _pack_chunks(
                    chunks, id_type, next_sequence_id, capacity, quadratic_weight
                ),
                PIECE_SCHEMA,
            )
            next_sequence_id = max(pieces["sequence_id"].to_pylist()) + 1
            yield pieces

    chunks = texts.mapInArrow(tokenize, CHUNK_DDL)
    pooled_chunks = chunks.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids"), lit(num_pools))
    )
    return pooled_chunks.groupBy("pool").applyInArrow(pack_pool, PIECE_DDL)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `piece_lengths` for the attention mask, `cost` and the padded `ids`.

    A sequence is padded to `capacity` unless its length is a power of two. Pieces are deduplicated, and those with
    a null in any required column are dropped. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    valid_pieces = pieces.select(
        "sequence_id", "offset", "length", "cost", "ids"
    ).dropna()
    pieces = valid_pieces.repartition("sequence_id").dropDuplicates(
        ["sequence_id", "offset"]
    )
    sequences = pieces.groupBy("sequence_id").agg(
        collect_sorted_list("length", "offset").alias("piece_lengths"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0)
        .otherwise(capacity - col("tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    return sequences.withColumn("ids", concat("ids", padding))


class Placement(NamedTuple):
    chunk: int
    skipped: int
    length: int
    sequence: int
    offset: int


def attention_cost(length: int, quadratic_weight: float) -> float:
    return length + quadratic_weight * length * length


def balance_chunks(
    lengths: Sequence[int], capacity: int, quadratic_weight: float
) -> Iterator[Placement]:
    """Bin-pack chunks of at most `capacity` tokens into the minimum number of sequences, longest first.

    If a chunk fits in no sequence, it is split: its head fills the emptiest sequence and the remainder is requeued.
    """
    pending = [(-length, chunk, 0) for chunk, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths never increase, so a sequence with enough room remains a candidate until it receives a piece.
    fill_heap = [(0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))]
    cost_heap = []
    while pending:
        neg_length, chunk, chunk_offset = heapq.heappop(pending)
        remaining = -neg_length
        while fill_heap and fill_heap[0][0] + remaining <= capacity:
            fill, cost, sequence = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (cost, sequence, fill))
        if cost_heap:
            cost, sequence, fill = heapq.heappop(cost_heap)
        else:
            fill, cost, sequence = heapq.heappop(fill_heap)
        length = min(remaining, capacity - fill)
        if length < remaining:
            heapq.heappush(pending, (length - remaining, chunk, chunk_offset + length))
        heapq.heappush(
            fill_heap,
            (fill + length, cost + attention_cost(length, quadratic_weight), sequence),
        )
        yield Placement(chunk, chunk_offset, length, sequence, fill)


def _tokenize_into_chunks(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int
) -> Iterator[tuple]:
    id_width = array(encoder.id_type).itemsize
    blocks = (
        batch["text"][rows] for rows in block_slices(batch["text"], ENCODE_BATCH_BYTES)
    )
    encoded = (ids for block in blocks for ids in encoder.encode(block))
    for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
        num_tokens = len(ids) // id_width
        for start in range(0, num_tokens, capacity):
            yield doc_id, start, num_tokens, ids[
                start * id_width : (start + capacity) * id_width
            ]


def _portions(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Yield a pool as one table, or as several if skew from identical rows pushes it past `max_bytes`."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= max_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_chunks(
    chunks: pa.Table,
    id_type: str,
    first_sequence_id: int,
    capacity: int,
    quadratic_weight: float,
) -> Iterator[tuple]:
    sorted_chunks = chunks.sort_by([(name, "ascending") for name in CHUNK_SCHEMA.names])
    doc_ids, starts, doc_tokens, packed_ids = (
        sorted_chunks[name].to_pylist() for name in CHUNK_SCHEMA.names
    )
    ids = [np.frombuffer(chunk, id_type).astype("<u4") for chunk in packed_ids]
    for chunk, chunk_offset, length, sequence, offset in balance_chunks(
        [*map(len, ids)], capacity, quadratic_weight
    ):
        metadata = (
            doc_ids[chunk],
            starts[chunk] + chunk_offset,
            length,
            doc_tokens[chunk],
            first_sequence_id + sequence,
            offset,
        )
        yield *metadata, attention_cost(length, quadratic_weight), ids[chunk][
            chunk_offset : chunk_offset + length
        ].tobytes()


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(values) for values in zip(*rows)], schema=schema)
