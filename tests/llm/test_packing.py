import random
import statistics
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtally.llm import jobs
from railtally.llm.packing import (
    assemble_sequences,
    attention_cost,
    balance_chunks,
    pack_documents,
)
from railtally.llm.text_encoder import TextEncoder
from railtally.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import spark_settings

# Synthetic texts that stress normalization and splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ é ́x\xa0y z\x1c 12,5%",
    "a <|endoftext|> b",
    "한글 😀",
    "x" * 3000,
]


@cache
def loaded(vocabulary):
    tokenizer_json = Path(resolve_vocabulary_path(vocabulary)).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer, TextEncoder(tokenizer_json, end_id=1)


def expected_token_ids(texts, vocabulary=jobs.PACKING_VOCABULARY):
    return [
        [*loaded(vocabulary)[0].encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def run_packing(docs, vocabulary=jobs.PACKING_VOCABULARY, **options):
    return pack_documents(
        docs, resolve_vocabulary_path(vocabulary), end_id=1, **options
    )


def get_sequence_lengths(pieces):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return sequence_lengths


@given(
    st.lists(
        st.text() | st.text("aJsÉßÞ×Σİ'.,!)1 \n\x0b\x1c\xa0\u030c", max_size=12),
        min_size=20,
        max_size=20,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoded = loaded(jobs.PACKING_VOCABULARY)[1].encode(pa.array(texts))
    assert [
        np.frombuffer(ids, np.uint16).tolist() for ids in encoded
    ] == expected_token_ids(texts)


@given(st.lists(st.integers(1, 16)))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    num_sequences = -(-sum(lengths) // 16)
    sequence_lengths = [0] * num_sequences
    costs = [0.0] * num_sequences
    remaining = list(lengths)
    for chunk, chunk_offset, length, sequence, offset in balance_chunks(
        lengths, 16, 0.25
    ):
        assert (
            remaining[chunk] == max(remaining)
            and chunk_offset == lengths[chunk] - remaining[chunk]
            and offset == sequence_lengths[sequence]
        )
        candidates = [
            (cost, i)
            for i, cost in enumerate(costs)
            if sequence_lengths[i] + remaining[chunk] <= 16
        ]
        assert (
            (sequence, length) == (min(candidates)[1], remaining[chunk])
            if candidates
            else length == 16 - min(sequence_lengths)
        )
        remaining[chunk] -= length
        sequence_lengths[sequence] += length
        costs[sequence] += attention_cost(length, 0.25)
    assert not any(remaining) and all(
        sequence_length <= 16 for sequence_length in sequence_lengths
    )


def test_balancing_has_lower_cost_variance_than_concatenation():
    rng = random.Random(1)
    lengths = [rng.choice([30, 60, 900]) for _ in range(600)]
    balanced_costs, concat_costs, position = Counter(), Counter(), 0
    for placement in balance_chunks(lengths, 2048, 1 / 512):
        balanced_costs[placement.sequence] += attention_cost(placement.length, 1 / 512)
    for length in lengths:
        head_length = min(length, 2048 - position % 2048)
        concat_costs[position // 2048] += attention_cost(head_length, 1 / 512)
        concat_costs[position // 2048 + 1] += attention_cost(
            length - head_length, 1 / 512
        )
        position += length
    assert statistics.pstdev(balanced_costs.values()) < 0.7 * statistics.pstdev(
        concat_costs[n] for n in range(position // 2048)
    )


@pytest.mark.parametrize("vocabulary", [jobs.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_pieces_contain_each_token_exactly_once(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *[generate_text(seed, 3 * seed) for seed in range(30)],
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "start", "ids")
    pieces = run_packing(docs, vocabulary, capacity=128, pool_bytes=50_000).collect()
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(token_ids_by_doc[piece["doc_id"]])
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert [
        token_ids_by_doc[doc_id] for doc_id in range(len(texts))
    ] == expected_token_ids(texts, vocabulary)
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(
        sequence_lengths.values()
    ) <= 128 and sequence_lengths.total() > 0.99 * 128 * len(sequence_lengths)


def test_packs_all_tokens_of_duplicate_and_null_id_rows(spark):
    docs = documents(spark, [(7, "one two")] * 300 + [(None, "one"), (None, None)])
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        pieces = run_packing(docs, capacity=6, pool_bytes=500).collect()
    assert sum(piece["length"] for piece in pieces if piece["doc_id"] == 7) == 900
    assert sum(piece["length"] for piece in pieces if piece["doc_id"] is None) == 3
    assert max(get_sequence_lengths(pieces).values()) == 6


def test_layout_is_independent_of_partitioning(spark):
    rows = [(seed, generate_text(seed % 7, 20)) for seed in range(40)]
    single_partition_pieces, multi_partition_pieces = (
        run_packing(
            documents(spark, rows[::step], num_partitions), capacity=100
        ).collect()
        for step, num_partitions in [(1, 1), (-1, 5)]
    )
    assert sorted(single_partition_pieces) == sorted(multi_partition_pieces)


def test_empty_input_returns_no_pieces(spark):
    assert run_packing(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("text", "padding"), [("a b c", []), ("a b c d", [9, 9, 9])])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    (sequence,) = assemble_sequences(
        run_packing(documents(spark, [(1, text)]), capacity=8), capacity=8, pad_id=9
    ).collect()
    assert (
        np.frombuffer(sequence["ids"], "<u4").tolist()
        == expected_token_ids([text])[0] + padding
    )


def test_assembly_ignores_null_and_duplicate_pieces(spark):
    pieces = run_packing(documents(spark, [(1, "a b c d")]), capacity=8)
    pieces = spark.createDataFrame(pieces.toArrow())
    dirty_pieces = pieces.union(pieces).unionByName(
        pieces.selectExpr("sequence_id", "'mine' AS tokens"), True
    )
    assert (
        assemble_sequences(dirty_pieces, capacity=8).collect()
        == assemble_sequences(pieces, capacity=8).collect()
        != []
    )
    assert assemble_sequences(pieces.limit(0)).collect() == []


def test_job_reports_checksum_for_each_piece(spark, small_sample_dir):
    doc_ids, texts = zip(
        *read_parquet_rows(small_sample_dir, "documents", "doc_id", "text")
    )
    token_ids_by_doc = dict(zip(doc_ids, expected_token_ids(texts)))
    pieces = jobs.packed_pieces(spark, small_sample_dir).collect()
    for doc_id, start, length, checksum, num_tokens, *_ in pieces:
        assert (num_tokens, checksum) == (
            len(token_ids_by_doc[doc_id]),
            zlib.crc32(np.array(token_ids_by_doc[doc_id][start:][:length], "<u4")),
        )
    sequence_lengths = get_sequence_lengths(pieces)
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids_by_doc.values()))
        > 2048 * (len(sequence_lengths) - 1)
    )
