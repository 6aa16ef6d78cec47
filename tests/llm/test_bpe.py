import codecs
import random
from array import array
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm import jobs
from railtally.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_ids,
    encode_and_decode,
    encode_texts,
    parse_ranks,
)
from railtally.llm.transducer import MergeTransducer
from railtally.llm.utf8 import Utf8StreamDecoder
from railtally.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    to_multiset,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def vocabulary(name=jobs.BYTE_RANKS_FILE):
    ranks = parse_ranks(Path(resolve_vocabulary_path(name)).read_text())
    return ranks, Codec(ranks), make_tiktoken_encoding(ranks)


@pytest.mark.parametrize("name", [jobs.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=300)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aeinst '\n\t\x1c\x85\xa0\u2003\u3000.=-0é한😀", max_size=80)
)
def test_encoding_matches_tiktoken_and_round_trips(name, text):
    _, codec, reference = vocabulary(name)
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode_ordinary(text)]
    assert codec.decode(ids).to_pylist() == [text]


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_tiktoken_with_unreachable_tokens_and_small_cache(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, max_arcs=40)
    reference = make_tiktoken_encoding(ranks)
    for _ in range(100):
        piece = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert array(
            "i", transducer.encode(piece.encode())
        ).tolist() == reference.encode_ordinary(piece)


@pytest.mark.parametrize(
    "piece",
    ["a" * 3000, "=" * 3000, generate_text(1, 600).replace(" ", "")],
    ids=["a", "=", "letters"],
)
def test_emits_tokens_with_bounded_lookahead(piece):
    ranks, _, reference = vocabulary()
    max_token_length = max(map(len, ranks))
    emitted = b""
    for bytes_read, ids in MergeTransducer(ranks).emissions(piece.encode()):
        assert bytes_read - len(emitted) <= 2 * max_token_length
        emitted += reference.decode_bytes(array("i", ids).tolist())
    assert emitted == piece.encode()


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from(
            [b"\xf0\x9f", b"\x98", b"\x80", b"\xe0", b"\xed\xa0", b"\xc3"]
        )
    )
)
def test_stream_decoder_handles_arbitrary_byte_chunks(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.close()]) == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_decode_stream_emits_character_on_its_final_token():
    ranks, codec, _ = vocabulary()
    id_chunks = [[ranks[bytes([byte])]] for byte in "a한".encode()]
    assert list(codec.decode_stream(id_chunks)) == ["a", "", "", "한", ""]


@pytest.mark.parametrize("portion_ids", [1, 2, 3, 256])
def test_multibyte_characters_span_chunks_but_not_rows(portion_ids):
    texts = ["한😀é".encode() * 70, b"", "😀".encode()[:3], "😀".encode()[3:]]
    decoded = Codec(BYTE_RANKS).decode(
        pa.array([[0], *map(list, texts)], pa.list_(pa.int32()))[1:], portion_ids
    )
    assert decoded.to_pylist() == [text.decode(errors="replace") for text in texts]


def test_encode_and_decode_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), *[(None, "😀 é" * 5000)] * 2]
    ranks_path = resolve_vocabulary_path(jobs.BYTE_RANKS_FILE)
    actual = encode_and_decode(
        with_conflicting_columns(documents(spark, rows), "ids", "decoded"), ranks_path
    ).collect()
    assert to_multiset(actual, "doc_id", "decoded") == {
        (1, ""): 1,
        (2, ""): 1,
        rows[-1]: 2,
    }
    assert_conflicting_columns_preserved(actual)
    assert encode_and_decode(documents(spark, []), ranks_path).collect() == []


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a  b \n"),
        (3, " a  b \n"),
        (None, "<|endoftext|>"),
        (4, generate_text(0, 30_000) + "😀" * 9000),
    ]
    ranks_path = resolve_vocabulary_path(jobs.BYTE_RANKS_FILE)
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    actual = decode_ids(encode_texts(docs, ranks_path), ranks_path).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(rows, 0, 1)
    assert all(
        row["ids"] == vocabulary()[2].encode_ordinary(row["text"] or "")
        for row in actual
    )
    assert all(row["decoded"] == (row["text"] or "") for row in actual)
    assert_conflicting_columns_preserved(actual)
    assert (
        decode_ids(encode_texts(documents(spark, []), ranks_path), ranks_path).collect()
        == []
    )


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    ranks = vocabulary()[0]
    id_lists = [None, [], [ranks[b"a"], None, -5, 10**6], [ranks[b"\xc3"]]]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    actual = decode_ids(ids_df, resolve_vocabulary_path(jobs.BYTE_RANKS_FILE)).collect()
    assert [row["decoded"] for row in actual] == ["", "", "a���", "�"]


def test_custom_split_pattern_allows_merges_across_words():
    ranks = vocabulary()[0]
    text = "of the  people,\nby the people"
    reference = tiktoken.Encoding(
        "lines", pat_str=r".+|\n", mergeable_ranks=ranks, special_tokens={}
    )
    assert Codec(ranks, r".+|\n").encode(pa.array([text, ""])).to_pylist() == [
        reference.encode_ordinary(text),
        [],
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        parse_ranks("YQ== 0")


def test_job_reports_digests_of_ids_and_text(spark, small_sample_dir):
    def build_expected_row(doc_id, text):
        ids = vocabulary()[2].encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in read_parquet_rows(small_sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(
        map(tuple, jobs.token_round_trip(spark, small_sample_dir).collect())
    ) == sorted(expected)
