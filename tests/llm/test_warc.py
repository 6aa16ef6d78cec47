import gzip
import io
import random
from collections import Counter
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from railtally.llm import definitions, jobs
from railtally.llm.page_archive import read_archive_inventory, archive_pages
from railtally.llm.warc import WarcSource, WarcWriter, read_warc, register, write_warc
from railtally.llm.warc_records import (
    CorruptArchiveError,
    compress_gzip_member,
    read_records,
    serialize_record,
)
from tests.llm.support import (
    assert_equals_sql,
    generate_text,
    rows_to_arrow,
    to_multiset,
    with_conflicting_columns,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
RECORDS_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

# Synthetic content that looks like the start of another record.
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
BLOCKS = [
    b"first",
    b"",
    FAKE_RECORD_HEADER.encode(),
    random.Random(1).randbytes(70_000),
    b"last",
]
COMPRESSION_VARIANTS = {
    "plain": b"".join,
    "members with sizes": lambda records: b"".join(
        compress_gzip_member(record, 6) for record in records
    ),
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


def record(kind, block, uri=None):
    return serialize_record([("WARC-Type", kind), ("WARC-Target-URI", uri)], block)


def open_bytes(content):
    return io.BufferedReader(io.BytesIO(content))


@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
@pytest.mark.parametrize("wanted", [range(5), [1, 4], []])
def test_reads_any_subset_of_blocks(packing, wanted):
    content = COMPRESSION_VARIANTS[packing](
        [record("resource", block) for block in BLOCKS]
    )
    actual = [
        warc_record.read_content()[1] if n in wanted else None
        for n, warc_record in enumerate(read_records(open_bytes(content)))
    ]
    assert actual == [block if n in wanted else None for n, block in enumerate(BLOCKS)]


@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
def test_detects_truncated_file_even_when_blocks_are_skipped(packing):
    with pytest.raises(CorruptArchiveError):
        list(
            read_records(
                open_bytes(
                    COMPRESSION_VARIANTS[packing]([record("resource", BLOCKS[3])])[
                        :-100
                    ]
                )
            )
        )


def test_handles_folded_repeated_and_injected_headers():
    raw_record = b"WARC/1.0\nwarc-TYPE:  request\nNote: a\n\tb\nNote: c\nContent-Length: 0\n\n\n\n"
    first, second = read_records(
        open_bytes(raw_record + record("resource", b"", "x\r\nWARC-Type: forged"))
    )
    assert first.headers == {
        "warc-type": "request",
        "note": "a b, c",
        "content-length": "0",
    }
    assert (second.headers["warc-type"], second.headers["warc-target-uri"]) == (
        "resource",
        "x%0D%0AWARC-Type: forged",
    )


@pytest.fixture(scope="module")
def mixed_archive(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("mixed")
    records = [
        record("warcinfo", b"0"),
        record("request", b"11", "http://a/x"),
        record("response", b"222", "http://b/y"),
    ]
    (archive_dir / "plain.warc").write_bytes(b"".join(records))
    (archive_dir / "notes.txt").write_text("not an archive")
    return str(archive_dir)


@pytest.mark.parametrize(
    ("condition", "lengths"),
    [
        ("record_type = 'response'", [3]),
        ("record_type IN ('request', 'warcinfo') AND content_length >= 2", [2]),
        ("target_uri != 'http://a/x'", [3]),
        ("target_uri IS NULL", [1]),
        ("target_uri NOT LIKE 'http://b%' AND payload = '11'", [2]),
    ],
)
def test_header_predicates_are_pushed_down(spark, mixed_archive, condition, lengths):
    result_df = read_warc(spark, mixed_archive, where=condition)
    assert [row["content_length"] for row in result_df.collect()] == lengths
    assert (
        "Filter (" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == ("payload" in condition)


def test_predicate_can_reference_unselected_columns(spark, mixed_archive):
    assert read_warc(
        spark, mixed_archive, ["payload"], "record_type = 'response'"
    ).collect() == [(b"222",)]


@pytest.mark.parametrize(
    "load",
    [read_warc, lambda spark, path: register(spark).read.format("warc").load(path)],
)
def test_dataframe_is_reusable_with_different_predicates(spark, mixed_archive, load):
    records = load(spark, mixed_archive)
    requests, responses = (
        records.where(records["record_type"] == record_type)
        for record_type in ("request", "response")
    )
    assert sorted(
        row["content_length"] for row in requests.union(responses).collect()
    ) == [2, 3]
    assert records.count() == 3


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # The request's payload is corrupted on purpose.
    corrupt_member = bytearray(compress_gzip_member(record("request", BLOCKS[3]), 6))
    corrupt_member[-2000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        compress_gzip_member(record("response", b"one"), 6)
        + corrupt_member
        + compress_gzip_member(record("response", b"two"), 6)
    )
    archive_dir = str(tmp_path)
    responses = read_warc(spark, archive_dir, where="record_type = 'response'")
    assert [row["payload"] for row in responses.collect()] == [b"one", b"two"]
    assert read_warc(spark, archive_dir, ["record_type"]).count() == 3
    assert [
        row["payload"]
        for row in read_warc(spark, archive_dir, skipDamaged=True).collect()
    ] == [b"one"]
    with pytest.raises(PythonException, match="a.warc.gz"):
        read_warc(spark, archive_dir).collect()


def test_rolls_files_on_write_and_splits_large_files_on_read(spark, tmp_path):
    payloads = [random.Random(seed).randbytes(400_000) for seed in range(14)]
    records = spark.createDataFrame(
        rows_to_arrow(
            [({"WARC-Type": "resource"}, None, payload) for payload in payloads],
            RECORDS_SCHEMA,
        )
    )
    write_warc(records.coalesce(1), tmp_path.as_uri(), fileBytes=4 << 20)
    result_df = read_warc(spark, tmp_path.as_uri(), partitionBytes=1 << 20)
    actual = result_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row["payload"] for row in actual) == Counter(payloads)
    assert (
        len(to_multiset(actual, "file")) == 2 and len(to_multiset(actual, "task")) == 5
    )
    assert all(
        gzip.decompress(Path(file).read_bytes()).startswith(b"WARC/1.1\r\n")
        for (file,) in to_multiset(actual, "file")
    )


def test_files_from_uncommitted_attempt_are_not_visible(spark, tmp_path):
    writer = WarcWriter({"path": tmp_path.as_uri()})
    batches = rows_to_arrow([(None, None, None)], RECORDS_SCHEMA).to_batches()
    writer.write(iter(batches))
    writer.commit([writer.write(iter(batches))])
    assert to_multiset(
        read_warc(spark, str(tmp_path)).collect(), "record_type", "payload"
    ) == {(None, b""): 1}


def test_archives_edge_case_pages_and_deduplicates_large_payloads(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text(1, 200_000) + FAKE_RECORD_HEADER
    rows = [
        (1, "u", large_html),
        (2, None, large_html),
        (2, None, large_html),
        (None, "u\r\n", large_html),
    ]
    rows += [
        (3, "u", small_html),
        (4, "u", small_html),
        (5, "u", None),
        (6, "u", ""),
        (7, "u", huge_html),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows_to_arrow(rows, PAGES_SCHEMA)), "payload", "content"
    )
    archive_pages(pages, str(tmp_path))

    def make_entry(page_id, html, refers_to=None):
        payload = html.encode()
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )

    expected = [
        make_entry(1, large_html, 2),
        make_entry(2, large_html),
        make_entry(2, large_html, 2),
        make_entry(None, large_html, 2),
    ]
    expected += [
        make_entry(3, small_html),
        make_entry(4, small_html),
        make_entry(5, ""),
        make_entry(6, ""),
        make_entry(7, huge_html),
    ]
    assert Counter(
        map(tuple, read_archive_inventory(spark, str(tmp_path)).collect())
    ) == Counter(expected)
    records = read_warc(spark, str(tmp_path)).collect()
    assert len(to_multiset(records, "record_id")) == len(rows)
    assert all(
        row["payload"] == b"" for row in records if row["record_type"] == "revisit"
    )


@pytest.mark.parametrize("count", [0, 600])
def test_job_matches_reference_sql(spark, tmp_path, count):
    rows = [
        (
            n,
            f"http://example.org/{n}",
            generate_text(n % 3 and n % 50, 100 + n % 3 * n % 200),
        )
        for n in range(count)
    ]
    pq.write_table(
        rows_to_arrow(
            rows + [(n + count, "u", generate_text(0, 300)) for n in range(count // 2)],
            PAGES_SCHEMA,
        ),
        tmp_path / "pages.parquet",
    )
    assert_equals_sql(
        jobs.archived_pages(spark, str(tmp_path)),
        tmp_path,
        "pages",
        definitions.ARCHIVED_PAGES_SQL,
    )


@pytest.mark.parametrize(
    ("path", "location"),
    [
        ("/a/", "hdfs://nn:1/a"),
        ("a:b", "hdfs://nn:1/home/a:b"),
        ("file:/a", "file:///a"),
        ("s3a://b/a", "s3a://b/a"),
    ],
)
def test_path_without_scheme_resolves_to_default_filesystem(path, location):
    source = WarcSource({"path": path})
    source.working_folder = "hdfs://nn:1/home"
    assert source._located_options()["path"] == location


def test_archive_matches_python_reference_and_rejects_overwrite(spark, tmp_path):
    rng = random.Random(4)
    payloads = [None, "", "é" * 499 + "a", "é" * 500, "x" * 1500]
    rows = [(rng.randrange(30), f"http://{n}", rng.choice(payloads)) for n in range(80)]
    rows += [(99, "http://same", payloads[-1])] * 150
    expected, canonical_page_ids = Counter(), {}
    for page_id, _, html in sorted(rows, key=lambda row: -row[0]):
        payload = (html or "").encode()
        refers_to = canonical_page_ids.get(payload) if len(payload) >= 1000 else None
        canonical_page_ids.setdefault(payload, page_id)
        record_type = "response" if refers_to is None else "revisit"
        expected[
            page_id, len(payload), sha1(payload).hexdigest(), record_type, refers_to
        ] += 1

    pages = spark.createDataFrame(rows_to_arrow(rows, PAGES_SCHEMA))
    archive_pages(pages, str(tmp_path))
    with pytest.raises(FileExistsError):
        archive_pages(pages, str(tmp_path))
    assert (
        Counter(map(tuple, read_archive_inventory(spark, str(tmp_path)).collect()))
        == expected
    )
