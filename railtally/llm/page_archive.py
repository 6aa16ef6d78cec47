"""Archive web pages as WARC records, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)

from railtally.llm.frames import prepare_document_join, salted_join
from railtally.llm.runtime import Materializer, kept, working_tables
from railtally.llm.warc import read_warc, write_warc
from railtally.sources import files

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html`, with the UTF-8 encoded HTML as its payload.

    Among identical payloads of at least `min_revisit_bytes`, the row with the largest `page_id` becomes the
    response record and the others become revisit records. Smaller payloads are always responses. A null `page_id`
    sorts lowest, and ties go to the first row by `url`. A null `html` is treated as empty, and a null `url` as
    `about:blank`. Other columns are ignored, and empty input produces an empty folder. A folder that already
    holds data raises `FileExistsError`, because a rerun would append every page again.
    """
    if files.has_entries_without_prefix(pages.sparkSession, str(folder), "_"):
        raise FileExistsError(
            f"{folder} isn't empty; archive the pages in a new folder"
        )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    df = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256: SHA-1 is the WARC convention, but it is vulnerable to crafted collisions.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    with working_tables(pages.sparkSession) as materialize:
        write_warc(
            _build_warc_records(
                _mark_revisits(df, min_revisit_bytes, materialize), warc_date
            ),
            folder,
        )


def read_archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each archived record.

    The size and SHA-1 digest are computed from the stored payload. A revisit inherits them from its response, and
    its `refers_to` is that response's `page_id`. All three are null if the response is missing.
    """
    page_id = (
        try_element_at("headers", lit(PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id")
    )
    payload_cols = octet_length("payload").cast("long").alias("payload_bytes"), sha1(
        "payload"
    ).alias("payload_digest")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        return read_warc(
            spark,
            folder,
            ["record_type", "headers", *columns],
            col("record_type") == record_type,
        )

    responses = kept(
        read_records("response", "record_id", "payload").select(
            page_id, *payload_cols, "record_type", "record_id"
        )
    )
    response_id = col("refers_to").alias("record_id")
    revisits = kept(
        read_records("revisit", "refers_to").select(page_id, "record_type", response_id)
    )
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    originals = kept(
        revisits.groupBy("record_id")
        .count()
        .join(originals, "record_id")
        .dropDuplicates(["record_id"])
    )
    resolved_revisits = salted_join(
        revisits, originals, ["record_id"], "count", ["page_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id", "count"
    )


def _mark_revisits(
    df: DataFrame, min_revisit_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add `owner` (page_id of the payload's response), `repeat` (distinguishes duplicate rows) and a `revisit` flag."""
    is_large = (octet_length("payload") >= min_revisit_bytes).alias("is_large")
    page_counts = materialize(df.groupBy("content", "page_id", is_large).count())
    groups = page_counts.where("is_large").groupBy("content")
    groups = materialize(
        groups.agg(
            F.max("page_id").alias("owner"), F.sum("count").alias("copies")
        ).where("copies > 1")
    )
    # Numbering materializes the payloads again, so skip it unless a page is duplicated; every row would get 1 anyway.
    df = (
        df.withColumn("repeat", lit(1))
        if page_counts.where("count > 1").isEmpty()
        else _number_duplicate_rows(df, materialize)
    )
    df = salted_join(df, groups, ["content"], "copies", ["page_id", "repeat"], "left")
    is_owner = col("page_id").eqNullSafe(col("owner")) & (col("repeat") == 1)
    return df.withColumn("revisit", col("copies").isNotNull() & ~is_owner)


def _number_duplicate_rows(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Add `repeat`: 1 for the first row by url of each page_id and payload, and a unique number for the others."""
    df = materialize(df.withColumn("row", monotonically_increasing_id() + 2))
    first_rows = df.groupBy("content", "page_id").agg(
        F.min(struct("url", "row"))["row"].alias("row")
    )
    marked_df = df.join(
        prepare_document_join(first_rows.select("row", lit(1).alias("repeat"))),
        "row",
        "left",
    )
    return marked_df.withColumn("repeat", coalesce("repeat", "row")).drop("row")


def _build_warc_records(df: DataFrame, warc_date: str) -> DataFrame:
    def build_record_id(page_id_col: str, repeat: Column) -> Column:
        digest = md5(
            concat_ws("/", lit(warc_date), F.hex("content"), repeat, page_id_col)
        )
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = col("revisit")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id", col("repeat")),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("owner", lit(1))),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    return df.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(HTTP_HEADER_PREFIX), octet_length("payload").cast("string"))
        .cast("binary")
        .alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
