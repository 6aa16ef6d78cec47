"""Stream fragments into one file per monthly document, page or chart.

    external_context.json/period=2024-05/lines=0..63/line-7.json

Fragments are sorted and concatenated into small chunks in parallel. A single task then copies each file's chunks in
order, holding one batch in memory regardless of file size. Files are created and replaced atomically.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from io import BufferedReader
from itertools import dropwhile, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_set,
    concat,
    explode,
    lit,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from railtally.functions.columns import collect_sorted_list
from railtally.operators.fragments import DocumentFragments
from railtally.operators.groups import SLICE_COLUMN, slice_by_row_number
from railtally.sources import files, task_files
from railtally.sources.formats import DOCUMENT_PER_FILE
from railtally.sources.published import PublishedTable, Scope, line_range_label
from railtally.sources.scratch import run_through
from railtally.sources.store import empty_table
from railtally.sources.text_files import flat_map_rows
from railtally.vocabulary import MONTH_KEYS
from railtally.workers import configure_workers

# Each fragment counts as this many rows towards the group size limit, giving 200 fragments per chunk.
FRAGMENT_ROW_WEIGHT = 500

# Files are read in chunks of this size, each extended to the next newline.
CHUNK_BYTES = 100_000
CHUNK_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "period": pa.string(),
        "file": pa.string(),
        "text": pa.string(),
    }
)
FILE_NAME_PATTERN = re.compile(r"line-(-?[0-9]+)")

# Sentinel section value that marks a file's month as processed, so its stale content is cleared.
_PROCESSED_MARKER = -1


def write(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DocumentFragments],
    overwrite_scope: Scope | None,
) -> None:
    """Write documents for several tables at once. Truncate the files of months in `overwrite_scope` with no document."""
    fragments = reduce(
        DataFrame.union,
        [
            _assign_fragment_files(spark, folder, *table, overwrite_scope)
            for table in tables.items()
        ],
    )
    chunk_text = array_join(collect_sorted_list("text", "position"), "").alias("text")
    sliced = slice_by_row_number(
        fragments.withColumn("text", concat("joint", "text")),
        "position",
        FRAGMENT_ROW_WEIGHT,
    )
    chunks = sliced.groupBy("file", "section", "joint", SLICE_COLUMN).agg(chunk_text)
    sorted_chunks = chunks.repartition("file").sortWithinPartitions(
        "file", "section", SLICE_COLUMN
    )
    sorted_chunks = sorted_chunks.selectExpr(
        "file", "section", "octet_length(joint) AS joint", "binary(text) AS content"
    )
    with files.temporary_folder(
        configure_workers(spark), folder, "_drafts"
    ) as staging_dir:
        write_partition = partial(
            _stream,
            files.qualify_path(spark, staging_dir),
            files.qualify_path(spark, folder),
        )
        run_through(sorted_chunks.mapInArrow(write_partition, "file string"))


def read_lines(table: PublishedTable, scope: Scope) -> DataFrame:
    """Read the files in `scope` as (line_id, period, file, text) rows, where text is a chunk of complete lines.

    Listing and reading run on the executors, because Spark's text source would keep every path on the driver.
    """
    spark, (root, _, name) = table.spark, table.path.rpartition("/")
    if not table.periods:
        return empty_table(spark, from_arrow_schema(CHUNK_SCHEMA))
    months = scope.months.select(
        *MONTH_KEYS,
        _build_file_path(name, line_range_label(table.width), lit("")).alias("folder"),
    ).dropna()
    repartitioned = months.repartition(spark.sparkContext.defaultParallelism, "folder")
    folders = repartitioned.groupBy("folder", "period").agg(
        collect_set("line_id").alias("line_ids")
    )
    return flat_map_rows(
        folders,
        partial(_read_file_chunks, files.qualify_path(configure_workers(spark), root)),
        CHUNK_SCHEMA,
    )


def _read_file_chunks(
    root: str, folder: str, period: str, line_ids: list[int]
) -> Iterator[tuple]:
    (filesystem, path), requested_ids = task_files.file_system(f"{root}/{folder}"), set(
        line_ids
    )
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if (
            entry.is_file
            and (match := FILE_NAME_PATTERN.match(entry.base_name))
            and int(match[1]) in requested_ids
        ):
            with BufferedReader(filesystem.open_input_file(entry.path)) as stream:
                while chunk := stream.read(CHUNK_BYTES) + stream.readline():
                    yield int(match[1]), period, folder + entry.base_name, chunk.decode(
                        errors="replace"
                    )


def _build_file_path(table: str, line_range: Column, file_name: Column) -> Column:
    return concat(
        lit(f"{table}/period="),
        url_encode("period"),
        lit("/lines="),
        line_range,
        lit("/"),
        file_name,
    )


def _assign_fragment_files(
    spark: SparkSession,
    folder: str,
    name: str,
    documents: DocumentFragments,
    overwrite_scope: Scope | None,
) -> DataFrame:
    table = PublishedTable(spark, f"{folder}/{name}")
    fragments = documents.fragments
    if name.endswith(".json") and not files.exists(
        spark, f"{table.path}/{DOCUMENT_PER_FILE}"
    ):
        files.publish_text(spark, table.path, DOCUMENT_PER_FILE, "")
    if table.periods and overwrite_scope:
        marker_columns = {
            "ending": explode(lit(list(documents.endings))),
            "section": lit(_PROCESSED_MARKER),
        }
        fragments = fragments.unionByName(
            overwrite_scope.months.withColumns(marker_columns), allowMissingColumns=True
        )
    file = _build_file_path(
        name, line_range_label(table.width), concat(lit("line-"), "line_id", "ending")
    )
    return fragments.select(file.alias("file"), "section", "position", "joint", "text")


def _stream(
    drafts: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, drafts), (_, folder) = map(task_files.file_system, (drafts, folder))
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for file, chunks in groupby(rows, itemgetter(0)):
        content = _iter_file_bytes(chunks)
        staged_path = f"{drafts}/{uuid4().hex}"
        target = f"{folder}/{file}"
        first_chunk = next(content, b"")
        if first_chunk or filesystem.get_file_info(target).size:
            with filesystem.open_output_stream(staged_path, compression=None) as stream:
                stream.write(first_chunk)
                for chunk in content:
                    stream.write(chunk)
            task_files.commit_file(filesystem, staged_path, target)
    yield from ()


def _iter_file_bytes(chunks: Iterable[tuple]) -> Iterator[bytes]:
    """Yield a file's bytes, stripping each section's leading separator. Yield nothing if section 0 is missing."""
    previous_section = None
    for _, section, separator_length, content in dropwhile(
        lambda chunk: chunk[1] == _PROCESSED_MARKER, chunks
    ):
        if previous_section is None and section != 0:
            return
        yield content if section == previous_section else content[separator_length:]
        previous_section = section
