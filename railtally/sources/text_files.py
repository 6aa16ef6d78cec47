"""Distributed listing and manifest-based reading of delivered text files.

Spark's built-in file sources skip names starting with `_` or `.`, can't open names containing a colon, keep every
path on the driver, and fail the whole job on one bad file. Inbox files come from third parties, so this module
builds the manifest as a DataFrame on the executors and reports each file failure as a row with an `error`.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from railtally.sources import files, task_files
from railtally.sources.scratch import checkpointed, write_with_metrics, staged
from railtally.workers import configure_workers

BLOCK_SETTING = "spark.railtally.textBlockBytes"
DEFAULT_BLOCK_BYTES = 32 << 20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
HEAD_BYTES = 64 << 10
BATCH_ROWS, BATCH_CHARS = 10_000, 4 << 20

MANIFEST_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "error": pa.string(),
    }
)
LINES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "line_no": pa.int64(),
        "text": pa.string(),
        "error": pa.string(),
    }
)

NOT_UTF8_ERROR = "The text isn't UTF-8"


def list_files(spark: SparkSession, paths: Iterable[str], suffix: str) -> DataFrame:
    """Recursively list the files ending in `suffix` as a manifest of path, size, modified_at and error.

    Each folder level is listed in parallel on the executors. Folders that can't be listed and entries that
    aren't regular files produce error rows. Raises FileNotFoundError if an input path doesn't exist.
    """
    roots = [
        files.qualify_path(
            configure_workers(spark), _require_existing_path(spark, str(path))
        )
        for path in paths
    ]
    folders_df = spark.range(0, 1, 1, 1).select(
        explode(lit(roots).cast("array<string>")).alias("path")
    )
    manifest_dfs = []
    while True:
        entries_df = flat_map_rows(
            folders_df, lambda path: _list_location(path, suffix), MANIFEST_SCHEMA
        )
        level_df, metrics = write_with_metrics(
            checkpointed, entries_df, folders=count_if("is_folder")
        )
        manifest_dfs.append(level_df.where("NOT is_folder").drop("is_folder"))
        if not metrics["folders"]:
            return reduce(DataFrame.union, manifest_dfs)
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        folders_df = (
            level_df.where("is_folder")
            .select("path")
            .repartition(num_partitions, "path")
        )


def read_lines(manifest_df: DataFrame) -> DataFrame:
    """Return path, block, line_no, text and error for each line of the files in a `list_files` manifest.

    Large files are split into blocks; sort by block and line_no to restore line order. A leading byte order mark
    is stripped. Lines with invalid UTF-8 have both text and an error, and a block that can't be fully read produces
    an error row with null text. The result is materialized, so reusing it doesn't read the files again.
    """
    block_bytes = _get_block_bytes(manifest_df.sparkSession)
    start_offsets = explode(
        sequence(lit(0), col("size") - 1, lit(block_bytes).cast("long"))
    ).alias("start")
    blocks_df = manifest_df.where("error IS NULL AND size > 0").select(
        "path", "size", start_offsets
    )
    return _read_blocks(
        blocks_df.withColumn("end", least(col("start") + block_bytes, "size")),
        _iter_block_lines,
    )


def read_whole_files(manifest_df: DataFrame) -> DataFrame:
    """Return path, text and error for each non-empty file. Intended for files that contain a single response."""
    non_empty_df = manifest_df.where("error IS NULL AND size > 0").selectExpr(
        "path", "size", "0L AS start", "size AS end"
    )
    return _read_blocks(
        non_empty_df, lambda stream, start, end: [stream.read(end)]
    ).drop("block", "line_no")


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no folder {path}")
    return path


def _get_block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_BYTES)))


def _read_blocks(
    blocks_df: DataFrame,
    split_fn: Callable[[BufferedReader, int, int], Iterable[bytes]],
) -> DataFrame:
    def read_block(path: str, size: int, start: int, end: int) -> Iterator[tuple]:
        filesystem, file_path = task_files.file_system(path)
        try:
            with filesystem.open_input_file(file_path) as file:
                if file.size() != size:
                    raise OSError("it is still being written")
                for line_no, content in enumerate(
                    split_fn(BufferedReader(file, 1 << 20), start, end)
                ):
                    yield path, start, line_no, *_decode_utf8(content)
        except OSError as error:
            yield path, start, None, None, f"The file can't be read: {error}"

    spark = blocks_df.sparkSession
    blocks_df, metrics = write_with_metrics(
        checkpointed, blocks_df, bytes=F.sum(col("end") - col("start") + HEAD_BYTES)
    )
    num_partitions = max(
        (metrics["bytes"] or 0) // DEFAULT_BLOCK_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return staged(
        flat_map_rows(
            blocks_df.repartition(num_partitions, "path", "start"),
            read_block,
            LINES_SCHEMA,
        )
    )


def _list_location(location: str, suffix: str) -> Iterator[tuple]:
    filesystem, path = task_files.file_system(location)
    try:
        if (file_info := filesystem.get_file_info(path)).is_file:
            yield _make_manifest_entry(location, file_info)
            return
        for name, entry in task_files.entries(filesystem, path):
            if entry and entry.type == fs.FileType.Directory:
                yield f"{location}/{name}", True, None, None, None
            elif name.endswith(suffix):
                yield _make_manifest_entry(f"{location}/{name}", entry)
    except OSError as error:
        yield f"{location}/", False, None, None, f"The folder can't be listed: {error}"


def _make_manifest_entry(location: str, entry: fs.FileInfo | None) -> tuple:
    if entry and entry.is_file:
        # Truncate to milliseconds, the precision of Hadoop file systems, so the timestamp survives a copy to them.
        return location, False, entry.size, entry.mtime_ns // 10**6 * 1000, None
    return (
        location,
        False,
        None,
        None,
        "This is no regular file" if entry else "The name isn't UTF-8",
    )


def _iter_block_lines(stream: BufferedReader, start: int, end: int) -> Iterator[bytes]:
    """Yield the lines that start in the byte range [start, end). The last line may extend past `end`."""
    if start:
        stream.seek(start - 1)
        stream.readline(end - start + 1)
    position = stream.tell()
    while position < end and (line := stream.readline()):
        yield (
            line if position else line.removeprefix("\N{BYTE ORDER MARK}".encode())
        ).removesuffix(b"\n")
        position += len(line)


def _decode_utf8(content: bytes) -> tuple[str, str | None]:
    try:
        return content.decode(), None
    except UnicodeDecodeError:
        return content.decode(errors="replace"), NOT_UTF8_ERROR


def flat_map_rows(
    df: DataFrame, map_fn: Callable[..., Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Flat-map `df` into Arrow batches of bounded size. `map_fn` receives each row's columns as keyword arguments."""
    text_index = schema.get_field_index("text")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, char_count = [], 0
        for row in (
            row
            for batch in batches
            for record in batch.to_pylist()
            for row in map_fn(**record)
        ):
            rows.append(row)
            char_count += len(row[text_index] or "") if text_index >= 0 else 0
            if len(rows) >= BATCH_ROWS or char_count >= BATCH_CHARS:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, char_count = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
