"""Spark data source `warc` for reading and writing WARC archives.

The reader plans partitions from file sizes, pushes down predicates on the header columns, and parses
each record's headers first: a block is read and decompressed only if its record matches and a content
column is requested. A path without a scheme resolves to Spark's default file system, which PyArrow must be able to open.
"""

import io
import operator
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally.llm.warc_records import (
    CorruptArchiveError,
    Record,
    compress_gzip_member,
    read_records,
    serialize_record,
)
from railtally.sources import files
from railtally.sources.task_files import file_system
from railtally.workers import configure_workers

HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "content_length": "content-length",
}
CONTENT_COLUMNS = ["http_head", "payload"]
COLUMN_TYPES = {
    "file": "string",
    "offset": "long",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    **dict.fromkeys(CONTENT_COLUMNS, "binary"),
}

WARC_SUFFIXES = (".warc", ".warc.gz")
# Each output file has a sidecar index of record offsets, about one per megabyte, that readers use as split points.
SPLITS_SUFFIX = ".splits"
SPLIT_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
ROW_BYTES = 1024

SINGLE_QUERY_OPTION = "singleQuery"

_URI = re.compile(r"(?:([a-z][a-z0-9]*):(?://([^/]*))?(?=/))?(.*)", re.S)
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the records matching `where` from a file, or from all `.warc` and `.warc.gz` files under a directory.

    Spark doesn't prune columns for Python data sources, so list the required ones in `columns`. `where` may
    reference any column and is the only filter that is pushed down: filtering the result doesn't avoid reading
    payloads. A missing header is null, an empty block gives an empty payload, and a directory without archives
    gives no rows. Options: `partitionBytes` (default 128 MiB; reduced if it would leave cores idle) and
    `skipDamaged`, which skips the rest of a corrupt file instead of raising an error.
    """
    filter_columns = [
        name for name in re.findall(r"\w+", str(where).lower()) if name in COLUMN_TYPES
    ]
    schema = ", ".join(
        f"{name} {COLUMN_TYPES[name]}"
        for name in dict.fromkeys([*columns, *filter_columns])
    )
    options = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        SINGLE_QUERY_OPTION: True,
        **options,
    }
    records = (
        register(spark)
        .read.load(files.qualify_path(spark, str(path)), "warc", schema, **options)
        .where(where)
    )
    # Spark 4.1 applies the predicates last pushed into a loaded Python source to every query on it. The
    # generator acts as a pushdown barrier, so the result can safely be reused with different filters.
    return records.select(inline(array(struct(*columns))))


def write_warc(records: DataFrame, output_dir: str, **options) -> None:
    """Append `.warc.gz` files to a directory, with one record per row of `headers`, `http_head` and `payload`.

    Null headers are omitted and a null payload is written as empty. Files are committed once all tasks have
    finished, so task retries create no duplicates. Options: `fileBytes` (1 GiB) and `compressionLevel` (1).
    """
    location = files.qualify_path(register(records.sparkSession), str(output_dir))
    records.select("headers", *CONTENT_COLUMNS).write.save(
        location, "warc", "append", **options
    )


def register(spark: SparkSession) -> SparkSession:
    """Register the `warc` format with a session and enable predicate pushdown for Python data sources.

    `spark.read.format("warc")` pushes predicates down only with the `singleQuery` option, which requires that
    the loaded DataFrame is not reused by another query. `read_warc` guarantees this automatically.
    """
    configure_workers(spark).conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(
        type(
            "WarcSource",
            (WarcSource,),
            {"working_folder": files.qualify_path(spark, ".")},
        )
    )
    # Writes resolve the format through the thread's active session, and a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    return spark


class WarcSource(DataSource):
    # Base URI for paths without a scheme. Set by `register`, since a data source has no access to the session.
    working_folder: str

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self._located_options())

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self._located_options())

    def _located_options(self) -> dict[str, str]:
        scheme, authority, path = _URI.fullmatch(self.options["path"]).groups("")
        if not scheme:
            scheme, authority, base_dir = _URI.fullmatch(self.working_folder).groups("")
            path = posixpath.join(base_dir, path)
        self.options["path"] = f"{scheme}://{authority}{posixpath.normpath(path)}"
        return self.options


@dataclass
class FileRanges(InputPartition):
    """The (path, start, end) byte ranges that one task reads."""

    ranges: list[tuple[str, int, int]]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._location = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._skip_damaged = options.get("skipDamaged", "false").lower() == "true"
        self._single_query = options.get(SINGLE_QUERY_OPTION, "false").lower() == "true"
        self._conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        if not self._single_query:
            return filters
        self._conditions = [
            condition for condition in filters if _build_header_predicate(condition)
        ]
        return [
            condition for condition in filters if not _build_header_predicate(condition)
        ]

    def partitions(self) -> list[FileRanges]:
        """Pack small files into shared partitions and split large files that have a sidecar index."""
        filesystem, root = file_system(self._location)
        sizes = _list_file_sizes(filesystem, root)
        archives = sorted(
            path for path in sizes if path == root or path.endswith(WARC_SUFFIXES)
        )
        bytes_per_partition = (
            sum(sizes[path] for path in archives) // self._min_partitions
        )
        target_bytes = min(self._partition_bytes, max(bytes_per_partition, SPLIT_BYTES))
        partitions, current_bytes = [FileRanges([])], 0
        for path in archives:
            split_offsets = [0]
            if sizes[path] > target_bytes and path + SPLITS_SUFFIX in sizes:
                with filesystem.open_input_stream(path + SPLITS_SUFFIX) as index_file:
                    for offset in map(int, index_file.read().split()):
                        if offset - split_offsets[-1] >= target_bytes:
                            split_offsets.append(offset)
            for start, end in pairwise([*split_offsets, sizes[path]]):
                if current_bytes and current_bytes + end - start > target_bytes:
                    partitions.append(FileRanges([]))
                    current_bytes = 0
                partitions[-1].ranges.append((path, start, end))
                current_bytes += end - start
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(*file_range) for file_range in partition.ranges
        ):
            rows.append(row)
            buffered_bytes += ROW_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        predicates = [
            _build_header_predicate(condition) for condition in self._conditions
        ]
        header_columns = [name for name in self._schema.names if name in HEADER_COLUMNS]
        needs_content = not set(CONTENT_COLUMNS).isdisjoint(self._schema.names)
        try:
            with io.BufferedReader(
                file_system(self._location)[0].open_input_file(path), 1 << 16
            ) as file:
                for record in read_records(file, start, end):
                    if all(predicate(record) for predicate in predicates):
                        row = {
                            name: _get_header_value(record, name)
                            for name in header_columns
                        }
                        row.update(
                            file=path, offset=record.offset, headers=record.headers
                        )
                        yield row | dict(
                            zip(
                                CONTENT_COLUMNS,
                                record.read_content() if needs_content else (),
                            )
                        )
        except CorruptArchiveError as error:
            if not self._skip_damaged:
                raise CorruptArchiveError(f"{path}: {error}") from error


def _get_header_value(record: Record, name: str) -> str | int | None:
    value = record.headers.get(HEADER_COLUMNS[name])
    return int(value) if name == "content_length" else value


def _build_header_predicate(
    condition: Filter,
) -> Callable[[Record], bool | None] | None:
    """Convert a filter to a record predicate with SQL three-valued logic, or return None if it can't be pushed down."""
    if isinstance(condition, datasource.Not):
        predicate = _build_header_predicate(condition.child)
        return predicate and (
            lambda record: {True: False, False: True}.get(predicate(record))
        )
    name, *nested_fields = condition.attribute
    if nested_fields or name not in HEADER_COLUMNS:
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda record: (_get_header_value(record, name) is None) == isinstance(
            condition, datasource.IsNull
        )
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda record: (
            None
            if (value := _get_header_value(record, name)) is None
            else compare(value, condition.value)
        )
    )


@dataclass
class StagedFiles(datasource.WriterCommitMessage):
    """The files written by one task. Until commit they have a `_` prefix, which hides them from readers."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._level = int(options.get("compressionLevel", 1))

    def write(self, batches: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, output_dir = file_system(self._location)
        filesystem.create_dir(output_dir)
        members, names = self._members(batches), []
        for first_member in members:
            name, offsets = f"{uuid4().hex}.warc.gz", [0]
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}", compression=None, buffer_size=SPLIT_BYTES
            ) as file:
                for member in chain([first_member], members):
                    if file.tell() - offsets[-1] >= SPLIT_BYTES:
                        offsets.append(file.tell())
                    file.write(member)
                    if file.tell() >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}{SPLITS_SUFFIX}"
            ) as index_file:
                index_file.write("".join(f"{offset}\n" for offset in offsets).encode())
            names += [name + SPLITS_SUFFIX, name]
        return StagedFiles(names)

    def commit(self, messages: list[StagedFiles]) -> None:
        filesystem, output_dir = file_system(self._location)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, http_head, payload in zip(
                *(batch[name].to_pylist() for name in ("headers", *CONTENT_COLUMNS))
            ):
                block = (b"" if http_head is None else http_head + b"\r\n\r\n") + (
                    payload or b""
                )
                yield compress_gzip_member(
                    serialize_record(headers or (), block), self._level
                )


def _list_file_sizes(filesystem: fs.FileSystem, root: str) -> dict[str, int]:
    """Return sizes by path for the file `root`, or for all files under it except hidden ones (`_` or `.` prefix)."""
    if (root_info := filesystem.get_file_info(root)).is_file:
        return {root: root_info.size}
    return {
        entry.path: entry.size
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.is_file
        and not any(
            part.startswith(("_", ".")) for part in entry.path[len(root) :].split("/")
        )
    }
