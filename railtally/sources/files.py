"""Helpers for listing folders and managing small marker files through the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    # Using the fully qualified class name takes one Py4J lookup instead of one per name segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, if any. Only that name is transferred from the JVM."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of a partition column, such as period, from a table's folder names."""
    return [
        name.partition("=")[2]
        for name in list_names(spark, folder)
        if name.startswith(f"{column}=")
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as `scheme://authority/path`, so Python tasks and Spark resolve it to the same location.

    A path without a scheme uses Spark's default file system. Mount points are resolved if the path exists.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    uri = (
        filesystem.resolvePath(hadoop_path)
        if filesystem.exists(hadoop_path)
        else filesystem.makeQualified(hadoop_path)
    ).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def move_without_overwrite(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a file or folder, raising OSError if the target exists or the rename fails."""
    filesystem, hadoop_path = _resolve_path(spark, target)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _resolve_path(spark, draft)[1], hadoop_path
    ):
        raise OSError(f"Could not publish {target}")


def has_entries_without_prefix(spark: SparkSession, folder: str, prefix: str) -> bool:
    """Return whether a folder has any entry visible to Spark whose name doesn't start with `prefix`."""
    return any(
        not name.startswith((prefix, "_", ".")) for name in list_names(spark, folder)
    )


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    write_bytes_atomically(spark, folder, name, text.encode())


def write_bytes_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    filesystem, temp_path = _resolve_path(spark, f"{folder}/_draft-{uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not filesystem.rename(temp_path, _resolve_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"Could not publish {folder}/{name}")


def create_session_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path = create_session_temp_dir(spark, parent, prefix)
    try:
        yield path
    finally:
        filesystem, hadoop_path = _resolve_path(spark, path)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)
