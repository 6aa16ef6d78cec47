"""PyArrow file system helpers for Python tasks.

A *location* is `scheme://authority/path`, as returned by `files.qualify_path`. It is not URL-encoded,
so any file name is supported.
"""

import os
from collections.abc import Iterator
from functools import cache
from posixpath import basename, dirname

from pyarrow import fs, parquet

# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    scheme, _, rest = location.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, root = _get_filesystem(SCHEME_ALIASES.get(scheme, scheme), authority)
    return filesystem, f"{root.rstrip('/')}/{path}"


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, fs.FileInfo | None]]:
    """Yield (name, file info) for each entry in a folder. The info is None if the name isn't valid UTF-8."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from (
            (entry.base_name, entry)
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
        )
        return
    # PyArrow's own listing silently skips broken symlinks.
    with os.scandir(os.fsencode(folder)) as listing:
        for entry in listing:
            name = entry.name.decode(errors="replace")
            yield name, (
                filesystem.get_file_info(f"{folder}/{name}")
                if name.encode() == entry.name
                else None
            )


def list_data_files(filesystem: fs.FileSystem, folder: str) -> list[str]:
    """Return the sorted paths of a folder's Spark part files, or an empty list if the folder doesn't exist."""
    listing = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return sorted(
        entry.path for entry in listing if entry.base_name.startswith("part-")
    )


def read_parquet_columns(filesystem: fs.FileSystem, path: str) -> list[str]:
    """Return the columns of one Parquet file plus its partition columns, or an empty list if the table has no files."""
    if filesystem.get_file_info(path).is_file:
        return parquet.read_schema(path, filesystem=filesystem).names
    for name, _ in entries(filesystem, path):
        if not name.startswith(("_", ".")) and (
            columns := read_parquet_columns(filesystem, f"{path}/{name}")
        ):
            return [*columns, name.partition("=")[0]] if "=" in name else columns
    return []


def commit_file(filesystem: fs.FileSystem, temp_path: str, target_path: str) -> None:
    """Atomically rename a completed temporary file, so that `target_path` is never partially written.

    On local disks, Hadoop keeps a checksum file next to each file and ignores it if it is empty.
    The call is idempotent, so task retries are safe.
    """
    if filesystem.get_file_info(temp_path).is_file:
        filesystem.create_dir(dirname(target_path))
        if filesystem.get_file_info(_checksum_path(target_path)).is_file:
            filesystem.open_output_stream(_checksum_path(target_path)).close()
        filesystem.move(temp_path, target_path)
    if filesystem.get_file_info(_checksum_path(temp_path)).is_file:
        filesystem.move(_checksum_path(temp_path), _checksum_path(target_path))


def copy(filesystem: fs.FileSystem, source_path: str, temp_path: str) -> None:
    filesystem.copy_file(source_path, temp_path)
    if filesystem.get_file_info(_checksum_path(source_path)).is_file:
        filesystem.copy_file(_checksum_path(source_path), _checksum_path(temp_path))


def _checksum_path(path: str) -> str:
    return f"{dirname(path)}/.{basename(path)}.crc"
