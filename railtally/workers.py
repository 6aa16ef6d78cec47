"""Configure a session's Python workers to run the library's code."""

import io
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import SparkSession

from railtally.session import configure_session
from railtally.sources import files
from railtally.sources.scratch import create_scratch_folder

# Spark's default Arrow batch of 10,000 text rows can be too large for a worker to hold several copies in memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "16m"

_configured_contexts = WeakSet()
_configure_lock = Lock()


def configure_workers(spark: SparkSession) -> SparkSession:
    """Distribute the library to the Python workers once per application, and limit the Arrow batch size."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _configure_lock:
        if spark.sparkContext not in _configured_contexts:
            scratch_dir = create_scratch_folder(spark, "library")
            zip_name = f"railtally-{uuid4().hex}.zip"
            files.write_bytes_atomically(spark, scratch_dir, zip_name, _zip_library())
            spark.sparkContext.addPyFile(f"{scratch_dir}/{zip_name}")
            _configured_contexts.add(spark.sparkContext)
    return configure_session(spark)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_modules(archive, resources.files("railtally"), "railtally")
    return buffer.getvalue()


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
