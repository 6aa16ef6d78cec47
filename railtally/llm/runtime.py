"""Materialization of intermediate results and worker memory management for corpus operators."""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache, partial
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from railtally.sources import files
from railtally.sources.scratch import create_scratch_folder, get_shared_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def kept(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` to a table in the shared folder that lasts until the application ends."""
    return _materialize(create_scratch_folder(rows.sparkSession, "corpus"), rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `kept` whose tables, which may be as large as the corpus, are deleted on exit."""
    with files.temporary_folder(
        spark, get_shared_folder(spark), "railtally-corpus"
    ) as folder:
        yield partial(_materialize, folder)


def release_unused_memory() -> None:
    """Return memory freed by this worker's earlier tasks to the OS. Call within a task; repeat calls are no-ops.

    Spark reuses Python workers, and their allocators retain memory up to the peak usage of any earlier step.
    """
    _release_memory_once(TaskContext.get().taskAttemptId())


@lru_cache(maxsize=1)
def _release_memory_once(_task: int) -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _materialize(folder: str, rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back.

    The shuffle files aren't needed once the table is written, so Spark is allowed to clean them up immediately.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
