"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from railtally.functions.columns import named
from railtally.sources.files import create_session_temp_dir

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Written = TypeVar("Written")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = create_session_temp_dir(
            spark, Path(tempfile.gettempdir()).as_uri(), "railtally"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder in shared storage for the lifetime of the application."""
    return create_session_temp_dir(
        spark, get_shared_folder(spark), f"railtally-{purpose}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage to avoid recomputation.

    This also prepares the small side of a skewed join: Spark splits a skewed partition only
    if both sides come directly from a shuffle, not from an aggregate or window on the same key.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame like `checkpointed`, but as a temporary Parquet table.

    This gives Spark accurate size statistics for join planning: it broadcasts a small table
    without shuffling the other side, and never broadcasts a large one.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    write_fn: Callable[[DataFrame], Written], rows: DataFrame, **aggregates: Column
) -> tuple[Written, dict[str, Any]]:
    """Return the result of `write_fn(rows)` and the metrics observed during the write, without an extra Spark job.

    `write_fn` must evaluate every row in the final stage of its plan. The aggregates must be of bounded size.
    """
    observation = Observation()
    result = write_fn(rows.observe(observation, *named(aggregates)))
    return result, observation.get


def run_through(rows: DataFrame) -> None:
    """Write all rows to the noop sink to trigger side effects or collect metrics with `write_with_metrics`."""
    rows.write.format("noop").mode("append").save()
