"""Batch and streaming CSV scans that distinguish malformed records from records with missing values.

A record is malformed if its field count differs from the header's, or if a value doesn't match its column's type. If
`spark.railtally.quarantineDir` is set, malformed records are quarantined there and the valid ones are loaded.
Otherwise, the job fails on the first malformed record, reporting its file and the reason.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nvl2,
    struct,
    to_csv,
)
from pyspark.sql.types import StringType, StructField, StructType

from railtally.functions.cells import first_invalid_column
from railtally.sources import files

QUARANTINE_DIR_CONF = "spark.railtally.quarantineDir"

# Spark sets this for each micro-batch. The id is stable when a stream restarts from its checkpoint.
_STREAM_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_CORRUPT_RECORD_COLUMN = "_misshapen_record"


class ScanResult(NamedTuple):
    """The valid records and, if quarantine is enabled, the file, reason and text of each malformed record."""

    sound: DataFrame
    damaged: DataFrame | None = None


def scan_records(
    load: Callable[..., DataFrame],
    header: Sequence[str],
    column_types: Mapping[str, str],
) -> ScanResult:
    """Read the `header` columns as strings and validate each record. `load` takes a schema and reader options."""
    schema = StructType(
        [StructField(name, StringType()) for name in [*header, _CORRUPT_RECORD_COLUMN]]
    )
    records = load(
        schema=schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    columns = {name: col(name) for name in header if name in column_types}
    type_error = concat(
        first_invalid_column(columns, column_types), lit(" doesn't fit its type")
    )
    reason = nvl2(
        _CORRUPT_RECORD_COLUMN,
        lit("The record hasn't as many cells as the header"),
        type_error,
    )
    text = coalesce(
        _CORRUPT_RECORD_COLUMN, to_csv(struct(*columns.values()), {"escape": '"'})
    )
    file = col("_metadata.file_path")

    if records.sparkSession.conf.get(QUARANTINE_DIR_CONF, None) is None:
        error_msg = format_string(
            f"%s: %s: %s. Set {QUARANTINE_DIR_CONF} to load the rest.",
            file,
            reason,
            text,
        )
        return ScanResult(
            records.where(assert_true(reason.isNull(), error_msg).isNull()).drop(
                _CORRUPT_RECORD_COLUMN
            )
        )
    malformed = records.select(
        file.alias("file"), reason.alias("reason"), text.alias("text")
    ).dropna(subset="reason")
    return ScanResult(
        records.where(reason.isNull()).drop(_CORRUPT_RECORD_COLUMN), malformed
    )


def quarantine_and_get_valid(table: str, scan: ScanResult) -> DataFrame:
    """Eagerly quarantine the malformed records of a batch scan and return the valid ones."""
    if scan.damaged is not None and not scan.damaged.isEmpty():
        read_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        scan.damaged.write.json(f"{_folder(table, scan.damaged)}/read={read_id}")
    return scan.sound


def quarantine_batch(table: str, damaged: DataFrame, batch: int) -> None:
    """Atomically quarantine the malformed records of a micro-batch. Replaying a batch is a no-op."""
    spark = damaged.sparkSession
    folder = _folder(table, damaged)
    target = f"{folder}/read=stream-{spark.sparkContext.getLocalProperty(_STREAM_QUERY_ID_PROPERTY)}-{batch:010d}"
    if not files.exists(spark, target) and not damaged.isEmpty():
        with files.temporary_folder(spark, folder, "_drafts") as staging_dir:
            damaged.write.json(f"{staging_dir}/records")
            files.move_without_overwrite(spark, f"{staging_dir}/records", target)


def _folder(table: str, damaged: DataFrame) -> str:
    return f"{damaged.sparkSession.conf.get(QUARANTINE_DIR_CONF)}/{table}"
