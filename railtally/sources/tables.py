"""Read tables from a job's input folder."""

import re
from collections.abc import Sequence
from contextlib import suppress
from copy import copy
from functools import partial, reduce
from operator import or_

from pyarrow import ArrowException
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from railtally.functions.dates import period_start_date, period_end_date
from railtally.session import configure_session
from railtally.sources import files, task_files
from railtally.sources.csv_tables import (
    ScanResult,
    scan_records,
    quarantine_and_get_valid,
)
from railtally.sources.formats import READ_OPTIONS, infer_format, create_reader
from railtally.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, get_schema_ddl
from railtally.sources.store import (
    VersionedStore,
    get_current_folders,
    empty_table,
    is_store,
)


class Tables:
    """Reader for a folder of tables named `<table>.parquet`, `<table>.csv` or `<table>.json`, in that precedence.

    A table may be a single file, a folder of files, a folder partitioned by period or a versioned store,
    so one job's output folder can be the next job's input. With `period`, dated tables are filtered to that month.
    See `csv_tables` for how malformed CSV records are handled.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str | None = None):
        if period is not None and not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", period):
            raise ValueError(f"A period is written as yyyy-MM, not {period!r}")
        self.spark = configure_session(spark)
        self.folder = str(folder)
        self.period = period
        self._periods = [period] if period else None
        self._given: dict[str, DataFrame] = {}
        self._headers: dict[str, list[str]] = {}

    def within(self, periods: Sequence[str]) -> "Tables":
        """Return a copy that filters dated tables to the given periods."""
        clone = copy(self)
        clone.period, clone._periods = None, list(periods)
        return clone

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy that overrides the named tables with the given DataFrames."""
        clone = copy(self)
        clone._given = self._given | overrides
        return clone

    def has(self, table: str) -> bool:
        return table in self._given or self._find(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Missing columns raise if required and are otherwise null."""
        if missing_columns := REQUIRED_COLUMNS & self.absent_columns(table):
            raise ValueError(
                f"The table {table} in {self.folder} lacks the columns {sorted(missing_columns)}"
            )
        source_df = self._given.get(table) or self._load(table)
        return _cast_to_schema(self._within_periods(source_df), table)

    def read_all(self, *tables: str) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def optional(self, table: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table doesn't exist."""
        return (
            self.read(table)
            if self.has(table)
            else empty_table(self.spark, StructType.fromDDL(get_schema_ddl(table)))
        )

    def absent_columns(self, table: str) -> set[str]:
        """Return the declared columns that are missing from the table's files."""
        header = (
            self._given[table].columns if table in self._given else self._header(table)
        )
        return SCHEMAS[table].keys() - header if header else set()

    def stream(self, table: str, files_per_batch: int) -> ScanResult:
        """Read a table as a file stream that picks up new files regardless of their age."""
        path = self._require(table)
        if is_store(self.spark, path):
            raise ValueError(
                f"{path} is a store, whose rewritten periods a stream would count again"
            )
        options = {
            **READ_OPTIONS[infer_format(path)],
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }
        # Spark can stream a single file only if its path is a glob pattern.
        source_path = (
            f"{path[:-1]}[{path[-1]}]" if files.is_file(self.spark, path) else path
        )
        load = partial(
            self.spark.readStream.load, source_path, infer_format(path), **options
        )
        if infer_format(path) != "csv":
            return ScanResult(
                load(schema=get_schema_ddl(table)).select(*SCHEMAS[table])
            )
        scan = scan_records(load, list(SCHEMAS[table]), SCHEMAS[table])
        return scan._replace(sound=_cast_to_schema(scan.sound, table))

    def _find(self, table: str) -> str | None:
        paths = (
            f"{self.folder}/{table}.{table_format}" for table_format in READ_OPTIONS
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _require(self, table: str) -> str:
        path = self._find(table)
        if path is None:
            raise FileNotFoundError(f"There is no table {table} in {self.folder}")
        return path

    def _load(self, table: str) -> DataFrame:
        path = self._require(table)
        is_versioned = is_store(self.spark, path)
        if (
            infer_format(path) == "csv"
            and self._header(table)
            and (folders := get_current_folders(self.spark, path))
        ):
            reader = create_reader(self.spark, path).options(
                **({"basePath": path} if is_versioned else {})
            )
            return quarantine_and_get_valid(
                table,
                scan_records(
                    partial(reader.load, folders), self._header(table), SCHEMAS[table]
                ),
            )
        if is_versioned:
            return VersionedStore(self.spark, path).read()
        return create_reader(self.spark, path).load(path, schema=get_schema_ddl(table))

    def _header(self, table: str) -> list[str]:
        """Return the cached column names of the table's files. The list is empty for JSON or a table with no data."""
        if table not in self._headers:
            self._headers[table] = _read_header_columns(
                self.spark, self._require(table)
            )
        return self._headers[table]

    def _within_periods(self, df: DataFrame) -> DataFrame:
        if self._periods is not None and "period" in df.columns:
            return df.where(col("period").isin(self._periods))
        if self._periods is not None and "service_date" in df.columns:
            date_col = col("service_date")
            predicates = [
                date_col.between(period_start_date(period), period_end_date(period))
                for period in map(lit, self._periods)
            ]
            return df.where(reduce(or_, predicates, lit(False)))
        return df


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    columns = df.columns
    casts = [
        f"try_cast({name if name in columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in SCHEMAS[table].items()
    ]
    return df.selectExpr(*casts)


def _read_header_columns(spark: SparkSession, path: str) -> list[str]:
    if is_store(spark, path):
        return VersionedStore(spark, path).read([]).columns
    if infer_format(path) == "json":
        return []
    if infer_format(path) == "parquet":
        # Read one Parquet footer to avoid a schema inference job. Fall back to Spark if PyArrow can't access the files.
        with suppress(OSError, ArrowException):
            return task_files.read_parquet_columns(
                *task_files.file_system(files.qualify_path(spark, path))
            )
    try:
        header = create_reader(spark, path).load(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    return header if set(header) - {"period", "lines"} else []
