"""Table file formats and partition layout. The format is inferred from the path suffix: .parquet, .csv or .json."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from railtally.sources import files

# Marker file for JSON tables that store one document of any length per file instead of JSON Lines.
DOCUMENT_PER_FILE = "_document_per_file"

_COMMON_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_COMMON_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
    "json": {"ignoreNullFields": False},
}

READ_OPTIONS = {
    "parquet": {},
    # An empty field is null and "" is an empty string. Spark only distinguishes them if nullValue
    # is set to something else, so use a Unicode noncharacter as the sentinel.
    "csv": {
        **_COMMON_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\uffff",
    },
    "json": {},
}


def infer_format(path: str) -> str:
    suffix = path.rpartition(".")[2]
    if suffix not in READ_OPTIONS:
        raise ValueError(
            f"The name of a table must end in one of {sorted(READ_OPTIONS)}: {path}"
        )
    return suffix


def create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a reader that fails fast on malformed CSV records and skips unneeded JSON fields while parsing."""
    table_format = infer_format(path)
    options = dict(READ_OPTIONS[table_format])
    if table_format == "csv":
        options["mode"] = "FAILFAST"
    if table_format == "json":
        options["multiLine"] = files.exists(spark, f"{path}/{DOCUMENT_PER_FILE}")
    return spark.read.format(table_format).options(**options)


def create_period_writer(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    subpartition_by: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrameWriter:
    """Create a writer for unsorted rows using `create_table_writer`.

    Text tables are read by people, so they are rebalanced into a few evenly sized files (unless already `gathered`)
    and sorted by line_id and `sort_by`. Parquet tables are large, so they are written without a shuffle.
    """
    if infer_format(path) != "parquet":
        df = df if gathered else df.hint("rebalance", "period", *subpartition_by)
        df = df.sortWithinPartitions("period", *subpartition_by, "line_id", *sort_by)
    return create_table_writer(df, path, subpartition_by)


def create_table_writer(
    df: DataFrame, path: str, subpartition_by: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that partitions by period, then by the `subpartition_by` columns."""
    table_format = infer_format(path)
    if table_format == "json":
        # Partitioning moves period into the folder name, so keep a copy in each document.
        df = df.select(col("period").alias("report_period"), "*")
    return (
        df.write.format(table_format)
        .options(**WRITE_OPTIONS[table_format])
        .partitionBy("period", *subpartition_by)
    )


def collect_periods(df: DataFrame) -> list[str]:
    """Return the sorted distinct periods. Safe to collect: at most twelve per year, regardless of data volume."""
    return sorted(row.period for row in df.select("period").distinct().collect())
