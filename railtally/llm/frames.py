"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    least,
    lit,
    make_valid_utf8,
    nvl2,
    struct,
    xxhash64,
)

from railtally.functions.columns import ColumnOrName, column
from railtally.llm.blocks import block_slices

# The most frequent keys are salted, so any other key accounts for at most 0.1% of all rows.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 100


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def aside(
    docs: DataFrame, without: Sequence[str] = (), **working_columns: Column
) -> DataFrame:
    """Select `working_columns` plus the input columns not in `without`, aliasing the latter to avoid name collisions."""
    aliases = (f"given_{index}" for index in count())
    names = [
        "unwanted" if name.lower() in without else next(aliases)
        for name in docs.columns
    ]
    return (
        docs.select(*working_columns.values(), "*")
        .toDF(*working_columns, *names)
        .drop("unwanted")
    )


def stash_input_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the full sanitized `text` as working columns, preserving all input columns via `aside`."""
    return aside(docs, doc_id=col("doc_id").cast("long"), text=sanitized_text())


def restore_input_columns(
    df: DataFrame, docs: DataFrame, **results: ColumnOrName
) -> DataFrame:
    """Undo `aside`, selecting the original columns of `docs` followed by `results`.

    A result column replaces the input column of the same name, keeping its position.
    """
    columns = {
        name.lower() if name.lower() in results else index: col(f"given_{index}").alias(
            name
        )
        for index, name in enumerate(docs.columns)
    }
    columns.update({name: column(value).alias(name) for name, value in results.items()})
    return df.select(*columns.values())


def apply_blockwise_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, calling it on one block of rows at a time."""

    def apply_to_blocks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[block] for array in arrays))
                for block in block_slices(arrays[0])
            ]
        )

    return arrow_udf(apply_to_blocks, result_type)(*columns)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Many-to-one join of `df` to `groups`, salting hot keys to avoid skew. `how` is 'inner' or 'left'.

    The `size_col` column of `groups` holds each group's row count. The `MAX_HOT_KEYS` largest groups are
    broadcast, and their rows are spread across the shuffle join by a hash of `salt_cols`, which is stable
    across task retries. `groups` should be materialized: it is read twice, and if it is small, `df` is not
    shuffled at all.
    """
    group_values = struct(*[name for name in groups.columns if name not in keys])
    hot_groups = (
        groups.where(col(size_col) > MIN_HOT_ROWS)
        .orderBy(desc(size_col), *keys)
        .limit(MAX_HOT_KEYS)
    )
    flagged = df.join(
        broadcast(hot_groups.select(*keys, group_values.alias("hot"))),
        list(keys),
        "left",
    )
    salted = flagged.withColumn("salt", nvl2("hot", xxhash64(*salt_cols), lit(0)))
    # Always 0, but not a literal, because Spark would drop a literal from the shuffle keys.
    zero_salt = least(size_col, lit(0)).cast("long").alias("salt")
    joined = salted.join(
        groups.select(*keys, zero_salt, group_values.alias("plain")),
        [*keys, "salt"],
        "left",
    )
    merged = joined.select(*df.columns, coalesce("hot", "plain").alias("facts"))
    return (merged if how == "left" else merged.where("facts IS NOT NULL")).select(
        *df.columns, "facts.*"
    )


def prepare_document_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a per-document table that will be joined to the document texts.

    Such a table grows with the corpus and is far larger in memory than on disk, so it is never broadcast.
    A shuffle hash join also avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def estimate_num_partitions(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Return the number of partitions of roughly `partition_size` needed to hold `df` (at least one)."""
    return (df.agg(F.sum(row_size)).first()[0] or 0) // partition_size + 1
