"""Window-like calculations over skewed groups that may be too large for one task.

A window sends each group to a single task, and one network can hold a third of all stations. Such a group
is split into *slices*: contiguous ranges of its sort order, numbered by `SLICE_COLUMN`. Each slice is
aggregated separately, the partial aggregates are combined per group, and the result is joined back on group
and slice. No task then processes more than a slice. DataFrames without the column use a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    floor,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from railtally.functions.columns import ColumnOrName, column, named, collect_sorted_list
from railtally.sources.scratch import checkpointed

SLICE_COLUMN = "_slice"

MAX_GROUP_ROWS_CONF = "spark.railtally.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group for a single task. This affects query plans, never results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def stacked(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by name, filling missing columns with null.

    Aggregating the result by a shared key combines the inputs in one shuffle instead of one per join.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the groups that exceed the row limit."""
    return (
        df.groupBy(*keys)
        .count()
        .where(col("count") > get_max_group_rows(df.sparkSession))
        .select(*keys)
    )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows into even slices by any sort order. Checkpointing keeps the sampled boundaries stable."""
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(
        df.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def slice_by_row_number(
    df: DataFrame, row_number_column: str, row_weight: int = 1
) -> DataFrame:
    """Assign slices from an existing per-group row number, without a shuffle.

    To allow for large rows, each row counts `row_weight` times towards the limit.
    """
    return df.withColumn(
        SLICE_COLUMN,
        floor(
            col(row_number_column) / (get_max_group_rows(df.sparkSession) / row_weight)
        ),
    )


def gathered(
    sliced: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Column],
    lists: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per group, summing the `counts` aggregates and concatenating `lists` in slice order.

    Rows are counted and sorted per slice; only a group's pre-aggregated lists are merged in a single task.
    """
    partial_aggs = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *named(counts), *named(lists)
    )
    totals = {name: F.sum(name) for name in counts}
    merged_lists = {
        name: flatten(collect_sorted_list(name, SLICE_COLUMN)) for name in lists
    }
    return partial_aggs.groupBy(*keys).agg(*named(totals), *named(merged_lists))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    agg_func: Callable[[ColumnOrName], Column] = F.sum,
) -> DataFrame:
    """Add each value's sum (or minimum, or maximum) over the row's whole group."""
    group_window = Window.partitionBy(*keys)
    if SLICE_COLUMN not in df.columns:
        return df.withColumns(
            {name: agg_func(value).over(group_window) for name, value in values.items()}
        )
    partial_aggs = df.groupBy(*keys, SLICE_COLUMN).agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    return df.join(
        partial_aggs.withColumns(
            {name: agg_func(name).over(group_window) for name in values}
        ),
        [*keys, SLICE_COLUMN],
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    backwards: bool = False,
) -> DataFrame:
    """Add each value's sum over the group's preceding rows (following rows if `backwards`), or 0 if there are none.

    `order_by` must hold ascending sort keys with no ties within a group.
    """

    def sum_preceding(
        value: ColumnOrName,
        partition_keys: Sequence[str],
        sort_keys: Sequence[ColumnOrName],
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(
            *[column(key).desc() if backwards else key for key in sort_keys]
        )
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    if SLICE_COLUMN not in df.columns:
        return df.withColumns(
            {
                name: sum_preceding(value, keys, order_by)
                for name, value in values.items()
            }
        )

    slice_keys = [*keys, SLICE_COLUMN]
    slice_totals = df.groupBy(*slice_keys).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    slice_offsets = struct(
        *[sum_preceding(name, keys, [SLICE_COLUMN]).alias(name) for name in values]
    )
    prefix_sums = {
        name: col("_carried")[name] + sum_preceding(value, slice_keys, order_by)
        for name, value in values.items()
    }
    joined = df.join(
        slice_totals.select(*slice_keys, slice_offsets.alias("_carried")), slice_keys
    )
    return joined.withColumns(prefix_sums).drop("_carried")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies the limit within every input partition before the shuffle, so this is safe for skewed groups.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_column) <= limit)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")
