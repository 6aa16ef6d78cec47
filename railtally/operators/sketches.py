"""Approximate aggregations using mergeable sketches, whose size does not grow with the row count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
    zeroifnull,
)

from railtally.functions.dates import truncate_to_month, to_period
from railtally.sources.scratch import write_with_metrics, run_through
from railtally.vocabulary import STATION_KEYS, STATION_DAY_KEYS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A task sorts this many rows in about 300 MB of memory.
SORTABLE_ROWS = 4_000_000
HOURS_OF_DAY = 24

# 2^14 HyperLogLog registers take 8 KiB and have a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_load_quantiles(counts: DataFrame) -> DataFrame:
    quantiles = percentile_approx("riders", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        _rebalance_large_partitions(counts)
        .groupBy("line_id", "direction", "hour_of_day")
        .agg(
            count("*").alias("row_count"),
            F.max("riders").alias("max_riders"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _rebalance_large_partitions(counts: DataFrame) -> DataFrame:
    """Return the same rows, split by hour across more tasks if any input partition is oversized.

    Spark falls back to sort-based aggregation when sketching more than a few groups. Counts compress so well that one
    file split can expand to gigabytes, so it is scanned several times to avoid a spill or shuffle.
    """
    partition_sizes = (
        counts.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    _, metrics = write_with_metrics(
        run_through, partition_sizes, most=zeroifnull(F.max("count"))
    )
    num_buckets = min(metrics["most"] // SORTABLE_ROWS + 1, HOURS_OF_DAY)
    bucket = pmod(zeroifnull("hour_of_day"), lit(num_buckets))
    return reduce(
        DataFrame.union,
        [counts.where(bucket == bucket_id) for bucket_id in range(num_buckets)],
    )


def activity_sketches(counts: DataFrame) -> DataFrame:
    """Compute total riders and HyperLogLog sketches of active stations and station days for each period."""
    monthly_sketches = (
        counts.where("riders > 0")
        .groupBy(truncate_to_month("service_date").alias("period"))
        .agg(
            F.sum("riders").alias("riders"),
            hll_sketch_agg(xxhash64(*STATION_KEYS), REGISTER_BITS).alias("stations"),
            hll_sketch_agg(xxhash64(*STATION_DAY_KEYS), REGISTER_BITS).alias(
                "station_days"
            ),
        )
    )
    return monthly_sketches.withColumn("period", to_period("period"))


def estimate_activity_by_span(sketches: DataFrame) -> DataFrame:
    """Estimate activity per month, per year and overall ('all') by merging the monthly sketches."""
    spans = array("period", substring_index("period", "-", 1), lit("all"))
    return (
        sketches.withColumn("span", explode(spans))
        .groupBy("span")
        .agg(
            F.sum("riders").alias("riders"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("active_stations"),
            hll_sketch_estimate(hll_union_agg("station_days")).alias(
                "active_station_days"
            ),
        )
    )
