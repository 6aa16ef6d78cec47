"""Detection of sustained level shifts in a line's working-day demand."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    pandas_udf,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from railtally.models.kernels import find_segment_starts
from railtally.operators.calendar import filter_working_days


def segment_by_level_shifts(
    line_days: DataFrame, holidays: DataFrame, min_days: int = 15, min_percent: int = 15
) -> DataFrame:
    """Split each line's working days where the mean shifts by at least `min_percent`, with `min_days` or more per side.

    A line's series has one value per working day regardless of the line's size, so it fits in a single row.
    """

    @pandas_udf("array<int>")
    def segment_starts_udf(series: pd.Series) -> pd.Series:
        sizes = series.str.len().to_numpy()
        offsets = sizes.cumsum() - sizes
        starts = find_segment_starts(
            np.concatenate(series.to_numpy()), sizes, min_days, min_percent
        )
        relative_starts = (
            starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
        )
        return pd.Series(
            np.split(relative_starts, np.searchsorted(starts, offsets[1:]))
        )

    line_series = (
        filter_working_days(line_days.where("total_count > 0"), holidays)
        .groupBy("line_id")
        .agg(
            sort_array(collect_list(struct("service_date", "total_count"))).alias(
                "days"
            )
        )
    )
    stop = coalesce(get("starts", col("place") + 1), size("days"))
    segments = (
        line_series.withColumn("starts", segment_starts_udf("days.total_count"))
        .select("*", posexplode_outer("starts").alias("place", "start"))
        .select(
            "line_id",
            F.slice("days", col("start") + 1, stop - col("start")).alias("days"),
        )
    )
    total_riders = aggregate("days.total_count", lit(0.0), lambda acc, x: acc + x)
    return segments.select(
        "line_id",
        array_min("days.service_date").alias("start_date"),
        array_max("days.service_date").alias("end_date"),
        size("days").cast("long").alias("day_count"),
        (total_riders / size("days")).alias("mean_total"),
    )
