"""Detection of surges and drops by comparing each day with the mean for its month and day type.

Window partitions hold one month of one line or station, so at most 31 rows regardless of data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    expr,
    inline,
    lit,
    map_from_entries,
    max_by,
    row_number,
    sequence,
    size,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from railtally.functions.columns import (
    ColumnOrName,
    evaluate_once,
    with_computed_columns,
)
from railtally.functions.numbers import to_wide_decimal, percentage, integer_divide
from railtally.operators.calendar import with_day_type
from railtally.operators.groups import top_n_per_group
from railtally.operators.rollups import aggregate_line_days
from railtally.sources.scratch import checkpointed
from railtally.vocabulary import (
    ANOMALY_PERCENT,
    DROP,
    LINE_DAY_KEYS,
    MONTH_KEYS,
    NORMAL,
    STATION_DAY_KEYS,
    SURGE,
)

PEER_KEYS = [*MONTH_KEYS, "day_type"]
DEVIATION_COLUMNS = [
    "day_type",
    "total_count",
    "mean_count",
    "deviation_percent",
    "anomaly_type",
]

ROBUST_MAX_ITERATIONS = 20
ALERT_LOOKBACK_DAYS = 28
ALERT_MIN_DAYS = 4


def is_unusual() -> Column:
    return col("anomaly_type") != NORMAL


def day_type_baselines(line_days: DataFrame, holidays: DataFrame) -> DataFrame:
    return (
        with_day_type(line_days, holidays)
        .groupBy(*PEER_KEYS)
        .agg(
            F.count("*").alias("day_count"),
            avg("total_count").alias("mean_total"),
            coalesce(stddev_samp("total_count"), lit(0.0)).alias("std_total"),
        )
    )


def classify_days(line_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each line day with its period, `DEVIATION_COLUMNS` and unrounded baseline."""
    days = _with_deviation(with_day_type(line_days, holidays), PEER_KEYS)
    return days.select(*LINE_DAY_KEYS, "period", *DEVIATION_COLUMNS, "baseline")


def find_revised_days(
    stored_days: DataFrame, delivered_days: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the days whose total or anomaly type differs between versions, for months present in both.

    A day's anomaly type can change even if its total does not, because the other days affect its baseline.
    """

    def classify_version(days: DataFrame, prefix: str) -> DataFrame:
        columns = [
            col("total_count").alias(f"{prefix}_total"),
            col("anomaly_type").alias(f"{prefix}_type"),
        ]
        return classify_days(days, holidays).select(*LINE_DAY_KEYS, "period", *columns)

    joined = classify_version(stored_days, "stored").join(
        classify_version(delivered_days, "delivered"),
        [*LINE_DAY_KEYS, "period"],
        "full",
    )
    month_window = Window.partitionBy(*MONTH_KEYS)
    in_both = (F.count("stored_total").over(month_window) > 0) & (
        F.count("delivered_total").over(month_window) > 0
    )
    is_changed = expr(
        "NOT (stored_total <=> delivered_total AND stored_type <=> delivered_type)"
    )
    return (
        joined.withColumn("in_both", in_both)
        .where(col("in_both") & is_changed)
        .drop("period", "in_both")
    )


def find_station_anomalies(station_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return station-level surges and drops, flagging those where the line had the same anomaly."""
    days = checkpointed(station_days.select(*STATION_DAY_KEYS, "period", "total_count"))
    line_types = classify_days(aggregate_line_days(days), holidays).select(
        *LINE_DAY_KEYS, col("anomaly_type").alias("line_type")
    )
    anomalies = _with_deviation(
        with_day_type(days, holidays), [*PEER_KEYS, "station_name"]
    ).where(is_unusual())
    line_wide = col("anomaly_type") == col("line_type")
    return anomalies.join(line_types, LINE_DAY_KEYS).select(
        *STATION_DAY_KEYS, *DEVIATION_COLUMNS, line_wide.alias("line_wide")
    )


def rank_contributing_stations(
    station_days: DataFrame, holidays: DataFrame, count: int = 3
) -> DataFrame:
    """Return the `count` stations that contributed most to each surge or drop on their line.

    A station counts as 0 on line days where it has no rows, so the station means sum to the line's
    baseline and a station that stopped reporting can explain a drop.
    """
    days = checkpointed(station_days.select(*STATION_DAY_KEYS, "period", "total_count"))
    anomalies = _with_deviation(
        with_day_type(aggregate_line_days(days), holidays), PEER_KEYS
    ).where(is_unusual())
    anomalies = checkpointed(
        anomalies.select(*PEER_KEYS, "service_date", "anomaly_type", "peer_days")
    )
    station_totals = (
        with_day_type(days, holidays)
        .groupBy(*PEER_KEYS, "station_name")
        .agg(
            F.sum("total_count").alias("station_sum"),
            map_from_entries(collect_list(struct("service_date", "total_count"))).alias(
                "by_date"
            ),
        )
    )
    day_total = coalesce(col("by_date")[col("service_date")], lit(0))
    candidates = station_totals.join(anomalies, PEER_KEYS).withColumn(
        "station_total", day_total
    )

    scaled_deviation = to_wide_decimal("station_total") * col("peer_days") - col(
        "station_sum"
    )
    sort_key = when(col("anomaly_type") == SURGE, -scaled_deviation).otherwise(
        scaled_deviation
    )
    return top_n_per_group(
        candidates, LINE_DAY_KEYS, [sort_key, "station_name"], count
    ).select(
        *LINE_DAY_KEYS,
        "position",
        "anomaly_type",
        "station_name",
        "station_total",
        (col("station_sum") / col("peer_days")).alias("station_mean"),
    )


def find_anomaly_streaks(classified_days: DataFrame) -> DataFrame:
    """Find runs of consecutive surge or drop days (gaps and islands: date minus row number is constant per run)."""
    date_window = Window.partitionBy("line_id", "anomaly_type").orderBy("service_date")
    return (
        classified_days.where(is_unusual())
        .withColumn("run", date_sub("service_date", row_number().over(date_window)))
        .groupBy("line_id", "anomaly_type", "run")
        .agg(
            F.min("service_date").alias("start_date"),
            F.max("service_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.sum("total_count").alias("total_count"),
            max_by("deviation_percent", F.abs("deviation_percent")).alias(
                "peak_deviation"
            ),
        )
        .select(
            "line_id",
            "start_date",
            "end_date",
            "anomaly_type",
            "day_count",
            "total_count",
            "peak_deviation",
        )
    )


def compute_robust_baselines(line_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Classify each day against a baseline that is recomputed from the normal days until it converges.

    The baseline is stored as a sum and a day count, which keeps every comparison exact. All
    iterations run in a single expression over the group's few days, so they need no shuffle.
    """

    def build_baseline(totals: Column, converged: Column) -> Column:
        total = aggregate(totals, lit(0).cast("long"), lambda acc, x: acc + x)
        return struct(
            total.alias("total"), size(totals).alias("days"), converged.alias("settled")
        )

    def refine_baseline(baseline: Column, _: Column) -> Column:
        def update_baseline(inliers: Column) -> Column:
            refined = build_baseline(inliers, lit(False))
            unchanged = (size(inliers) == 0) | (refined == baseline)
            return when(unchanged, baseline.withField("settled", lit(True))).otherwise(
                refined
            )

        inliers = F.filter(
            totals,
            lambda day_total: _exact_anomaly_type(
                day_total, baseline["total"], baseline["days"]
            )
            == NORMAL,
        )
        return when(baseline["settled"], baseline).otherwise(
            evaluate_once(inliers, update_baseline)
        )

    totals = col("days.total_count")
    iterations = sequence(lit(1), lit(ROBUST_MAX_ITERATIONS))
    return (
        with_day_type(line_days, holidays)
        .groupBy(*PEER_KEYS)
        .agg(collect_list(struct("service_date", "total_count")).alias("days"))
        .withColumn(
            "final",
            aggregate(iterations, build_baseline(totals, lit(False)), refine_baseline),
        )
        .select("line_id", "day_type", "final", inline("days"))
        .select(
            *LINE_DAY_KEYS,
            "day_type",
            "total_count",
            (col("final.total") / col("final.days")).alias("baseline"),
            _exact_anomaly_type("total_count", "final.total", col("final.days")).alias(
                "anomaly_type"
            ),
        )
    )


def with_trailing_anomaly_type(
    days: DataFrame, holidays: DataFrame, series_keys: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Add day_type, baseline and anomaly_type using a trailing four-week window, available before month end.

    Days are compared within the same `series_keys` and day type. A day with too few such peers is normal.
    """
    trailing_window = (
        Window.partitionBy(*series_keys, "day_type")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-ALERT_LOOKBACK_DAYS, -1)
    )
    peer_days = col("peer_days")
    label = when(
        peer_days >= ALERT_MIN_DAYS,
        _exact_anomaly_type("total_count", "peer_total", peer_days),
    ).otherwise(NORMAL)
    return (
        with_day_type(days, holidays)
        .withColumns(_peer_aggregates(trailing_window))
        .withColumns(
            {"baseline": try_divide("peer_total", peer_days), "anomaly_type": label}
        )
        .drop("peer_total", "peer_days")
    )


def _peer_aggregates(window: WindowSpec) -> dict[str, Column]:
    return {
        "peer_total": F.sum("total_count").over(window),
        "peer_days": F.count("*").over(window),
    }


def _with_deviation(days: DataFrame, peer_keys: Sequence[str]) -> DataFrame:
    """Add baseline and deviation columns, classifying by the deviation as reported (rounded to one decimal)."""
    total = col("peer_total")
    count = col("peer_days")
    deviation = col("deviation_percent")
    metrics = {
        "baseline": total / count,
        "mean_count": integer_divide(total, count),
        "deviation_percent": percentage(
            to_wide_decimal("total_count") * count - total, total, 1
        ),
    }
    label = (
        when(deviation >= ANOMALY_PERCENT, SURGE)
        .when(deviation <= -ANOMALY_PERCENT, DROP)
        .otherwise(NORMAL)
    )
    days = days.withColumns(_peer_aggregates(Window.partitionBy(*peer_keys)))
    return with_computed_columns(days, metrics).withColumn("anomaly_type", label)


def _exact_anomaly_type(
    day_total: ColumnOrName, peer_total: ColumnOrName, peer_days: Column
) -> Column:
    """Classify a day against the mean of its peers without rounding. The day is normal if that mean is 0."""
    peer_sum = to_wide_decimal(peer_total)
    scaled_total = to_wide_decimal(day_total) * peer_days * 100
    return (
        when(peer_sum == 0, NORMAL)
        .when(scaled_total >= peer_sum * (100 + ANOMALY_PERCENT), SURGE)
        .when(scaled_total <= peer_sum * (100 - ANOMALY_PERCENT), DROP)
        .otherwise(NORMAL)
    )
