"""Daily ridership forecasts per station, backtested on the last days of each line.

    prediction = station baseline (working day or day off) * recent level * effect of the day's conditions

The effect of weekday, weather and events is fitted once across all lines. The baseline and recent level are
medians of the station's history with that effect removed, so they are robust to outages and duplicate loads.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    desc,
    exp,
    expr,
    lit,
    log,
    median,
    when,
)

from railtally.models.conditions import FEATURES, with_condition_features
from railtally.operators.groups import top_n_per_group
from railtally.operators.rollups import aggregate_line_days
from railtally.operators.stations import with_station_id
from railtally.sources.scratch import checkpointed
from railtally.vocabulary import (
    LINE_DAY_KEYS,
    MONTH_KEYS,
    STATION_DAY_KEYS,
    WORKING_DAY,
)

RECENT_DAYS = 15

# Ridge penalty expressed in days of data, so effects fitted on a short history are shrunk more.
PRIOR_DAYS = 0.5

# A line day this many times above or below its monthly median is treated as bad data and excluded from training.
OUTLIER_RATIO = 2


def backtest(
    station_days: DataFrame,
    stations: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    held_out_days: int = 14,
) -> DataFrame:
    """Return actual, naive and predicted for held-out station days that have history with the same day_off flag."""
    totals = checkpointed(
        station_days.select(*STATION_DAY_KEYS, "period", "total_count")
    )
    last_date = F.max("service_date").over(Window.partitionBy("line_id"))
    flags = {
        "held_out": datediff(last_date, "service_date") < held_out_days,
        "day_off": col("day_type") != WORKING_DAY,
    }
    line_days = checkpointed(
        with_condition_features(
            aggregate_line_days(totals), holidays, weather, events
        ).withColumns(flags)
    )
    effect = _fit_condition_effect(line_days.where("NOT held_out")).alias("effect")
    days = with_station_id(totals, stations).join(
        line_days.select(*LINE_DAY_KEYS, "held_out", "day_off", effect), LINE_DAY_KEYS
    )

    training_total = when(~col("held_out"), col("total_count"))
    peer_window = Window.partitionBy("station_id", "day_off")
    naive = avg(training_total).over(peer_window)
    baseline = median(training_total / col("effect")).over(peer_window)
    days = checkpointed(days.withColumns({"naive": naive, "usual": baseline}))
    predicted = col("usual") * coalesce("level", lit(1.0)) * col("effect")
    return (
        days.where("held_out AND naive IS NOT NULL")
        .join(_compute_recent_levels(days.where("NOT held_out")), "station_id", "left")
        .withColumns({"actual": col("total_count"), "predicted": predicted})
        .select("station_id", "service_date", "actual", "naive", "predicted")
    )


def _fit_condition_effect(line_days: DataFrame) -> Column:
    """Fit the multiplicative effect of a day's conditions on ridership and return it as an expression over `FEATURES`.

    Values are mean-centred by line, month and day_off, which controls for each line's size and trend.
    """
    peer_window = Window.partitionBy(*MONTH_KEYS, "day_off")
    log_totals = line_days.where("total_count > 0").withColumn(
        "label", log("total_count")
    )
    deviations = log_totals.withColumn(
        "offset", F.abs(col("label") - median("label").over(peer_window))
    )
    centred = deviations.where(col("offset") < math.log(OUTLIER_RATIO)).withColumns(
        {name: col(name) - avg(name).over(peer_window) for name in ["label", *FEATURES]}
    )
    training = checkpointed(
        centred.select("label", array_to_vector(array(*FEATURES)).alias("features"))
    )
    day_count = training.count()
    if not day_count:
        return lit(1.0)
    weights = (
        LinearRegression(solver="normal", regParam=PRIOR_DAYS / day_count)
        .fit(training)
        .coefficients
    )
    return exp(
        sum(col(name) * float(weight) for name, weight in zip(FEATURES, weights))
    )


def _compute_recent_levels(history: DataFrame) -> DataFrame:
    """Return each station's median ratio of actual to expected ridership over its latest days with riders."""
    active_days = history.where("total_count > 0 AND usual > 0")
    recent_days = top_n_per_group(
        active_days, ["station_id"], [desc("service_date")], RECENT_DAYS
    )
    return recent_days.groupBy("station_id").agg(
        median(expr("total_count / (usual * effect)")).alias("level")
    )
