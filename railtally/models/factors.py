"""Per-line ridge regression of daily ridership on days off, weather and festivals."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, log, pandas_udf

from railtally.operators.calendar import with_day_type
from railtally.operators.events import with_event_matches
from railtally.operators.weather_quality import sound_day_weather
from railtally.vocabulary import LINE_DAY_KEYS, WORKING_DAY

MIN_DAYS = 30


def fit_factors(
    line_days: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression on each line's log daily total and return its intercept, five weights and rmse.

    Spark aggregates each line to the means and covariances of its six variables. A pandas UDF then
    solves one 5x5 linear system per line, vectorized over each batch of lines.
    """
    features = {
        "day_off_weight": col("day_type") != WORKING_DAY,
        "rain_weight": col("precipitation_sum"),
        "temperature_weight": col("temperature_2m_mean"),
        "wind_weight": col("wind_speed_10m_max"),
        "festival_weight": col("has_festival"),
    }
    variables = {**features, "target": log("total_count")}
    num_vars = len(variables)

    @pandas_udf("intercept double, weights array<double>, rmse double")
    def solve_ridge(
        day_count: pd.Series, means: pd.Series, covariances: pd.Series
    ) -> pd.DataFrame:
        num_days = day_count.to_numpy()
        mean = np.stack(means)
        scatter = (
            np.stack(covariances).reshape(-1, num_vars, num_vars)
            * num_days[:, None, None]
        )
        weights = np.linalg.solve(
            scatter[:, :-1, :-1] + penalty * np.eye(num_vars - 1), scatter[:, :-1, -1:]
        )[:, :, 0]
        # Give zero-variance features a weight of exactly 0 rather than floating-point noise from their covariances.
        weights[scatter.diagonal(axis1=1, axis2=2)[:, :-1] < 1e-12] = 0.0
        residual_coefs = np.column_stack([-weights, np.ones(len(num_days))])
        squared_errors = np.einsum(
            "li,lij,lj->l", residual_coefs, scatter, residual_coefs
        ).clip(min=0)
        intercept = (residual_coefs * mean).sum(axis=1)
        return pd.DataFrame(
            {
                "intercept": intercept,
                "weights": list(weights),
                "rmse": np.sqrt(squared_errors / num_days),
            }
        )

    days = with_event_matches(
        with_day_type(line_days.where("total_count > 0"), holidays), events
    )
    moments = (
        days.join(sound_day_weather(weather), LINE_DAY_KEYS)
        .select(
            "line_id",
            *[value.cast("double").alias(name) for name, value in variables.items()]
        )
        .groupBy("line_id")
        .agg(
            count("*").alias("day_count"),
            array(*map(avg, variables)).alias("means"),
            array(
                *[covar_pop(left, right) for left in variables for right in variables]
            ).alias("covariances"),
        )
        .where(col("day_count") >= MIN_DAYS)
    )
    fitted = moments.withColumn("fit", solve_ridge("day_count", "means", "covariances"))
    weights = [
        col("fit.weights")[index].alias(name) for index, name in enumerate(features)
    ]
    return fitted.select("line_id", "day_count", "fit.intercept", *weights, "fit.rmse")
