"""Predict the probability of a drop in a line's daily ridership from calendar, weather and event features only."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    month,
    sequence,
)

from railtally.functions.dates import period_start_date, period_end_date
from railtally.models.conditions import FEATURES, with_condition_features
from railtally.operators.anomalies import PEER_KEYS
from railtally.parallel import run_concurrently
from railtally.sources.scratch import checkpointed
from railtally.vocabulary import DROP, LINE_DAY_KEYS, MONTH_KEYS

REG_PARAM = 0.01

# Each iteration is a full pass over the training data; the ranking converges well before this limit.
MAX_ITERATIONS = 15


def predict_drop_probabilities(
    classified_days: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return each day's fold, is_drop label and out-of-fold drop probability.

    The two folds are the odd and even months. Labels are computed within a month, so no information
    about a day leaks into the model that scores it.
    """
    labels = checkpointed(
        classified_days.select(
            *LINE_DAY_KEYS,
            "period",
            (month("service_date") % 2).alias("fold"),
            (col("anomaly_type") == DROP).alias("is_drop"),
        )
    )
    features = _build_features(
        labels.select(*MONTH_KEYS).distinct(), holidays, weather, events
    )
    days = checkpointed(
        labels.join(features, LINE_DAY_KEYS).withColumn(
            "label", col("is_drop").cast("double")
        )
    )
    even_fold = days.where("fold = 0")
    odd_fold = days.where("fold = 1")
    scored_folds = run_concurrently(
        days.sparkSession,
        partial(_fit_and_score, even_fold, training=odd_fold),
        partial(_fit_and_score, odd_fold, training=even_fold),
    )
    return scored_folds[0].unionByName(scored_folds[1])


def _build_features(
    months: DataFrame, holidays: DataFrame, weather: DataFrame, events: DataFrame
) -> DataFrame:
    """Build a feature vector for every calendar day of the given months, mean-centred by line, month and day type.

    Drops are defined relative to the same peer group: rain in a stormy month doesn't cause one, and a
    day that is the only one of its type can't be one.
    """
    calendar = months.withColumn(
        "service_date",
        explode(sequence(period_start_date("period"), period_end_date("period"))),
    )
    peer_window = Window.partitionBy(*PEER_KEYS)
    centred_features = [col(name) - avg(name).over(peer_window) for name in FEATURES]
    is_singleton = (count("*").over(peer_window) == 1).cast("double")
    feature_array = array(*centred_features, "rain", "holiday", is_singleton)
    days = with_condition_features(calendar, holidays, weather, events).select(
        *LINE_DAY_KEYS, feature_array.alias("features")
    )
    return days.withColumn("features", array_to_vector("features"))


def _fit_and_score(days: DataFrame, training: DataFrame) -> DataFrame:
    row_count, drop_count = training.select(count("*"), count_if("is_drop")).first()
    if 0 < drop_count < row_count:
        model = LogisticRegression(regParam=REG_PARAM, maxIter=MAX_ITERATIONS).fit(
            training
        )
        # Score manually: the model references its session, which isn't serializable once any job has used `observe`.
        feature_array = vector_to_array("features")
        terms = [
            feature_array[index] * weight
            for index, weight in enumerate(model.coefficients.toArray().tolist())
        ]
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        probability = lit((drop_count + 1) / (row_count + 2))
    return days.select(
        *LINE_DAY_KEYS, "fold", "is_drop", probability.alias("probability")
    )
