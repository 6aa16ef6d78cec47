"""Size-bounded samples of labelled texts for training the classifiers."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from railtally.llm.frames import (
    apply_blockwise_udf,
    stash_input_columns,
    sanitized_text,
)
from railtally.workers import configure_workers


class TrainingExamples(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> TrainingExamples:
    """Sample distinct texts by hash, limiting each class to half of `max_examples` and half of `max_bytes`.

    `labels` must contain `doc_id` and the column named by `label_col`. Values other than 0 and 1, labels with
    no matching document, and IDs with conflicting labels are ignored. Duplicate labels count once.
    """
    texts = stash_input_columns(docs).select("doc_id", "text")
    binary_labels = labels.select(
        "doc_id", col(label_col).try_cast("double").alias("label")
    ).where("label IN (0, 1)")
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    valid_labels = label_ranges.where("label = highest").join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    ids_by_class = [
        valid_labels.where(col("label") == value).orderBy(xxhash64("doc_id"))
        for value in (0, 1)
    ]
    sampled_ids = reduce(
        DataFrame.union, [ids.limit(max_examples // 2) for ids in ids_by_class]
    )

    text_bytes = octet_length("text")
    sample = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .where(text_bytes <= max_bytes // 2)
        .select("label", "text")
        .distinct()
    )
    running_window = (
        Window.partitionBy("label")
        .orderBy(xxhash64("text"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (count("*").over(running_window) <= max_examples // 2) & (
        F.sum(text_bytes).over(running_window) <= max_bytes // 2
    )
    table = (
        sample.withColumn("fits", within_limits)
        .where("fits")
        .select("label", "text")
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("text", "ascending")])
    return TrainingExamples(
        table["text"].combine_chunks(), table["label"].to_numpy().astype(np.int64)
    )


def with_scores(docs: DataFrame, model, threshold: float) -> DataFrame:
    """Broadcast the model and add `score` (from `model.score`) and `predicted` (1 if score >= `threshold`, else 0)."""
    broadcast_model = configure_workers(docs.sparkSession).sparkContext.broadcast(model)
    score = apply_blockwise_udf(
        lambda texts: pa.array(broadcast_model.value.score(texts), pa.float64()),
        "double",
        sanitized_text(),
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
