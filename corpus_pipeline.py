"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and
`labels` tables. All stages except the last preserve the `documents` schema. See each operator for how it
handles nulls, ties and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from railtally.llm import exact_dedup, jobs, near_dedup, packing, secret_scan, toxicity
from railtally.llm.runtime import kept
from railtally.llm.vocabularies import resolve_vocabulary_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it predicts to be toxic."""
    model = toxicity.fit_toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No documents are dropped."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning chunks with their ids and positions."""
    chunks_df = packing.pack_documents(
        docs, resolve_vocabulary_path(jobs.PACKING_VOCABULARY), jobs.END_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir))
    return docs
