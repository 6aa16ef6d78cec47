"""Jobs that run the corpus operators on the `documents`, `labels`, `pages` and `embeddings` tables in a directory.

Each job returns a report with digests in place of texts and token IDs, so that runs can be stored and
compared. Call the operators directly to get the texts, IDs and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from railtally.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    page_archive,
    quality,
    secret_scan,
    toxicity,
)
from railtally.llm.clustering import cluster_vectors
from railtally.llm.frames import sanitized_text
from railtally.llm.language_id import fit_language_model, identify_languages
from railtally.llm.substring_dedup import remove_repeated_passages
from railtally.llm.vocabularies import resolve_vocabulary_path
from railtally.sources.scratch import create_scratch_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and report each piece's position and token ID checksum."""
    pieces = packing.pack_documents(
        _read_texts(spark, data_dir),
        resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir),
        END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE to show that the round trip is lossless."""
    ranks_path = resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    return bpe.encode_and_decode(_read_texts(spark, data_dir), ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as part of a 50-word passage seen in an earlier document."""
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document and the match count for each pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return secret_scan.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `output_dir` or a scratch directory, and return the archive inventory."""
    archive_dir = output_dir or create_scratch_folder(spark, "archive")
    page_archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return page_archive.read_archive_inventory(spark, archive_dir)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class, identified by its smallest ID, and a verified link into it."""
    return near_dedup.mark_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate is kept for each document, ignoring ASCII case."""
    digest = sha2(exact_dedup.normalize_text(sanitized_text()), 256).alias(
        "text_sha256"
    )
    # Compute the digest first so that the full texts are not shuffled in the join to the dedup results.
    marked = exact_dedup.mark_exact_duplicates(
        _read_texts(spark, data_dir).select("*", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all 64-dimensional embeddings into 40 clusters and report each cluster's inertia."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return cluster_vectors(
        vectors, dimensions=64, clusters=40, rounds=5, scale=256, seed=2
    ).members


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, holding out a quarter of the labels for evaluation."""
    held_out = _assign_fold(4) == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    """Assign folds by the CRC-32 of `doc_id` as a string, so any tool can reproduce them. Null IDs get -1 (no fold)."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(-1))
