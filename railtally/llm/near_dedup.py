"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. Shingles are weighted by corpus frequency (`shingle_weights`), so that
boilerplate counts for less than distinctive content, then sampled and hashed into LSH bands (`weighted_minhash`).
Candidates that share a band are verified by exact weighted Jaccard similarity (`near_links`), and
the connected components of the similar pairs form the duplicate classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from railtally.llm.blocks import block_slices, counts_to_offsets
from railtally.llm.frames import (
    prepare_document_join,
    restore_input_columns,
    salted_join,
    stash_input_columns,
)
from railtally.llm.near_links import NO_BAND, TOLERANCE, find_similarity_links
from railtally.llm.runtime import (
    Materializer,
    kept,
    release_unused_memory,
    working_tables,
)
from railtally.llm.shingle_weights import (
    Shingles,
    compute_damped_idf,
    pack_binary_rows,
    find_shared_shingles,
)
from railtally.llm.weighted_minhash import compute_band_keys, draw_weighted_samples
from railtally.operators.components import find_connected_components
from railtally.operators.groups import first_row_per_group
from railtally.workers import configure_workers

VECTOR_DDL = (
    "node long, first_id long, total double, shared double, size long, shingles binary, weights binary, "
    "bands array<long>"
)

# Bytes of input text per shingle-counting bucket.
BUCKET_BYTES = 4 << 20


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching settings. By default, a pair at the threshold shares a band with 99.99% probability.

    `slice_shingles` bounds the memory of a verification task and doesn't affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    slice_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be at most 1")


def mark_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add `class_id` (the smallest `doc_id` in the duplicate class), `class_size`, `linked_id` and `similarity`.

    Classes are transitive, so two members may differ widely. `linked_id` explains a document's membership: it
    identifies a member whose weighted Jaccard `similarity` to the document meets the threshold. An exact duplicate
    of a text with a smaller id links to the smallest such id, with similarity 1. Any other row links to a different
    text, or has nulls if none is similar. The choice of link may depend on partitioning; the classes never do.

    Words are split on ASCII whitespace, and case is ignored. A text shorter than one shingle is treated as a single
    shingle, so null, empty and blank texts form one class. Every row is counted, including those with a null or
    duplicate `doc_id`; a class with only null ids has a null `class_id`. Empty input gives empty output.
    """
    is_exact_duplicate = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("doc_id")
    )
    return restore_input_columns(
        _assign_duplicate_classes(docs, similarity),
        docs,
        class_id="class_id",
        class_size="class_size",
        linked_id=when(is_exact_duplicate, col("first_id")).otherwise(
            col("link.linked_id")
        ),
        similarity=when(is_exact_duplicate, 1.0).otherwise(col("link.similarity")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each class, breaking ties by hash. Columns are unchanged."""
    df = stash_input_columns(docs).withColumn("doc_key", xxhash64("doc_id", "text"))
    # Choose the rows to keep by key alone, so that the texts are shuffled only once.
    keyed_df = df.select("doc_id", "text", "doc_key")
    has_min_id = col("doc_id").eqNullSafe(col("class_id"))
    members = restore_input_columns(
        _assign_duplicate_classes(keyed_df, similarity).where("class_size > 1"),
        keyed_df,
        root="root",
        contends=has_min_id,
    )
    members = kept(members.groupBy("root", "doc_key", "contends").count())
    representatives = first_row_per_group(
        members.where("contends"), ["root"], ["doc_key"]
    )

    duplicated_keys = representatives.where("count > 1")
    excluded_keys = kept(
        members.join(representatives.where("count = 1"), "doc_key", "left_anti").select(
            "doc_key"
        )
    )
    deduplicated_df = df.join(
        prepare_document_join(excluded_keys), "doc_key", "left_anti"
    )
    if not duplicated_keys.isEmpty():
        deduplicated_df = deduplicated_df.union(
            df.join(duplicated_keys, "doc_key", "left_semi").dropDuplicates(["doc_key"])
        )
    return restore_input_columns(deduplicated_df, docs)


def _assign_duplicate_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    df = stash_input_columns(docs)
    with working_tables(configure_workers(docs.sparkSession)) as materialize:
        nodes, vectors = _vectorize_texts(df, similarity, materialize)
        links = find_similarity_links(
            vectors, similarity.threshold, similarity.slice_shingles, materialize
        )
        best_links = links.groupBy("node").agg(
            F.max(struct("similarity", "linked_id")).alias("link")
        )
        linked_nodes = best_links.join(
            find_connected_components(links.select("node", "root")), "node", "left"
        )
        nodes = materialize(
            nodes.join(prepare_document_join(linked_nodes), "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
        classes = nodes.groupBy("root").agg(
            F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        members = salted_join(
            nodes,
            materialize(classes.where("class_size > 1")),
            ["root"],
            "class_size",
            ["node"],
        )
        members = kept(members.drop("node"))
    df = salted_join(
        df.withColumn("digest", _digest()),
        members,
        ["digest"],
        "copies",
        ["doc_id"],
        "left",
    )
    return df.withColumn("class_id", coalesce("class_id", "doc_id")).fillna(
        1, "class_size"
    )


def _vectorize_texts(
    df: DataFrame, similarity: Similarity, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return one node per distinct text, and the vectors of the texts that may have a near duplicate."""
    distinct_texts = df.groupBy("text").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    texts_with_blocks = distinct_texts.mapInArrow(
        _with_block_ids, "text string, first_id long, copies long, block long"
    )
    metadata_columns = {
        "node": monotonically_increasing_id(),
        "digest": _digest(),
        "bytes": octet_length("text"),
    }
    with working_tables(df.sparkSession) as materialize_temp:
        # Block and node ids are assigned in the task that writes them, so task retries cannot leave inconsistent ids.
        texts = materialize_temp(texts_with_blocks.withColumns(metadata_columns))
        corpus_size, corpus_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()
        num_buckets = (corpus_bytes or 0) // BUCKET_BYTES + 1
        shared_shingles = materialize_temp(
            find_shared_shingles(texts, similarity.shingle_words, num_buckets)
        )

        def vectorize_block(
            block: pa.Table, block_shared_shingles: pa.Table
        ) -> pa.Table:
            release_unused_memory()
            shingles = Shingles.of(
                block["text"].combine_chunks(), similarity.shingle_words
            )
            frequencies = shingles.frequencies(block_shared_shingles, num_buckets)[
                shingles.kinds
            ]
            return _build_block_vectors(
                block, shingles, frequencies, corpus_size, similarity
            )

        cogrouped = (
            texts.select("block", "node", "first_id", "text")
            .groupBy("block")
            .cogroup(shared_shingles.groupBy("block"))
        )
        vectors = materialize(cogrouped.applyInArrow(vectorize_block, VECTOR_DDL))
        return (
            materialize(texts.select("node", "digest", "first_id", "copies")),
            vectors,
        )


def _with_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_unused_memory()
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in block_slices(batch["text"]):
            yield batch[row_slice].append_column(
                "block", pa.repeat(next(block_ids), row_slice.stop - row_slice.start)
            )


def _build_block_vectors(
    block: pa.Table,
    shingles: Shingles,
    frequencies: np.ndarray,
    corpus_size: int,
    similarity: Similarity,
) -> pa.Table:
    """Build weighted shingle vectors and LSH band keys for the texts in a block that can reach the threshold.

    The fraction of a text's weight in shared shingles is an upper bound on its similarity to any other text.
    """
    weights = (shingles.repeats * compute_damped_idf(frequencies, corpus_size)).astype(
        np.float32
    )
    hashes = shingles.hashes[shingles.kinds]
    is_shared = frequencies > 1
    total_weight = np.bincount(shingles.rows, weights)
    shared_weight = np.bincount(shingles.rows, weights * is_shared)
    is_candidate = shared_weight >= total_weight * (similarity.threshold - TOLERANCE)

    offsets = counts_to_offsets(np.bincount(shingles.rows))
    bands = []
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        sample_idx, levels = draw_weighted_samples(
            hashes[row_slice],
            weights[row_slice],
            similarity.bands * similarity.samples_per_band,
        )
        can_collide = (
            is_shared[row_slice][sample_idx].reshape(similarity.bands, -1).all(axis=1)
        )
        bands.append(
            np.where(
                can_collide,
                compute_band_keys(
                    hashes[row_slice][sample_idx], levels, similarity.bands
                ),
                NO_BAND,
            )
        )

    shared_idx = np.flatnonzero(is_shared & is_candidate[shingles.rows])
    # Sort each text's shingles rarest first, as required by the prefix filter in `near_tiles`.
    shared_idx = shared_idx[
        np.lexsort(
            (hashes[shared_idx], frequencies[shared_idx], shingles.rows[shared_idx])
        )
    ]
    sizes = np.bincount(shingles.rows[shared_idx], minlength=len(block))[is_candidate]
    return pa.table(
        {
            "node": block["node"].filter(is_candidate),
            "first_id": block["first_id"].filter(is_candidate),
            "total": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "size": sizes,
            "shingles": pack_binary_rows(hashes[shared_idx], counts_to_offsets(sizes)),
            "weights": pack_binary_rows(weights[shared_idx], counts_to_offsets(sizes)),
            "bands": pa.array(bands, pa.list_(pa.int64())),
        }
    )


def _digest() -> Column:
    return unhex(sha2("text", 256))
