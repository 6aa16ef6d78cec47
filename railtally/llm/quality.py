"""A k-nearest-neighbour quality classifier over labelled documents in a latent semantic space.

The terms of a text are its words and their word shapes, since low quality shows more in form than in vocabulary.
Sparse TF-IDF vectors are projected onto their top singular vectors (Deerwester et al., 1990). The labelled
vectors are broadcast, and documents are compared with all of them in blocks, so the search is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.blocks import (
    TokenizedBlock,
    block_slices,
    mixed,
    counts_to_group_ids,
)
from railtally.llm.examples import sample_labelled_examples, with_scores
from railtally.llm.frames import sanitized_text
from railtally.llm.sparse import SparseRows, top_singular_vectors
from railtally.workers import configure_workers

# Terms are hashed into this many buckets, which caps the projection matrix at 1 MiB per dimension.
NUM_TERMS = 1 << 18
ROWS_PER_BLOCK = 512

_LETTERS_AND_DIGITS = f"{ascii_lowercase}{ascii_uppercase}{digits}".encode() + bytes(
    range(0x80, 0x100)
)
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        _LETTERS_AND_DIGITS, b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class NearestNeighbourModel:
    """IDF weights, the projection matrix `directions`, and the unit `vectors` and `labels` of the training examples.

    `places` maps each term to its row of `directions`. Terms absent from the examples map to row 0, which is all zeros.
    """

    idf: np.ndarray
    places: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        tf_idf = _compute_tf_idf(texts, self.idf)
        return _l2_normalize(
            tf_idf._replace(columns=self.places[tf_idf.columns]).times(self.directions)
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [self._vote(self.embed(block)) for block in _split_into_row_blocks(texts)]
        )

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(embeddings), 0.5)
        similarities = embeddings @ self.vectors.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, kth_index]
        row_ids, neighbour_ids = np.nonzero(
            similarities
            >= np.maximum(kth_similarity, np.finfo(np.float32).tiny)[:, None]
        )
        weights = similarities[row_ids, neighbour_ids]
        total_weight = np.bincount(row_ids, weights, len(embeddings))
        positive_weight = np.bincount(
            row_ids, weights * self.labels[neighbour_ids], len(embeddings)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(embeddings), self.labels.mean()),
            where=total_weight > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    neighbours: int = 15,
    dimensions: int = 48,
    max_examples: int = 8000,
    max_bytes: int = 32 << 20,
) -> NearestNeighbourModel:
    """Compute IDF over all of `docs`, and fit the projection and k-NN vectors on a labelled sample.

    The sample is drawn by `sample_labelled_examples` and capped at `max_examples` documents and `max_bytes` in
    total, which bounds the broadcast size.
    """
    idf = _compute_idf(docs)
    examples = sample_labelled_examples(docs, labels, label, max_examples, max_bytes)
    matrix = SparseRows.stacked(
        [
            _compute_tf_idf(examples.texts[rows], idf)
            for rows in block_slices(examples.texts)
        ]
    )
    is_known = np.bincount(matrix.columns, minlength=NUM_TERMS) > 0
    term_indices = np.cumsum(is_known) * is_known
    matrix = matrix._replace(columns=term_indices[matrix.columns])
    projection = top_singular_vectors(matrix, is_known.sum() + 1, dimensions)
    return NearestNeighbourModel(
        idf,
        term_indices,
        projection,
        _l2_normalize(matrix.times(projection)),
        examples.labels,
        neighbours,
    )


def score_quality(
    docs: DataFrame, model: NearestNeighbourModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the cosine-weighted fraction of nearest neighbours with label 1, and `predicted`.

    All examples tied with the k-th neighbour are included, and a score equal to `threshold` predicts 1. A text
    with no positive similarity to any example, such as a null or empty one, gets the mean label of all examples,
    or 0.5 if there are none. Rows are scored independently, duplicates get the same score, and empty input
    returns an empty DataFrame.
    """
    return with_scores(docs, model, threshold)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-task document frequencies. The extra term `NUM_TERMS` holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            for rows in block_slices(batch["text"]):
                doc_freqs[:NUM_TERMS] += np.bincount(
                    _count_terms(batch["text"][rows]).columns, minlength=NUM_TERMS
                )
            doc_freqs[NUM_TERMS] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
        )

    configure_workers(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_doc_freqs, "term long, documents long"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_TERMS + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_TERMS]) / (1 + doc_freqs[:NUM_TERMS]))
    ).astype(np.float32)


def _count_terms(texts: pa.Array) -> SparseRows:
    """Count the hashed words and word shapes in each text.

    A shape encodes the character classes of a word's first and last bytes, whether the word ends a line, and
    whether it repeats the previous word.
    """
    words = TokenizedBlock(texts)
    row_ids = counts_to_group_ids(words.counts)
    hashes = words.hashes()
    is_repeat = np.zeros(len(row_ids), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    first_class, last_class, next_class = (
        _BYTE_CLASSES[words.data[offsets]]
        for offsets in (words.starts, words.ends - 1, words.ends)
    )
    shapes = mixed(first_class << 24 | last_class << 16 | next_class << 8 | is_repeat)
    terms = (np.stack([hashes, shapes]) % NUM_TERMS).astype(np.int64)
    flat_indices, counts = np.unique(row_ids * NUM_TERMS + terms, return_counts=True)
    return SparseRows(
        np.bincount(flat_indices // NUM_TERMS, minlength=len(texts)),
        flat_indices % NUM_TERMS,
        counts,
    )


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_terms(texts)
    return counts._replace(
        values=np.sqrt(counts.values, dtype=np.float32) * idf[counts.columns]
    ).unit()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )


def _split_into_row_blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + ROWS_PER_BLOCK]
        for start in range(0, len(texts), ROWS_PER_BLOCK)
    ]
