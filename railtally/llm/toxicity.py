"""A fastText-style toxicity classifier over bags of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

A word's embedding is the sum of its character n-gram embeddings. A text's embedding is the mean of its word
embeddings and feeds a linear softmax layer. The embeddings and the softmax are trained jointly. An unseen
misspelling still shares most of its n-grams, and therefore their embeddings, with the intended word.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railtally.llm.blocks import (
    TokenizedBlock,
    block_slices,
    counts_to_offsets,
    counts_to_group_ids,
    paired,
    ranges,
)
from railtally.llm.examples import (
    TrainingExamples,
    sample_labelled_examples,
    with_scores,
)
from railtally.llm.frames import restore_input_columns, stash_input_columns

SHORTEST_GRAM, LONGEST_GRAM = 3, 5
NUM_BUCKETS = 1 << 20
DIMENSIONS = 8

# Smoothing: every mean includes this many neutral words, so that very short texts don't get extreme scores.
NEUTRAL_WORDS = 30

# Feature selection: an n-gram gets an embedding if the G-test statistic of its presence against the label
# reaches MIN_EVIDENCE or, in small samples, MIN_EVIDENCE_SHARE of the highest statistic. Others would overfit.
MIN_EVIDENCE = 25
MIN_EVIDENCE_SHARE = 0.15

TRAINING_BLOCK_BYTES = 1 << 19
STEPS = 300
LEARNING_RATE = 0.1
REGULARIZATION_STRENGTH = 5e-6


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 6000,
    max_bytes: int = 16 << 20,
) -> "SubwordModel":
    """Train on up to `max_examples` documents and `max_bytes` in total, drawn by `sample_labelled_examples`.

    Unless the sample contains both classes, the model gives every text the same score: 1 if all
    examples are toxic, otherwise 0.
    """
    return SubwordModel.fit(
        sample_labelled_examples(docs, labels, label_col, max_examples, max_bytes)
    )


def score_toxicity(
    docs: DataFrame, model: "SubwordModel", threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and `predicted` (`score >= threshold`).

    Rows are scored independently, so duplicates get the same score. Null or empty texts are scored from the
    bias alone. Empty input produces empty output.
    """
    return with_scores(docs, model, threshold)


def drop_toxic(
    docs: DataFrame, model: "SubwordModel", threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, leaving the columns unchanged.

    Raises ValueError if the model was trained only on toxic examples, since it would drop every row.
    """
    if np.isposinf(model.bias).any():
        raise ValueError(
            "All labelled examples are toxic; label some clean documents too"
        )
    return restore_input_columns(
        score_toxicity(stash_input_columns(docs), model, threshold).where(
            "predicted = 0"
        ),
        docs,
    )


class Bags(NamedTuple):
    """Bag-of-subwords features stored as two sparse mappings: texts to distinct words, and words to n-grams."""

    lengths: np.ndarray
    use_texts: np.ndarray
    use_words: np.ndarray
    gram_words: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        words = TokenizedBlock(pc.utf8_lower(texts))
        _, first_indices, word_ids = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        return cls(
            words.counts + NEUTRAL_WORDS,
            counts_to_group_ids(words.counts),
            word_ids,
            *_hash_char_ngrams(words, first_indices),
        )

    def averages(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the n-gram values of each word, then return the mean over each text's words."""
        word_sums = np.bincount(self.gram_words, bucket_values[self.grams])
        return (
            np.bincount(self.use_texts, word_sums[self.use_words], len(self.lengths))
            / self.lengths
        )

    def only(self, buckets: np.ndarray) -> "Bags":
        mask = np.isin(self.grams, buckets, kind="table")
        return self._replace(gram_words=self.gram_words[mask], grams=self.grams[mask])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-bucket matrix in COO format: text indices, buckets, and weights in the text's mean."""
        ngram_counts = np.bincount(
            self.gram_words, minlength=self.use_words.max(initial=0) + 1
        )
        ngrams_by_word = self.grams[np.argsort(self.gram_words, kind="stable")]
        repeats = ngram_counts[self.use_words]
        ngrams = ngrams_by_word[
            ranges(counts_to_offsets(ngram_counts)[self.use_words], repeats)
        ]
        pair_keys, pair_counts = np.unique(
            np.repeat(self.use_texts, repeats) * NUM_BUCKETS + ngrams,
            return_counts=True,
        )
        rows, buckets = np.divmod(pair_keys, NUM_BUCKETS)
        return (
            rows.astype(np.int32),
            buckets,
            (pair_counts / self.lengths[rows]).astype(np.float32),
        )


def _hash_char_ngrams(
    words: TokenizedBlock, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket of each character n-gram of the `chosen` words, padded with spaces."""
    word_bytes = words.data[
        ranges(words.starts[chosen], words.ends[chosen] - words.starts[chosen] + 1)
    ]
    word_bytes[(word_bytes >= 0x09) & (word_bytes <= 0x0D)] = 0x20
    code_points = np.frombuffer(
        f" {word_bytes.tobytes().decode()}".encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    char_word_ids = np.cumsum(code_points == 0x20, dtype=np.int32) - 1
    ngram_word_ids = []
    buckets = []
    hashes = code_points
    for length in range(2, LONGEST_GRAM + 1):
        hashes = paired(hashes[:-1], code_points[length - 1 :])
        if length >= SHORTEST_GRAM:
            within_word = char_word_ids[: len(hashes)] == char_word_ids[length - 2 : -1]
            ngram_word_ids.append(char_word_ids[: len(hashes)][within_word])
            buckets.append(
                (hashes[within_word] & np.uint64(NUM_BUCKETS - 1)).astype(np.int32)
            )
    return np.concatenate(ngram_word_ids), np.concatenate(buckets)


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings of the selected n-gram `buckets` (all others are zero), and per-class softmax `weights` and `bias`."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        margins = np.zeros(NUM_BUCKETS, np.float32)
        margins[self.buckets] = self.vectors @ _logit_difference(self.weights)
        return _sigmoid(Bags.of(texts).averages(margins) + _logit_difference(self.bias))

    @classmethod
    def fit(cls, examples: TrainingExamples) -> "SubwordModel":
        """Jointly fit the embeddings, weights and bias by minimizing L2-regularized cross-entropy."""
        weights = np.random.default_rng(0).normal(size=(2, DIMENSIONS))
        bias = np.zeros(2)
        if len(set(examples.labels)) < 2:
            bias[1] = np.inf if examples.labels.any() else -np.inf
            return cls(np.zeros(0, int), np.zeros((0, DIMENSIONS)), weights, bias)

        buckets = _select_informative_buckets(examples)
        rows, columns, values = _build_feature_matrix(examples.texts, buckets)
        vectors = np.zeros((len(buckets), DIMENSIONS))
        optimizers = [
            _AdamOptimizer(parameters) for parameters in (vectors, weights, bias)
        ]
        for _ in range(STEPS):
            weight_diff = _logit_difference(weights)
            margins = np.bincount(
                rows, (vectors @ weight_diff)[columns] * values, len(examples.labels)
            )
            errors = (
                _sigmoid(margins + _logit_difference(bias)) - examples.labels
            ) / len(examples.labels)
            bucket_gradients = np.bincount(columns, errors[rows] * values, len(buckets))
            gradients = (
                np.outer(bucket_gradients, weight_diff)
                + REGULARIZATION_STRENGTH * vectors,
                np.outer([-1, 1], bucket_gradients @ vectors)
                + REGULARIZATION_STRENGTH * weights,
                np.array([-1, 1]) * errors.sum(),
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
        return cls(buckets, vectors, weights, bias)


class _AdamOptimizer:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._parameters -= LEARNING_RATE * self._mean / (1 - 0.9**self._steps) / scale


def _select_informative_buckets(examples: TrainingExamples) -> np.ndarray:
    doc_counts = np.zeros((2, NUM_BUCKETS))
    for block in block_slices(examples.texts, TRAINING_BLOCK_BYTES):
        rows, buckets, _ = Bags.of(examples.texts[block]).entries()
        np.add.at(doc_counts, (examples.labels[block][rows], buckets), 1)
    seen_buckets = np.flatnonzero(doc_counts.any(axis=0))
    class_sizes = np.bincount(examples.labels)[:, None]
    g_statistic = 0
    for observed in (
        doc_counts[:, seen_buckets],
        class_sizes - doc_counts[:, seen_buckets],
    ):
        expected = observed.sum(axis=0) * class_sizes / class_sizes.sum()
        g_statistic += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    return seen_buckets[
        g_statistic
        >= min(MIN_EVIDENCE, MIN_EVIDENCE_SHARE * g_statistic.max(initial=0))
    ]


def _build_feature_matrix(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the COO feature matrix of `texts`, restricted to `buckets`; column i corresponds to `buckets[i]`."""
    parts = []
    for block in block_slices(texts, TRAINING_BLOCK_BYTES):
        rows, entry_buckets, values = Bags.of(texts[block]).only(buckets).entries()
        parts.append(
            (
                rows + block.start,
                np.searchsorted(buckets, entry_buckets).astype(np.int32),
                values,
            )
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _logit_difference(class_values: np.ndarray) -> np.ndarray:
    """Return class 1 minus class 0; a two-class softmax depends only on the difference of its logits."""
    return class_values[1] - class_values[0]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
