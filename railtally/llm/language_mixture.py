"""Mixture model that estimates the languages of each text in a block and their proportions.

Each word is assumed to come from one language, drawn according to its text's proportions. Expectation-maximisation
(EM) finds the maximum-likelihood proportions. Texts are fitted as a batch but converge independently, so a result
never depends on the other texts. Arrays have one row per language and one column per word or per text.
"""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from railtally.llm.blocks import counts_to_offsets, ranges

# A text has converged once no proportion changes by more than this in one iteration.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100


class Evidence(NamedTuple):
    """The likelihood of each word in each language, up to a per-word factor, and the number of entries per text.

    `repeats` holds the number of word occurrences that each entry represents.
    """

    likelihoods: np.ndarray
    sizes: np.ndarray
    repeats: np.ndarray

    @classmethod
    def condensed(cls, chunks: Iterable["Evidence"], num_languages: int) -> "Evidence":
        """Merge the chunks of one text, deduplicating words with equal likelihoods. This does not affect the fit."""
        counts = Counter()
        for chunk in chunks:
            for word_likelihoods, repeats in zip(
                chunk.likelihoods.T, chunk.repeats.tolist()
            ):
                counts[word_likelihoods.tobytes()] += repeats
        likelihoods = (
            np.frombuffer(b"".join(counts)).reshape(len(counts), num_languages).T.copy()
        )
        return cls(
            likelihoods,
            np.array([len(counts)]),
            np.fromiter(counts.values(), np.float64),
        )

    def lengths(self) -> np.ndarray:
        """Return the word count of each text, including repeats."""
        return self.per_text(self.repeats)

    def of(self, text_idx: np.ndarray) -> "Evidence":
        """Return the evidence for a subset of the texts. The indices must be in ascending order."""
        if len(text_idx) == len(self.sizes):
            return self
        word_idx = ranges(counts_to_offsets(self.sizes)[text_idx], self.sizes[text_idx])
        return Evidence(
            self.likelihoods.take(word_idx, axis=1),
            self.sizes[text_idx],
            self.repeats[word_idx],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, counts_to_offsets(self.sizes)[:-1], axis=-1)

    def under(self, proportions: np.ndarray) -> np.ndarray:
        """Return the likelihood of each word under its text's mixture."""
        return sum(
            likelihoods * np.repeat(shares, self.sizes)
            for likelihoods, shares in zip(self.likelihoods, proportions)
        )

    def pull(self, proportions: np.ndarray) -> np.ndarray:
        """Return each proportion's EM update factor. Raising a proportion improves the fit only if this exceeds 1."""
        return (
            self.per_text(self.likelihoods * (self.repeats / self.under(proportions)))
            / self.lengths()
        )

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return self.per_text(self.repeats * np.log(self.under(proportions)))


class Mixtures(NamedTuple):
    """Per-text proportions fitted over all languages (`unrestricted`) and over the `selected` languages only."""

    unrestricted: np.ndarray
    selected: np.ndarray


def fit_proportions(evidence: Evidence, initial: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood proportions with EM, over the languages that have a nonzero share in `initial`."""
    proportions = initial.copy()
    active_idx = np.arange(len(evidence.sizes))
    for _ in range(MAX_ITERATIONS):
        if not len(active_idx):
            break
        previous = proportions[:, active_idx]
        proportions[:, active_idx] = updated = previous * evidence.pull(previous)
        unconverged_idx = np.flatnonzero(
            np.abs(updated - previous).max(axis=0) > TOLERANCE
        )
        active_idx = active_idx[unconverged_idx]
        evidence = evidence.of(unconverged_idx)
    return proportions


def infer_mixtures(evidence: Evidence, penalty: float) -> Mixtures:
    """Fit a mixture of all languages, then choose each text's languages by forward selection.

    An additional language must raise the log-likelihood by more than `penalty` * log(1 + words). Candidates are
    tried in descending order of unrestricted proportion, with ties broken by index. Every text must contain a word.
    """
    num_languages = len(evidence.likelihoods)
    text_idx = np.arange(len(evidence.sizes))
    unrestricted = fit_proportions(
        evidence, np.full((num_languages, len(text_idx)), 1 / num_languages)
    )
    top_language, *candidates = np.argsort(-unrestricted, axis=0, kind="stable")
    selected = np.zeros_like(unrestricted)
    selected[top_language, text_idx] = 1
    update_factors = evidence.pull(selected)
    for candidate in candidates:
        eligible_idx = np.flatnonzero(update_factors[candidate, text_idx] > 1)
        subset = evidence.of(eligible_idx)
        current = selected[:, eligible_idx]
        initial = current / 2
        initial[candidate[eligible_idx], np.arange(len(eligible_idx))] = 0.5
        proposed = fit_proportions(subset, initial)
        gain = subset.log_likelihood(proposed) - subset.log_likelihood(current)
        selected[:, eligible_idx] = np.where(
            gain > penalty * np.log1p(subset.lengths()), proposed, current
        )
        update_factors[:, eligible_idx] = subset.pull(selected[:, eligible_idx])
    return Mixtures(unrestricted, selected)
