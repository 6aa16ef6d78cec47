"""Language identification with support for multilingual texts.

Each language is modelled by the character n-gram frequencies of its words, counted over all labelled texts and
hashed into a fixed-size table. These give each word a likelihood per language, from which `language_mixture` infers
a text's languages and their proportions. Training shuffles only per-task totals, and prediction needs no shuffle.

Long texts are processed in chunks split at word boundaries, and repeated words are fitted once, weighted by count.
A task's arrays therefore scale with a long text's vocabulary and longest word rather than its length.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from railtally.llm.blocks import block_slices, counts_to_offsets
from railtally.llm.frames import aside, restore_input_columns, sanitized_text
from railtally.llm.language_mixture import Evidence, infer_mixtures
from railtally.workers import configure_workers

UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_LENGTH = 4
# Number of n-grams that contain each character. Log-likelihoods are divided by this to avoid overcounting.
NGRAM_OVERLAP = MAX_NGRAM_LENGTH * (MAX_NGRAM_LENGTH + 1) // 2
# Probability mass spread uniformly over the buckets. It is the same for all languages, so unseen n-grams favour none.
SMOOTHING = 0.01
# Lower bound on a word's likelihood relative to its most likely language, to allow for loanwords and names.
BORROWING_RATE = 0.01

# Target for block size in bytes times the number of languages, which determines the size of a task's arrays.
BLOCK_CELLS = 1 << 20

_WORD_SEPARATOR = regex.compile(r"[^\p{L}\p{M}]")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "struct<lang_pred string, score double, languages array<struct<lang string, share double>>>"


class NormalizedWords:
    """The words in a block of texts: runs of lowercased letters, each with at most one accent or vowel sign."""

    def __init__(self, texts: pa.Array):
        lowercased = [f"{text.lower()} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
        category_lookup = np.zeros(code_points.max() + 1, np.uint8)
        category_lookup[code_points] = 1
        for code_point in np.flatnonzero(category_lookup).tolist():
            category_lookup[code_point] = ord(unicodedata.category(chr(code_point))[0])
        categories = category_lookup.take(code_points)
        is_letter = categories == ord("L")
        in_word = is_letter | ((categories == ord("M")) & np.roll(is_letter, 1))
        # Terminate each word with a single 0 so that its n-grams capture the word ending.
        positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        self._codes = (code_points * in_word).take(positions)
        ends = np.flatnonzero(self._codes == 0)
        self.starts = np.concatenate([[0], ends + 1])[:-1]
        self.counts = np.diff(
            np.searchsorted(
                positions.take(ends), counts_to_offsets(list(map(len, lowercased)))
            )
        )

    def ngrams(self, bits: int) -> Iterator[np.ndarray]:
        """Yield, per length, the hash bucket of the n-gram ending at each character. N-grams never span words."""
        hashes = np.zeros_like(self._codes)
        for length in range(MAX_NGRAM_LENGTH):
            hashes = np.roll(hashes, 1)
            hashes[self.starts] = length << 24
            hashes = ((hashes ^ (hashes >> 15)) + self._codes) * _HASH_MULTIPLIER
            yield (hashes >> (32 - bits)).astype(np.intp)


def _split_into_blocks(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield blocks of consecutive texts totalling about `size` bytes. A longer text gets its own block."""
    for block in (texts[row_slice] for row_slice in block_slices(texts, size)):
        yield from (
            [block[:-1], block[-1:]]
            if len(block) > 1 and _ends_with_long_text(block, size)
            else [block]
        )


def _ends_with_long_text(block: pa.Array, size: int) -> bool:
    return pc.binary_length(block[-1]).as_py() > size


def _portions(block: pa.Array, size: int) -> Iterator[NormalizedWords]:
    """Tokenize a block from `_split_into_blocks`, splitting a long text into chunks of about `size` characters."""
    if not _ends_with_long_text(block, size):
        yield NormalizedWords(block)
        return
    # Lowercase before splitting, because a letter's lowercase form can depend on the characters after it.
    text, start = block[0].as_py().lower(), 0
    while separator := _WORD_SEPARATOR.search(text, start + size):
        yield NormalizedWords(pa.array([text[start : separator.start()]]))
        start = separator.start()
    yield NormalizedWords(pa.array([text[start:]]))


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets per language, with languages in descending order of training size."""

    languages: list[str]
    log_probabilities: np.ndarray
    bits: int

    def evidence(self, words: NormalizedWords) -> Evidence:
        """Compute the likelihood of each word in each language."""
        buckets = list(words.ngrams(self.bits))
        char_log_probs = (
            sum(table.take(ngrams) for ngrams in buckets)
            for table in self.log_probabilities
        )
        word_log_probs = np.array(
            [np.add.reduceat(values, words.starts) for values in char_log_probs],
            np.float64,
        )
        likelihoods = np.maximum(
            np.exp((word_log_probs - word_log_probs.max(axis=0)) / NGRAM_OVERLAP),
            BORROWING_RATE,
        )
        return Evidence(likelihoods, words.counts, np.ones(len(words.starts)))

    def verdicts(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        return pa.concat_arrays(
            [
                self._judged(evidence, penalty)
                for evidence in self._evidence_by_block(texts)
            ]
        )

    def _evidence_by_block(self, texts: pa.Array) -> Iterator[Evidence]:
        if not self.languages:
            yield Evidence(
                np.zeros((0, 0)), np.zeros(len(texts), np.int64), np.zeros(0)
            )
            return
        block_size = BLOCK_CELLS // max(len(self.languages), 2)
        for block in _split_into_blocks(texts, block_size):
            chunks = map(self.evidence, _portions(block, block_size))
            yield (
                Evidence.condensed(chunks, len(self.languages))
                if _ends_with_long_text(block, block_size)
                else next(chunks)
            )

    def _judged(self, evidence: Evidence, penalty: float) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        has_words = evidence.sizes > 0
        shares, scores = np.zeros((2, len(has_words), len(labels)))
        if has_words.any():
            mixtures = infer_mixtures(
                evidence._replace(sizes=evidence.sizes[has_words]), penalty
            )
            scores[has_words, :-1], shares[has_words, :-1] = (
                mixtures.unrestricted.T,
                mixtures.selected.T,
            )
        best_idx = np.where(
            shares.any(axis=1), shares.argmax(axis=1), len(self.languages)
        )
        text_idx, lang_idx = np.nonzero(shares)
        order = np.lexsort((-shares[text_idx, lang_idx], text_idx))
        entries = pa.StructArray.from_arrays(
            [labels.take(lang_idx), shares[text_idx, lang_idx]], ["lang", "share"]
        )
        lang_lists = pa.ListArray.from_arrays(
            counts_to_offsets(np.count_nonzero(shares, axis=1)), entries.take(order)
        )
        best_scores = scores[np.arange(len(best_idx)), best_idx].clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), best_scores, lang_lists],
            ["lang_pred", "score", "languages"],
        )


def fit_language_model(
    docs: DataFrame, bits: int = 17, max_languages: int = 256
) -> LanguageModel:
    """Fit a model by counting the n-grams of each full `text` by `lang`, using 2^bits hash buckets per language.

    Rows with a null `lang` and texts without letters are ignored; duplicate rows count once per occurrence.
    If no usable rows remain, the model has no languages. To bound the model size, more than `max_languages`
    distinct languages raise a ValueError.
    """
    configure_workers(docs.sparkSession)
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
    ).dropna()
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        block_size = BLOCK_CELLS // 2
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for words in (
                    words
                    for block in _split_into_blocks(texts, block_size)
                    for words in _portions(block, block_size)
                ):
                    for buckets in words.ngrams(bits):
                        counts_by_lang[lang] += np.bincount(
                            buckets, minlength=1 << bits
                        )
        for lang, histogram in counts_by_lang.items():
            yield pa.record_batch(
                {
                    "cell": (languages.index(lang) << bits) + np.flatnonzero(histogram),
                    "seen": histogram[histogram > 0],
                }
            )

    cell_counts = (
        labelled_df.mapInArrow(count_ngrams, "cell long, seen long")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << bits), np.float32)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    totals = counts.sum(axis=1)
    trained_idx = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    probabilities = (1 - SMOOTHING) * counts[trained_idx] / totals[
        trained_idx, None
    ] + SMOOTHING / (1 << bits)
    return LanguageModel(
        [languages[i] for i in trained_idx], np.log(probabilities), bits
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages` columns, predicted independently from each row's full `text`.

    `languages` lists the detected languages in descending order of their share of the words, and `lang_pred` is
    the first entry. Ties go to the language with more training text, then to the one that sorts first. A higher
    `penalty` selects fewer languages. `score` is the share of `lang_pred` in the mixture of all languages:
    near 1 for an unambiguous text, lower for a mixed or uncertain one.

    Null texts and texts without letters get `und`, a score of 0 and an empty list, as do all texts if the model
    has no languages. Duplicate rows get the same prediction, and empty input gives empty output.
    """
    broadcast_model = configure_workers(docs.sparkSession).sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.verdicts(texts, penalty)

    predictions_df = aside(
        docs, verdict=arrow_udf(predict, _PREDICTION_SCHEMA)(sanitized_text())
    )
    return restore_input_columns(
        predictions_df,
        docs,
        lang_pred="verdict.lang_pred",
        score="verdict.score",
        languages="verdict.languages",
    )
