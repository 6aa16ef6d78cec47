"""Test language identification on synthetic languages, and mixture inference against a grid search."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations, product
from math import log

import numpy as np
import pyarrow as pa
import pytest

from railtally.llm import jobs, language_id
from railtally.llm.language_id import (
    NormalizedWords,
    fit_language_model,
    identify_languages,
)
from railtally.llm.language_mixture import Evidence, infer_mixtures
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    read_parquet_rows,
    rows_to_arrow,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru", "ten", "a"],
    "bb": ["sch", "ung", "ei", "ver", "ö", "ten"],
    "cc": ["ción", "que", "ñ", "do", "es", "a"],
    "dd": ["жи", "ло", "ст", "ва"],
    "ee": ["कि", "ता", "ब", "मु"],
}
LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


def generate_language_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows_to_arrow(rows, LABELLED_SCHEMA)).repartition(3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 400, seed))
        for lang in SYLLABLES
        for seed in range(10, 30 if lang == "aa" else 13)
    ]
    rows += [
        (None, generate_language_text("bb", 50)),
        ("aa", None),
        ("mute", "12 + 34"),
        ("mute", ""),
    ]
    return fit_language_model(with_conflicting_columns(make_labelled_df(spark, rows)))


def verdicts(model, *texts):
    return model.verdicts(pa.array(texts), 2.0).to_pylist()


def test_word_likelihoods_match_reference_ngram_counts(spark):
    def extract_ngrams(word):
        padded = f"^^^{word}$"
        return [
            padded[end - length : end]
            for end in range(4, len(padded) + 1)
            for length in (1, 2, 3, 4)
        ]

    def tokenize(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    rows = [
        ("aa", "Kalo mi-ru, 7ten KA"),
        ("aa", "Kalo mi-ru, 7ten KA"),
        ("bb", "verÖ ten\nei_ung"),
    ]
    model = fit_language_model(make_labelled_df(spark, rows), bits=22)
    text = "ka TEN! verei zzz"
    log_likelihoods = []
    for lang in model.languages:
        counts = Counter(
            gram
            for label, train_text in rows
            if label == lang
            for word in tokenize(train_text)
            for gram in extract_ngrams(word)
        )
        probabilities = [
            [
                0.99 * counts[gram] / counts.total() + 0.01 / 2**22
                for gram in extract_ngrams(word)
            ]
            for word in tokenize(text)
        ]
        log_likelihoods.append(
            [sum(map(log, ngram_probs)) / 10 for ngram_probs in probabilities]
        )
    expected = np.maximum(
        np.exp(log_likelihoods - np.max(log_likelihoods, axis=0)), 0.01
    )
    assert model.evidence(
        NormalizedWords(pa.array([text]))
    ).likelihoods == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    "shares",
    [(1, 0, 0), (0.7, 0.3, 0), (0.5, 0.3, 0.2), (0.01, 0, 0.99), (0, 0.85, 0.15)],
)
def test_selected_mixture_has_highest_penalised_likelihood(shares):
    rng = np.random.default_rng(5)
    likelihoods = rng.uniform(0.01, 0.2, (3, 300))
    likelihoods[rng.choice(3, 300, p=shares), np.arange(300)] = 1
    grid = (
        np.array(
            [
                (a, b, 100 - a - b)
                for a, b in product(range(101), repeat=2)
                if a + b <= 100
            ]
        )
        / 100
    )
    log_likelihoods = np.log(grid @ likelihoods).sum(axis=1)
    penalised = log_likelihoods - 2 * log(301) * np.count_nonzero(grid, axis=1)
    mixtures = infer_mixtures(
        Evidence(likelihoods, np.array([300]), np.ones(300)), penalty=2
    )
    assert mixtures.unrestricted[:, 0] == pytest.approx(
        grid[log_likelihoods.argmax()], abs=0.015
    )
    assert mixtures.selected[:, 0] == pytest.approx(grid[penalised.argmax()], abs=0.015)
    assert ((mixtures.selected[:, 0] > 0) == (grid[penalised.argmax()] > 0)).all()


def test_detects_languages_and_proportions_in_mixed_texts(model):
    for major, minor in combinations(SYLLABLES, 2):
        (prediction,) = verdicts(
            model,
            f"{generate_language_text(minor, 90)}\n{generate_language_text(major, 210)}",
        )
        assert [entry["lang"] for entry in prediction["languages"]] == [
            major,
            minor,
        ] and prediction["lang_pred"] == major
        assert [entry["share"] for entry in prediction["languages"]] == pytest.approx(
            [0.7, 0.3], abs=0.04
        )
    (prediction,) = verdicts(
        model, f"{generate_language_text('bb', 300)} {generate_language_text('cc', 2)}"
    )
    assert prediction["languages"] == [{"lang": "bb", "share": 1.0}]


def test_batch_predictions_match_individual_predictions(model):
    texts = [
        generate_language_text("cc", 3),
        "",
        f"{generate_language_text('aa', 40)} {generate_language_text('bb', 30)}",
        "ten",
        "?",
        generate_language_text("ee", 9),
    ]
    assert verdicts(model, *texts) == [verdicts(model, text)[0] for text in texts]


def test_chunking_does_not_change_predictions(model, monkeypatch):
    mixed = f"{generate_language_text('ee', 300)} ΟΔΟΣ.Α {generate_language_text('cc', 500).upper()} {generate_language_text('dd', 200)}"
    texts = [
        "ten",
        mixed,
        "",
        mixed.replace(" ", "。"),
        "kalo" * 300,
        "12 " * 300,
        generate_language_text("bb", 3),
    ]
    unchunked = verdicts(model, *texts)
    monkeypatch.setattr(language_id, "BLOCK_CELLS", 200)
    for actual, expected in zip(verdicts(model, *texts), unchunked, strict=True):
        languages = [
            {**entry, "share": pytest.approx(entry["share"])}
            for entry in expected["languages"]
        ]
        assert actual == {
            **expected,
            "score": pytest.approx(expected["score"]),
            "languages": languages,
        }
    assert [len(prediction["languages"]) for prediction in unchunked] == [
        1,
        3,
        0,
        3,
        1,
        0,
        1,
    ]


def test_training_on_long_text_matches_training_on_its_lines(spark):
    lines = [generate_language_text("ee", 1000, seed) for seed in range(200)]
    full_text_model = fit_language_model(
        make_labelled_df(spark, [("ee", "\n".join(lines))])
    )
    per_line_model = fit_language_model(
        make_labelled_df(spark, [("ee", line) for line in lines])
    )
    assert np.array_equal(
        full_text_model.log_probabilities, per_line_model.log_probabilities
    )


def test_peak_memory_is_bounded_for_long_text(model):
    text = (
        f"{generate_language_text('aa', 3000)} {generate_language_text('bb', 1000)} "
        * 500
    )
    tracemalloc.start()
    try:
        (prediction,) = verdicts(model, text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [entry["share"] for entry in prediction["languages"]] == pytest.approx(
        [0.75, 0.25], abs=0.03
    )
    assert peak < 20 * len(text)


def test_identify_languages_handles_edge_case_rows(spark, model):
    long_text = (
        f"{generate_language_text('aa', 60_000)} {generate_language_text('cc', 90_000)}"
    )
    texts = {
        1: None,
        2: "",
        3: "12 ! \u0301😀",
        4: "한글",
        5: generate_language_text("dd", 4).upper(),
        6: long_text,
    }
    rows = [*texts.items(), *[(None, generate_language_text("bb", 8))] * 2]
    actual = identify_languages(
        with_conflicting_columns(documents(spark, rows), "Score", "verdict"), model
    ).collect()
    assert_conflicting_columns_preserved(actual)
    by_id = {row.doc_id: row for row in actual}
    assert model.languages[0] == "aa" and "mute" not in model.languages
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert [
        (by_id[n].lang_pred, by_id[n].score, by_id[n].languages) for n in (1, 2, 3)
    ] == [("und", 0, [])] * 3
    assert [by_id[n].lang_pred for n in (5, 6, None)] == ["dd", "cc", "bb"] and by_id[
        4
    ].lang_pred in SYLLABLES
    assert by_id[6].score == pytest.approx(0.6, abs=0.02)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_breaks_ties_by_training_size_then_language_code(spark):
    model = fit_language_model(
        make_labelled_df(
            spark, [(lang, "kalo miru") for lang in ("aa", "cc", "cc", "bb", "bb")]
        )
    )
    (prediction,) = verdicts(model, "miru")
    assert (prediction["lang_pred"], prediction["score"]) == (
        "bb",
        pytest.approx(1 / 3),
    )


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    (row,) = identify_languages(
        documents(spark, [(1, "ka")]), fit_language_model(make_labelled_df(spark, []))
    ).collect()
    assert (row.lang_pred, row.score) == (language_id.UNDETERMINED_LANGUAGE, 0)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            make_labelled_df(spark, [("aa", "ka"), ("bb", "ei")]), max_languages=1
        )


def test_held_out_accuracy(spark, sample_dir):
    true_labels = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    actual = jobs.language_predictions(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out
    ]
    assert (
        len(actual) == len(true_labels)
        and len(is_correct) > len(true_labels) / 5
        and sum(is_correct) >= 0.98 * len(is_correct)
    )
