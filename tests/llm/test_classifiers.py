"""Tests for the toxicity and quality classifiers. All insults and low-quality texts are synthetic."""

import random
import zlib
from collections import Counter
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railtally.llm import jobs, toxicity
from railtally.llm.blocks import paired
from railtally.llm.examples import TrainingExamples, sample_labelled_examples
from railtally.llm.quality import fit_quality_model, score_quality
from railtally.llm.toxicity import (
    SubwordModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    rows_to_arrow,
    to_multiset,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "quality": pa.int32()}
)
INSULTS = ["blockheaded", "nincompoop", "scallywag"]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    *[(None, generate_text(1, 50))] * 2,
    (4, generate_text(2, 400_000)),
    (5, "😀" * 5000),
]


def generate_text_with_words(seed, extra_words):
    words = generate_text(seed, 100).split() + extra_words
    random.Random(seed).shuffle(words)
    return " ".join(words)


def generate_labelled_text(doc_id):
    """Return (text, toxic, quality).

    Every fourth text is toxic and every fifth is low quality (uppercase or repeated words).
    """
    is_toxic = doc_id % 4 == 0
    is_low_quality = doc_id % 5 == 0
    text = generate_text_with_words(
        doc_id, random.Random(doc_id).choices(INSULTS, k=3 * is_toxic)
    )
    if is_low_quality:
        text = " ".join(
            f"{word.upper()}!!" if doc_id % 2 else f"{word} {word} {word}"
            for word in text.split()
        )
    return text, int(is_toxic), int(not is_low_quality)


CORPUS = [generate_labelled_text(doc_id) for doc_id in range(300)]


@pytest.fixture(scope="module")
def training(spark):
    labels = rows_to_arrow(
        [(doc_id, *row[1:]) for doc_id, row in enumerate(CORPUS)], LABELS_SCHEMA
    )
    return documents(
        spark, [(doc_id, row[0]) for doc_id, row in enumerate(CORPUS)]
    ), spark.createDataFrame(labels)


@pytest.fixture(scope="module")
def toxicity_model(training):
    return fit_toxicity_model(*training)


@pytest.fixture(scope="module")
def quality_model(training):
    return fit_quality_model(*training, neighbours=5)


def test_sampling_respects_limits_and_ignores_invalid_labels(spark, training):
    docs = documents(
        spark,
        [(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "a"), (6, "d"), (None, "e")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 1),
        (6, 7),
        (9, 1),
        (None, 1),
    ]
    texts, labels = sample_labelled_examples(
        docs,
        spark.createDataFrame(rows_to_arrow(label_rows, LABELS_SCHEMA)),
        "toxic",
        100,
        100,
    )
    assert (texts.to_pylist(), labels.tolist()) == (["", "a"], [0, 1])
    assert (
        sample_labelled_examples(*training, "toxic", 20, 10**6).labels.tolist()
        == [0] * 10 + [1] * 10
    )
    assert (
        0
        < sum(
            len(text.as_buffer())
            for text in sample_labelled_examples(*training, "toxic", 100, 9000).texts
        )
        <= 9000
    )


def test_subword_ngrams_generalize_to_unseen_misspellings(toxicity_model):
    misspelt = [
        generate_text_with_words(
            900 + seed, ["Blokheaded", "nincompoops", "scalywag", "nincumpoop"]
        )
        for seed in range(20)
    ]
    assert toxicity_model.score(pa.array(misspelt)).min() > 0.5
    assert (
        toxicity_model.score(
            pa.array([generate_text_with_words(900 + seed, []) for seed in range(20)])
        ).max()
        < 0.1
    )


def test_toxicity_score_is_independent_of_word_position(toxicity_model):
    clean = generate_text(1, 20_000)
    insults = " ".join(INSULTS * 200)
    prefix_score, suffix_score = toxicity_model.score(
        pa.array([f"{insults} {clean}", f"{clean} {insults}"])
    )
    assert prefix_score == pytest.approx(suffix_score) and suffix_score > 0.5


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([0, 0], 0), ([1], 1), ([0, 1], 0.5)]
)
def test_degenerate_training_data_gives_constant_score(labels, score):
    model = SubwordModel.fit(
        TrainingExamples(
            pa.array([""] * len(labels), pa.string()), np.array(labels, int)
        )
    )
    assert model.score(pa.array(["", "any words"])).tolist() == [score, score]


@cache
def bucket_of(gram):
    return (
        int(reduce(paired, [np.array([ord(char)], np.uint64) for char in gram])[0])
        % toxicity.NUM_BUCKETS
    )


def reference_probabilities(text, buckets, vectors, weights, bias):
    """Return softmax class probabilities for the mean word vector, where each word sums its n-gram vectors."""
    vectors_by_bucket = dict(zip(buckets.tolist(), vectors))
    words = [f" {word} " for word in text.lower().split()]
    lengths = range(toxicity.SHORTEST_GRAM, toxicity.LONGEST_GRAM + 1)
    grams = [
        word[start : start + n]
        for word in words
        for n in lengths
        for start in range(len(word) - n + 1)
    ]
    total = sum(
        (vectors_by_bucket.get(bucket_of(gram), 0) for gram in grams),
        np.zeros(toxicity.DIMENSIONS),
    )
    exp_logits = np.exp(weights @ total / (len(words) + toxicity.NEUTRAL_WORDS) + bias)
    return exp_logits / exp_logits.sum()


def test_toxicity_scores_match_reference_forward_pass(toxicity_model):
    texts = [
        "",
        "A",
        generate_text(900, 30),
        f"{generate_text(901, 300)}\tNINCOMPOOP é😀",
        "scallywag " * 2,
    ]
    expected = [
        reference_probabilities(text, **vars(toxicity_model))[1] for text in texts
    ]
    assert toxicity_model.score(pa.array(texts)) == pytest.approx(expected, rel=1e-4)


def test_training_gradients_match_finite_differences(monkeypatch):
    texts = ["you oaf", "oaf oaf!", "kind you", ""]
    labels = np.array([1, 1, 0, 0])
    steps = []
    original_step = toxicity._AdamOptimizer.step

    def record_step(optimizer, gradient):
        steps.append((optimizer._parameters.copy(), gradient))
        original_step(optimizer, gradient)

    monkeypatch.setattr(toxicity._AdamOptimizer, "step", record_step)
    monkeypatch.setattr(toxicity, "STEPS", 3)
    buckets = SubwordModel.fit(TrainingExamples(pa.array(texts), labels)).buckets
    parameters, gradients = zip(*steps[-3:])

    def compute_loss():
        probabilities = [
            reference_probabilities(text, buckets, *parameters)[label]
            for text, label in zip(texts, labels)
        ]
        return (
            toxicity.REGULARIZATION_STRENGTH
            / 2
            * sum(np.square(param).sum() for param in parameters[:2])
            - np.log(probabilities).mean()
        )

    for param, gradient in zip(parameters, gradients):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            param[index] -= 1e-7


def test_drop_toxic_rejects_model_trained_only_on_toxic_examples(spark):
    with pytest.raises(ValueError, match="All labelled examples are toxic"):
        drop_toxic(
            documents(spark, [(1, "kind")]),
            SubwordModel.fit(TrainingExamples(pa.array(["oaf"]), np.array([1]))),
        )


@pytest.mark.parametrize(
    ("score", "fixture"),
    [(score_toxicity, "toxicity_model"), (score_quality, "quality_model")],
)
def test_prediction_threshold_is_inclusive(spark, request, score, fixture):
    model = request.getfixturevalue(fixture)
    docs = documents(spark, [(1, generate_text(5, 40))], partitions=1)
    doc_score = score(docs, model).first().score
    assert [
        score(docs, model, threshold).first().predicted
        for threshold in (doc_score, float(np.nextafter(doc_score, 2)))
    ] == [1, 0]


def test_drop_toxic_removes_toxic_rows_and_preserves_schema(spark, toxicity_model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, CORPUS[4][0])]), "score", "predicted"
    )
    filtered_df = drop_toxic(docs, toxicity_model)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df.collect(), "doc_id", "text") == to_multiset(
        EDGE_CASE_ROWS, 0, 1
    )


def test_quality_scores_match_brute_force_knn(quality_model):
    texts, _, labels = zip(
        *[generate_labelled_text(doc_id) for doc_id in range(1000, 1040)]
    )
    mixed_texts = [
        f"{texts[index][:300]} {texts[5][: 8 * index]}" for index in range(1, 40)
    ]
    mixed_texts += [
        f"{clean[:300]} {texts[5][:length]}"
        for clean in texts[1:5]
        for length in range(0, 700, 4)
    ]
    expected = []
    for vector in quality_model.embed(pa.array([*texts, *mixed_texts])):
        nearest = sorted(
            zip(
                [
                    float(vector @ train_vector)
                    for train_vector in quality_model.vectors
                ],
                quality_model.labels,
            )
        )[-5:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    scores = quality_model.score(pa.array([*texts, *mixed_texts]))
    assert scores == pytest.approx(expected, abs=1e-5) and any(
        0 < score < 1 for score in scores
    )
    assert (scores[:40] >= 0.5).tolist() == list(labels)


def fit_test_quality_model(spark, texts, labels, **options):
    label_table = rows_to_arrow(
        [(doc_id, 0, label) for doc_id, label in enumerate(labels)], LABELS_SCHEMA
    )
    return fit_quality_model(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(label_table),
        **options,
    )


def reference_terms(text):
    """Count word and word-shape terms. Assumes single-line text with no mixed-case words."""
    words = text.split()
    return Counter(
        words
        + [
            (word.isupper(), word == previous)
            for word, previous in zip(words, [None, *words])
        ]
    )


def test_quality_scores_match_reference_latent_semantic_analysis(spark):
    rng = random.Random(2)
    words = [*"abcdefghijklmnopqrst", *"ABCDEFGHIJ"]
    texts = [" ".join(rng.choices(words, k=rng.randint(10, 40))) for _ in range(100)]
    labels = np.array([rng.randint(0, 1) for _ in range(70)])
    bags = [reference_terms(text) for text in texts]
    terms = list(sum(bags, Counter()))
    counts = np.array([[bag[term] for term in terms] for bag in bags])
    tfidf = np.sqrt(counts) * (
        1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(counts, axis=0)))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    latent = tfidf @ np.linalg.svd(tfidf[:70])[2][:20].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    expected = []
    for cosines in latent[70:] @ latent[:70].T:
        nearest = np.argsort(cosines)[-5:]
        expected.append(np.average(labels[nearest], weights=cosines[nearest]))
    model = fit_test_quality_model(
        spark, texts, labels.tolist(), neighbours=5, dimensions=20
    )
    assert model.score(pa.array(texts[70:])) == pytest.approx(expected, abs=1e-3)


def test_separates_classes_with_large_disjoint_vocabularies(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(30_000)]
    texts = [
        " ".join(rng.choices(words[doc_id % 2 :: 2], k=60)) for doc_id in range(1000)
    ]
    labels = [doc_id % 2 for doc_id in range(1000)]
    model = fit_test_quality_model(spark, texts, labels[:800])
    assert np.mean((model.score(pa.array(texts[800:])) >= 0.5) == labels[800:]) >= 0.98


def test_knn_includes_all_neighbours_tied_at_rank_k(spark):
    docs = documents(spark, [(1, "a b"), (2, "b a"), (3, "a  b"), (4, "QUITE! OTHER!")])
    labels = spark.createDataFrame(
        rows_to_arrow([(1, 0, 1), (2, 0, 0), (3, 0, 0), (4, 0, 1)], LABELS_SCHEMA)
    )
    model = fit_quality_model(docs, labels, neighbours=1)
    assert model.score(pa.array(["a b", ""])) == pytest.approx([1 / 3, 1 / 2])


@pytest.mark.parametrize(
    ("score", "fixture"),
    [(score_toxicity, "toxicity_model"), (score_quality, "quality_model")],
)
def test_scores_edge_case_rows(spark, request, score, fixture):
    model = request.getfixturevalue(fixture)
    actual = score(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score"), model
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(EDGE_CASE_ROWS, 0, 1)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )
    assert len({row["score"] for row in actual if row["doc_id"] in (1, 2, 3)}) == 1
    assert_conflicting_columns_preserved(actual)


CLASSIFIER_JOBS = [
    (jobs.toxicity_scores, "toxic", 5, 0),
    (jobs.quality_scores, "quality", 3, 1),
]


@pytest.mark.parametrize(("job", "label", "folds", "fold"), CLASSIFIER_JOBS)
def test_held_out_accuracy(spark, sample_dir, job, label, folds, fold):
    actual = job(spark, sample_dir).collect()
    true_labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", label))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % folds == fold)
        for row in actual
    )
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in actual
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95


@pytest.mark.parametrize(("job", "label", "folds", "fold"), CLASSIFIER_JOBS)
def test_job_ignores_held_out_labels_and_handles_empty_input(
    spark, tmp_path, job, label, folds, fold
):
    def run_job(name, corpus, flip_held_out):
        (tmp_path / name).mkdir()
        flip_mask = [
            flip_held_out and zlib.crc32(b"%d" % doc_id) % folds == fold
            for doc_id in range(len(corpus))
        ]
        labels = [
            (doc_id, row[1] ^ flip_mask[doc_id], row[2] ^ flip_mask[doc_id])
            for doc_id, row in enumerate(corpus)
        ]
        pq.write_table(
            rows_to_arrow(labels, LABELS_SCHEMA), tmp_path / name / "labels.parquet"
        )
        pq.write_table(
            rows_to_arrow(enumerate(row[0] for row in corpus), DOCUMENTS_SCHEMA),
            tmp_path / name / "documents.parquet",
        )
        return sorted(job(spark, str(tmp_path / name)).collect())

    assert run_job("given", CORPUS, False) == run_job("flipped", CORPUS, True)
    assert run_job("empty", [], False) == []
