import random
from collections import Counter, defaultdict
from itertools import combinations
from math import log
from operator import truediv

import numpy as np
import pytest

from railtally.llm import jobs, near_links, near_tiles
from railtally.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    mark_near_duplicates,
)
from railtally.llm.weighted_minhash import draw_weighted_samples
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    edit_words,
    generate_text,
    read_parquet_rows,
    to_multiset,
    with_conflicting_columns,
)


def make_reference_weight_fn(rows):
    """Return a function that computes the weighted intersection and union of any two texts in `rows`."""
    counts = {}
    for text in {text or "" for _, text in rows}:
        words = text.lower().encode().split()
        counts[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    frequencies = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        shingle: log(2 + log((1 + len(counts)) / (1 + frequency)))
        for shingle, frequency in frequencies.items()
    }
    totals = {
        text: sum(idf[shingle] * count for shingle, count in counts[text].items())
        for text in counts
    }

    def weight_fn(left, right):
        common = counts[left].keys() & counts[right].keys()
        intersection = sum(
            idf[key] * min(counts[left][key], counts[right][key]) for key in common
        )
        return intersection, totals[left] + totals[right] - intersection

    return weight_fn


def assert_links_valid(rows):
    """Assert that links stay within their class, report the correct similarity, and are null only without a target."""
    weight_fn = make_reference_weight_fn([(row.doc_id, row.text) for row in rows])
    members = defaultdict(set)
    for row in rows:
        members[row.class_id, row.class_size].add((row.doc_id, row.text or ""))
    for row in rows:
        row_text, class_members = row.text or "", members[row.class_id, row.class_size]
        first_id = min(
            {doc_id for doc_id, text in class_members if text == row_text} - {None},
            default=None,
        )
        near_duplicates = [
            (doc_id, text) for doc_id, text in class_members if text != row_text
        ]
        if first_id != row.doc_id:
            assert (row.linked_id, row.similarity) == (first_id, 1)
        elif near_duplicates:
            similarities = [
                truediv(*weight_fn(row_text, text))
                for doc_id, text in near_duplicates
                if doc_id == row.linked_id
            ]
            assert (
                pytest.approx(row.similarity) in similarities
                and 0.8 - 1e-6 < row.similarity <= 1
            )
        else:
            assert (row.linked_id, row.similarity) == (None, None)


def brute_force_classes(rows, threshold=0.8):
    """Return a multiset of (doc_id, class_id, class_size) computed from all-pairs weighted Jaccard similarity."""
    weight_fn, classes = make_reference_weight_fn(rows), {
        text or "": text or "" for _, text in rows
    }
    for left, right in combinations(list(classes), 2):
        intersection, union = weight_fn(left, right)
        if classes[left] != classes[right] and intersection >= threshold * union:
            classes = {
                text: classes[left] if label == classes[right] else label
                for text, label in classes.items()
            }
    members = defaultdict(list)
    for doc_id, text in rows:
        members[classes[text or ""]].append(doc_id)
    min_ids = {
        label: min(set(ids) - {None}, default=None) for label, ids in members.items()
    }
    return Counter(
        (doc_id, min_ids[label], len(ids))
        for label, ids in members.items()
        for doc_id in ids
    )


def get_class_assignments(rows):
    return to_multiset(rows, "doc_id", "class_id", "class_size")


@pytest.mark.parametrize("size", [5, 200, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(size):
    rng, errors = np.random.default_rng(size), []
    for _ in range(40):
        elements = rng.integers(0, 2**63, size, np.uint64)
        left, right = rng.uniform(1, 12, (2, size)).astype(np.float32)
        samples = [
            np.array(draw_weighted_samples(elements, weights, 120))
            for weights in (left, right)
        ]
        errors.append(
            (samples[0] == samples[1]).all(axis=0).mean()
            - np.minimum(left, right).sum() / np.maximum(left, right).sum()
        )
    assert abs(np.mean(errors)) < 0.02


@pytest.mark.parametrize("slice_shingles", [500_000, 4000])
def test_classes_near_threshold_match_brute_force(spark, slice_shingles):
    rng = random.Random(3)
    texts = [generate_text(1, 300)]
    for i in range(90):
        parent = rng.choice([texts[0], rng.choice(texts)])
        texts.append(
            edit_words(parent, rng.sample(range(300), rng.randint(1, 7)), f"edit{i}at")
        )
    rows = list(enumerate(texts + [generate_text(seed, 12) for seed in range(2, 60)]))
    expected = brute_force_classes(rows)
    assert 5 < len({class_id for doc_id, class_id, _ in expected if doc_id <= 90}) < 60
    actual = mark_near_duplicates(
        documents(spark, rows), Similarity(slice_shingles=slice_shingles)
    ).collect()
    assert get_class_assignments(actual) == expected
    assert_links_valid(actual)


@pytest.mark.parametrize("slice_shingles", [500_000, 40_000])
def test_templated_text_classes_match_brute_force(spark, slice_shingles):
    rng = random.Random(5)
    rows = [
        (
            n,
            " ".join(
                [generate_text(1, 150), *rng.choices("abcd", k=rng.randint(6, 16))]
            ),
        )
        for n in range(200)
    ]
    expected = brute_force_classes(rows)
    assert 20 < len({class_id for _, class_id, _ in expected}) < 180
    actual = mark_near_duplicates(
        documents(spark, rows), Similarity(slice_shingles=slice_shingles)
    ).collect()
    assert get_class_assignments(actual) == expected
    assert_links_valid(actual)


def test_prefix_filter_alone_has_no_false_negatives(spark, monkeypatch):
    def assign_single_pivot(vectors, keep):
        return keep(
            vectors.selectExpr(
                f"{vectors.first().node}L AS pivot", "node", "size + 500 AS load"
            )
        )

    monkeypatch.setattr(near_links, "_circle_members", assign_single_pivot)
    monkeypatch.setattr(
        near_tiles,
        "_cheaper_if_split",
        lambda df, _: df.selectExpr("pivot", "1 AS meetings"),
    )
    rng = random.Random(7)
    texts = ["a " * 8, "a " * 9, "b " * 7, "b " * 8]
    for seed in range(2, 62):
        words = f"{generate_text(1, 30)} {generate_text(seed, 70)}".split()
        truncated = " ".join(words[: rng.randint(84, 99)])
        texts += [
            " ".join(words),
            edit_words(truncated, rng.sample(range(84), seed % 2)),
        ]
    expected = brute_force_classes(list(enumerate(texts)))
    assert 30 < sum(size == 2 for _, _, size in expected) < 100
    result_df = mark_near_duplicates(
        documents(spark, enumerate(texts)), Similarity(slice_shingles=1500)
    )
    assert get_class_assignments(result_df.collect()) == expected


def test_pages_sharing_only_a_template_are_not_tiled_together(spark, monkeypatch):
    tile_row_counts = []
    original_fn = near_links.stray_tiles

    def spy_on_tiles(*args):
        tiles = original_fn(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_links, "stray_tiles", spy_on_tiles)
    rows = [
        (
            n,
            f"{generate_text(1, 200)} {generate_text(2 + n // 2, 25)} {'again' * (n % 2)}",
        )
        for n in range(1000)
    ]
    result_df = mark_near_duplicates(
        documents(spark, rows), Similarity(slice_shingles=20_000)
    )
    assert get_class_assignments(result_df.collect()) == Counter(
        (n, n - n % 2, 2) for n in range(1000)
    )
    assert tile_row_counts[0] < len(rows)


def test_similarity_threshold_is_inclusive(spark):
    # Each text repeats a single shingle, so the similarities are 4/5 and 3/4 regardless of its weight.
    rows = [(1, "a " * 8), (2, "a " * 9), (3, "b " * 7), (4, "b " * 8)]
    actual = mark_near_duplicates(documents(spark, rows)).collect()
    assert sorted(get_class_assignments(actual)) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
    ]


def test_class_covering_a_third_of_corpus_is_not_split(spark):
    variants = [
        edit_words(generate_text(1, 200), [i % 200], f"edit{i}at") for i in range(400)
    ]
    result_df = mark_near_duplicates(
        documents(
            spark,
            enumerate(variants + [generate_text(seed, 12) for seed in range(2, 802)]),
        )
    )
    assert to_multiset(
        result_df.where("doc_id < 400").collect(), "class_id", "class_size"
    ) == {(0, 400): 400}


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two\tWORDS"),
        (6, "two others"),
    ],
    *[(7, generate_text(1, 200))] * 2,
    (7, edit_words(generate_text(1, 200), [50])),
    (7, generate_text(2, 200)),
    (None, edit_words(generate_text(2, 200), [0])),
    (None, generate_text(3, 30)),
    (8, generate_text(4, 30_000)),
    (9, edit_words(generate_text(4, 30_000), range(0, 30_000, 500))),
    *[(100 + copy, generate_text(5, 40)) for copy in range(250)],
]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "Class_Id",
        "node",
        "link",
        "first_id",
        "Similarity",
    )
    actual = mark_near_duplicates(docs).collect()
    assert get_class_assignments(actual) == brute_force_classes(EDGE_CASE_ROWS)
    assert {
        (3, 1, 3),
        (5, 4, 2),
        (6, 6, 1),
        (None, 7, 2),
        (None, None, 1),
        (9, 8, 2),
    } <= get_class_assignments(actual).keys()
    assert_conflicting_columns_preserved(actual)
    assert_links_valid(actual)


def test_keeps_one_row_per_class(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row["doc_id"] for row in deduplicated_df.collect()) == Counter(
        [1, 4, 6, 7, 7, None, 8, 100]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_sample_dir):
    expected = brute_force_classes(
        read_parquet_rows(small_sample_dir, "documents", "doc_id", "text")
    )
    assert (
        get_class_assignments(
            jobs.near_duplicate_classes(spark, small_sample_dir).collect()
        )
        == expected
    )
