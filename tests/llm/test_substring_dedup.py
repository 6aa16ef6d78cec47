import random
from collections import Counter

import pytest

from railtally.llm import definitions, jobs
from railtally.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    assert_equals_sql,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    to_multiset,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        removed = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        yield doc_id, len(words), len(removed), tuple(
            word for position, word in enumerate(words) if position not in removed
        )


def assert_matches_brute_force(result_rows, input_rows, window):
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(row["text"].encode().split()),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(input_rows, window))


@pytest.mark.parametrize(("window", "max_variants"), [(1, 1000), (7, 1000), (10, 3)])
def test_removes_overlapping_duplicates_across_shards(spark, window, max_variants):
    rng = random.Random(window)
    rows = [
        (rng.randrange(50), " ".join(rng.choices(["a", "aa"], k=rng.randrange(80))))
        for _ in range(70)
    ]
    rows += [(100 + i, rows[0][1]) for i in range(150)]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=1000, max_variants=max_variants
    )
    assert_matches_brute_force(result_df.collect(), rows, window)


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = generate_text(1, 120).split()
    long_text = generate_text(2, 30_000)
    rows = [
        (5, " ".join(passage)),
        (6, "Kept  as\tit was.\n" + "\n ".join(passage[10:60]) + " \nThe end. "),
        (7, " ".join(["x", *passage[:49], "y"])),
        (8, " ".join(passage).upper()),
        (9, "\xa0".join(passage)),
        (None, " ".join(passage)),
        (-3, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        *[(10, generate_text(4, 70))] * 2,
        *[(11, generate_text(4, 70))] * 2,
        (11, generate_text(5, 70)),
        *[
            (12, None),
            (13, ""),
            (14, " \r\n"),
            (15, long_text),
            (16, f"new {long_text}"),
        ],
        *[(17, "echo " * 500), (18, "echo " * 50)],
    ]
    actual = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "N_WORDS", "doc_key")
    ).collect()
    assert_matches_brute_force(actual, rows, 50)
    assert_conflicting_columns_preserved(actual)
    (deduplicated_row,) = [row for row in actual if row["doc_id"] == 6]
    assert deduplicated_row["text"] == "Kept  as\tit was.\nThe end. " and list(
        to_multiset(deduplicated_row["removed_spans"], 0, 1)
    ) == [(4, 54)]


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_handles_corpus_with_no_full_window(spark, rows):
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows)).collect(), rows, 50
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.repeated_passages(spark, sample_dir),
        sample_dir,
        "documents",
        definitions.REPEATED_PASSAGES_SQL,
    )
