import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, raise_error, when

from railtally.llm import definitions, exact_dedup, jobs
from railtally.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import (
    assert_equals_sql,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    to_multiset,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(1, 40_000)
RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_each_stage_refines_duplicate_candidates(spark):
    texts = [
        "Same Text",
        "same text",
        "sAME TEXT",
        "some text",
        "École",
        "école",
        None,
        "",
        " ",
    ]
    texts += [LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + "A"]
    actual = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, enumerate(texts)), "KEPT", "prefix")
    ).collect()
    keep_ids = [2, 2, 2, 3, 4, 5, 7, 7, 8, 11, 10, 11]
    assert to_multiset(actual, *RESULT_COLUMNS) == Counter(
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(enumerate(texts))
    assert_conflicting_columns_preserved(actual)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [(1, "ab"), (1, "ab"), (1, "Ab"), (0, "ab"), (1, "ac")]
    rows += [(None, "ac"), (None, "z"), (None, "z"), (None, "alone")]
    actual = mark_exact_duplicates(documents(spark, rows), prefix_chars=1).collect()
    assert to_multiset(actual, "text", *RESULT_COLUMNS) == {
        ("Ab", 1, 1, 4, True): 1,
        ("ab", 1, 1, 4, False): 2,
        ("ab", 0, 1, 4, False): 1,
        ("ac", 1, 1, 2, True): 1,
        ("ac", None, 1, 2, False): 1,
        ("z", None, None, 2, True): 1,
        ("z", None, None, 2, False): 1,
        ("alone", None, None, 1, True): 1,
    }


def test_deduplicates_large_group_and_preserves_schema(spark):
    docs = documents(spark, [(n, "crowd" if n % 3 else f"own {n}") for n in range(900)])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row["doc_id"] for row in deduplicated_df.collect()) == [
        *range(0, 900, 3),
        899,
    ]


def test_computes_full_hash_only_for_duplicate_candidates(spark, monkeypatch):
    digest = exact_dedup._digest()
    guarded_digest = (
        when(col("text") == "twin", digest)
        .otherwise(raise_error("hashed in full"))
        .alias("digest")
    )
    monkeypatch.setattr(exact_dedup, "_digest", lambda: guarded_digest)
    assert (
        drop_exact_duplicates(
            documents(spark, enumerate(["twin", "twin", "lone", "longer"]))
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.exact_copies(spark, sample_dir),
        sample_dir,
        "documents",
        definitions.EXACT_DUPLICATES_SQL,
    )


def test_matches_python_reference_on_skewed_random_rows(spark):
    rng = random.Random(3)
    texts = [
        None,
        *("".join(rng.choices("aAbÉé", k=rng.randint(0, 4))) for _ in range(200)),
    ]
    rows = [(rng.choice([None, *range(60)]), rng.choice(texts)) for _ in range(400)] + [
        (99, "Ab")
    ] * 200
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append((doc_id, text or ""))
    for duplicates in groups.values():
        duplicates.sort(
            key=lambda row: (row[0] is None, -(row[0] or 0), row[1].encode())
        )
        expected.update(
            (text, n, duplicates[0][0], len(duplicates), rank == 0)
            for rank, (n, text) in enumerate(duplicates)
        )
    actual = (
        mark_exact_duplicates(documents(spark, rows), prefix_chars=2)
        .fillna("", "text")
        .collect()
    )
    assert to_multiset(actual, "text", *RESULT_COLUMNS) == expected
