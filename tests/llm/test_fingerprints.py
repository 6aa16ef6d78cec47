import re
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from railtally.llm.fingerprints import (
    NUM_PROBES,
    fingerprint,
    estimate_jaccard_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def estimate_similarities(spark, pairs, **options):
    pairs_df = spark.createDataFrame(pa.table(dict(zip(["one", "other"], zip(*pairs)))))
    fingerprints_df = pairs_df.select(
        *[fingerprint(column, **options).alias(column) for column in pairs_df.columns]
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            estimate_jaccard_similarity("one", "other", options.get("bits", 4))
        ).collect()
    ]


@pytest.mark.parametrize("words", [1, 7, 25, 300])
def test_fingerprint_packs_low_bits_of_densified_minhash(spark, words):
    text = generate_text(words, words)
    bins = range(16)
    shingles_df = spark.createDataFrame(
        pa.table({"words": [list(shingle) for shingle in shingles(text)]})
    )
    hashes = [
        row[0] % 2**64 >> 1 for row in shingles_df.select(xxhash64("words")).collect()
    ]
    grid_df = spark.range(256).selectExpr("int(id div 16) AS a", "int(id % 16) AS b")
    pair_hashes = {
        (a, b): rest
        for a, b, *rest in grid_df.select(
            "a", "b", F.hash("a", "b"), xxhash64("a", "b")
        ).collect()
    }
    minima = {value >> 59: value for value in sorted(hashes, reverse=True)}

    def find_source_bin(bin_index):
        probes = [
            pair_hashes[bin_index, attempt][0] % 16 for attempt in range(NUM_PROBES)
        ]
        fallback_bins = sorted(
            bins, key=lambda candidate: pair_hashes[bin_index, candidate][1]
        )
        return next(
            candidate
            for candidate in [bin_index, *probes, *fallback_bins]
            if candidate in minima
        )

    fill_hashes = grid_df.select(
        *[
            xxhash64(lit(bin_index), lit(minima[find_source_bin(bin_index)]))
            for bin_index in bins
        ]
    ).first()
    (actual,) = with_fingerprints(
        documents(spark, [(1, text)]), bins=16, bits=8
    ).collect()
    assert (
        actual["fingerprint"]
        == bytes(
            minima.get(bin_index, fill_hashes[bin_index]) % 256 for bin_index in bins
        ).hex()
    )


@pytest.mark.parametrize(("words", "bits"), [(20, 4), (150, 4), (2000, 4), (150, 1)])
def test_jaccard_estimate_is_unbiased(spark, words, bits):
    pairs = [
        (
            generate_text(seed, words),
            f"{generate_text(seed, words * 3 // 4)} {generate_text(-seed - 0.5, words // 4)}",
        )
        for seed in range(60)
    ]
    exact_similarities = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            estimate_similarities(spark, pairs, bits=bits), exact_similarities
        )
    ]
    collision_prob = 0.5**bits
    match_prob = 0.5**bits + (1 - 0.5**bits) * exact_similarities[0]
    independent_bins_stdev = (match_prob * (1 - match_prob) / 256) ** 0.5 / (
        1 - collision_prob
    )
    assert (
        abs(statistics.mean(errors)) < 0.02
        and statistics.stdev(errors) < 1.4 * independent_bins_stdev
    )


def test_unrelated_short_texts_have_low_similarity(spark):
    similarities = estimate_similarities(
        spark,
        [
            (f"a{n} " + generate_text(n, n), f"b{n} " + generate_text(n + 99, n))
            for n in range(40)
        ],
    )
    assert 0 <= min(similarities) and max(similarities) < 0.07


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, " a\t\nb "),
        (5, generate_text(1, 50_000)),
    ]
    result_df = with_fingerprints(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    actual = result_df.withColumn(
        "self", estimate_jaccard_similarity("fingerprint", "fingerprint")
    ).collect()
    fingerprints = {row["doc_id"]: row["fingerprint"] for row in actual}
    assert fingerprints[1] == fingerprints[2] == fingerprints[3] != fingerprints[
        4
    ] == fingerprints[None] and len(actual) == len(rows)
    assert all(
        re.fullmatch("[0-9a-f]{256}", row["fingerprint"]) and row["self"] == 1
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)
    assert (
        result_df.select(
            estimate_jaccard_similarity("fingerprint", lit(None).cast("string"))
        ).first()[0]
        is None
    )
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_rejects_non_power_of_two_bin_count(spark):
    with pytest.raises(ValueError, match="powers of two"):
        fingerprint("text", bins=100)
