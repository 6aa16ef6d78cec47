"""Test the Merkle manifest on synthetic documents against a pure Python reference implementation."""

from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest

from railtally.llm.merkle import (
    LEAF_FIELDS,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_leaves,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_text,
    rows_to_arrow,
    to_multiset,
    with_conflicting_columns,
)
from tests.support import spark_settings

SCHEMA = pa.schema(
    zip(LEAF_FIELDS, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()])
)


def corpus(spark, rows):
    return spark.createDataFrame(rows_to_arrow(rows, SCHEMA)).repartition(3)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf(row):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_tree(leaves, fanout):
    """Return the Merkle root and each leaf's proof: the (left, right) sibling digests at every level."""
    nodes, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, fanout=16):
    """Return a (row, leaf, subroot, root, proof) tuple for each row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            reference_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_tree([reference_leaf(row) for row in group], fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, reference_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def assert_manifest_matches_reference(manifest_rows, rows, fanout):
    expected = [
        (row[0], *digests, tuple(proof))
        for row, *digests, proof in reference_manifest(rows, fanout)
    ]
    actual = [
        (row.doc_id, row.leaf, row.subroot, row.root, tuple(map(tuple, row.proof)))
        for row in manifest_rows
    ]
    assert to_multiset(actual, *range(5)) == to_multiset(expected, *range(5))


@pytest.mark.parametrize("fanout", [3, 16])
def test_manifest_matches_reference_for_varied_tree_shapes_and_edge_cases(
    spark, fanout
):
    source_sizes = {
        "hot": 257,
        "": 1,
        None: 2,
        "\uffff": 16,
        "😀": 17,
        "Z": 3,
        **{f"s{index}": 1 for index in range(12)},
    }
    rows = [
        (n * 7 % 263 - 9, source, "en", n, f"text {n}")
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += [(None, "Z", None, None, None), (5, "Z", "", 0, ""), (5, "Z", "-", 0, "é")]
    rows += [
        (6, "Z", "de", 1, generate_text(1, 50_000)),
        *[(3, "copies", "en", 4, "same")] * 120,
    ]
    docs = with_conflicting_columns(
        corpus(spark, rows), "tree", "carried", "Leaf", "found", "verified"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = verify_leaves(build_manifest(docs, fanout=fanout), "leaf").collect()
    assert_manifest_matches_reference(actual, rows, fanout)
    assert all(row.verified is True and row.folded_root == row.root for row in actual)
    assert all(
        row[name] == "mine"
        for row in actual
        for name in {*CONFLICTING_COLUMNS, "tree", "carried", "found"} - {"root"}
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (1, "a", "en", 2, "é!")
    (actual,) = (
        build_manifest(corpus(spark, [row]))
        .withColumn("digest", proof_digest())
        .collect()
    )
    assert (
        actual.leaf
        == actual.subroot
        == actual.root
        == digest("1:1", "1:a", "2:en", "1:2", "3:é!")
    )
    assert (actual.proof, actual.digest) == ([], digest())
    assert verify_leaves(build_manifest(corpus(spark, [])), "leaf").collect() == []


def test_stored_manifest_detects_modified_and_missing_documents(spark, tmp_path):
    rows = [
        (doc_id, "ab"[doc_id % 2], "en", 4, f"Text {doc_id}") for doc_id in range(6)
    ]
    build_manifest(corpus(spark, rows)).write.parquet(str(tmp_path / "manifest"))
    current_docs = corpus(
        spark, [*rows[:3], (3, "b", "en", 4, "text 3"), (4, "a", None, 4, "Text 4")]
    )
    leaves_df = current_docs.select("doc_id", leaf_digest().alias("now"))
    result_df = verify_leaves(
        spark.read.parquet(str(tmp_path / "manifest")).join(
            leaves_df, "doc_id", "left"
        ),
        "now",
    )
    assert [row.verified for row in result_df.orderBy("doc_id").collect()] == [
        True
    ] * 3 + [False] * 3
