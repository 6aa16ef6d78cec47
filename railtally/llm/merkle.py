"""Merkle manifest of a corpus: a single root digest and an inclusion proof for every document.

Each source's documents form a tree, and the sources' subroots form a top-level tree. Each level is built by
pivoting the children of each parent into one column per slot with conditional aggregates. Concatenating all slots
gives the input to the parent's digest, and omitting a child's slot gives that child's siblings. Proofs are then
propagated down level by level. No group or join key has more rows than the fanout, regardless of source size.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    transform,
)

from railtally.functions.columns import (
    ColumnOrName,
    column,
    record,
    with_computed_columns,
)
from railtally.functions.numbers import integer_divide
from railtally.llm.frames import aside, restore_input_columns
from railtally.llm.runtime import kept, working_tables
from railtally.session import configure_session
from railtally.sources.scratch import write_with_metrics

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

PROOF_TYPE = "array<struct<before: string, after: string>>"


class MerkleForest(NamedTuple):
    """Trees as DataFrames. `runs[h]` holds the parents at height h + 1 with their slots; `tops` holds the roots."""

    runs: list[DataFrame]
    tops: DataFrame
    fanout: int


def leaf_digest(fields: Sequence[ColumnOrName] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    values = [column(field).cast("string") for field in fields]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return _digest(*encoded)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, fanout: int = FANOUT
) -> DataFrame:
    """Return `docs` without `text`, adding each row's `leaf`, its source's `subroot`, the `root` and its `proof`.

    Each source's leaves are sorted by `doc_id`. Consecutive nodes are grouped by `fanout` (the last group may be
    smaller) and replaced by the SHA-256 of their hex digests until one node remains. The subroots, in byte order of
    their source, are combined into the root in the same way. A proof has one entry per level, from the leaf up,
    holding the sibling digests `before` and `after` the node.

    Null sources and ids sort first, and null and empty fields hash differently. Rows with the same id are ordered
    by leaf digest, and duplicate rows each get a leaf. A single document is its own root, with an empty proof.
    Texts are hashed in full, and empty input gives empty output.
    """
    if fanout < 2:
        raise ValueError("A tree needs a fanout of at least 2")
    tree_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("")).cast(
        "binary"
    )
    leaves = aside(
        docs,
        without=["text"],
        tree=tree_key,
        place=col("doc_id"),
        digest=leaf_digest(fields),
    )
    payload = struct(*leaves.drop("tree", "place", "digest").columns)
    source_forest = _build_forest(
        leaves.select("tree", "place", "digest", payload.alias("carried")), fanout
    )

    subroot_payload = struct("tree", "height", "carried").alias("carried")
    corpus_tree = _build_forest(
        source_forest.tops.select(
            lit(0).alias("tree"), col("tree").alias("place"), "digest", subroot_payload
        ),
        fanout,
    )
    root = corpus_tree.tops.select(
        "*",
        array().cast(PROOF_TYPE).alias("proof"),
        record(root=col("digest")).alias("of"),
    )
    subroots = _with_proofs(corpus_tree, root).select(
        "carried.*",
        "digest",
        "proof",
        record(subroot=col("digest"), root=col("of.root")).alias("of"),
    )
    proofs_df = _with_proofs(source_forest, subroots).select(
        "carried.*", "digest", "proof", "of"
    )
    return restore_input_columns(
        proofs_df,
        docs.drop("text"),
        leaf="digest",
        subroot="of.subroot",
        root="of.root",
        proof="proof",
    )


def verify_leaves(manifest: DataFrame, leaf: ColumnOrName) -> DataFrame:
    """Add `folded_root`, the root recomputed from `leaf` and the row's proof, and `verified`, whether it equals `root`.

    `leaf` is the `leaf_digest` of the current document. A null leaf or proof gives a null root and fails verification.
    """
    computed_root = aggregate(
        "proof",
        column(leaf),
        lambda acc, step: _digest(step["before"], acc, step["after"]),
    )
    roots_df = with_computed_columns(
        aside(manifest, folded=computed_root, root=col("root")),
        {"found": col("folded")},
    )
    return restore_input_columns(
        roots_df, manifest, folded_root="found", verified=expr("(found = root) IS TRUE")
    )


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered from the leaf up and from left to right."""
    return _digest(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _build_forest(leaves: DataFrame, fanout: int) -> MerkleForest:
    """Build one tree per `tree` key from leaves with a sort key (`place`), a `digest` and a payload (`carried`)."""
    nodes, max_width = _level(_with_leaf_indices(leaves))
    levels, roots = [], []
    while True:
        roots.append(
            nodes.where("width = 1").select(
                "tree", lit(len(levels)).alias("height"), "digest", "carried"
            )
        )
        if max_width <= 1:
            return MerkleForest(levels, reduce(DataFrame.union, roots), fanout)
        parents, max_width = _level(_pivot_children(nodes.where("width > 1"), fanout))
        levels.append(parents)
        nodes = parents.withColumn(
            "carried", lit(None).cast(leaves.schema["carried"].dataType)
        )


def _level(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one level and return it with the node count of its widest tree."""
    level_df, metrics = write_with_metrics(kept, nodes, widest=F.max("width"))
    return level_df, metrics["widest"] or 0


def _with_leaf_indices(leaves: DataFrame) -> DataFrame:
    """Add each leaf's zero-based `index` within its tree and the tree's leaf count, `width`.

    Leaves are range-partitioned, then sorted and numbered within each partition, so only a tree's per-partition
    counts go to a single task. A materialized row id lets even duplicate rows spread across partitions.
    """
    sort_keys = ["tree", "place", "digest", "row"]
    with working_tables(configure_session(leaves.sparkSession)) as materialize:
        leaves_with_ids = materialize(
            leaves.withColumn("row", monotonically_increasing_id())
        )
        sorted_df = leaves_with_ids.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df = kept(
            sorted_df.withColumns(
                {"row": monotonically_increasing_id(), "range": spark_partition_id()}
            )
        )
    row_count = count("*")
    tree_window = Window.partitionBy("tree")
    offset = (
        F.sum(row_count).over(tree_window.orderBy("range")) - row_count - F.min("row")
    )
    offsets_df = kept(
        sorted_df.groupBy("tree", "range").agg(
            offset.alias("shift"), F.sum(row_count).over(tree_window).alias("width")
        )
    )
    indexed_df = sorted_df.join(offsets_df, ["tree", "range"]).withColumn(
        "index", col("row") + col("shift")
    )
    return indexed_df.select("tree", "index", "width", "digest", "carried")


def _slot_columns(fanout: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(fanout)]


def _pivot_children(nodes: DataFrame, fanout: int) -> DataFrame:
    """Return one row per parent, with its children pivoted into the slot columns. Unused slots are null."""
    slot_aggs = [
        expr(
            f"first(CASE WHEN index % {fanout} = {slot} THEN struct(digest, carried) END) IGNORE NULLS AS {name}"
        )
        for slot, name in enumerate(_slot_columns(fanout))
    ]
    width = integer_divide(F.max("width") + fanout - 1, lit(fanout)).alias("width")
    parents = nodes.groupBy(
        "tree", integer_divide("index", lit(fanout)).alias("index")
    ).agg(width, *slot_aggs)
    return parents.withColumn("digest", _digest(_concat_digests(_slot_columns(fanout))))


def _concat_digests(slots: Sequence[str]) -> Column:
    digests = ", ".join(f"{name}.digest" for name in slots)
    return expr(f"concat_ws('', {digests})") if slots else lit("")


def _with_proofs(forest: MerkleForest, roots: DataFrame) -> DataFrame:
    """Return the leaves with their `proof`, extending the proofs of `roots`. Leaves inherit their root's `of` column."""

    def get_roots_at_height(height: int) -> DataFrame:
        return (
            roots.where(col("height") == height)
            .drop("height")
            .withColumn("index", lit(0).cast("long"))
        )

    roots, slots = kept(roots), _slot_columns(forest.fanout)
    child_structs = [
        record(
            slot=slot,
            node=col(name),
            before=_concat_digests(slots[:slot]),
            after=_concat_digests(slots[slot + 1 :]),
        )
        for slot, name in enumerate(slots)
    ]
    child_index = (col("index") * forest.fanout + col("slot")).alias("index")
    child_proof = array_prepend("proof", struct("before", "after")).alias("proof")
    nodes = get_roots_at_height(len(forest.runs))
    for height, level_df in reversed(list(enumerate(forest.runs))):
        # Use a sort-merge join: both sides grow with the corpus, and proofs are far larger in memory than compressed.
        parents = (
            level_df.select("tree", "index", *slots)
            .hint("merge")
            .join(nodes, ["tree", "index"])
        )
        children = parents.select("*", inline(array(*child_structs))).where(
            "node IS NOT NULL"
        )
        nodes = children.select(
            "tree", child_index, "node.*", child_proof, "of"
        ).unionByName(get_roots_at_height(height))
    return nodes
