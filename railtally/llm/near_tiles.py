"""Candidate generation for the unmatched members of large pivot clusters, partitioned into tiles of bounded size.

Within a *candidate bucket*, every slice of the unmatched members (those not `with_pivot`) is paired with every slice
of all members. With few unmatched members, the whole cluster is one bucket. With many, as when pages share a
template, that would be quadratic. Such a cluster is split by a prefix filter (Bayardo, Ma and Srikant, 2007): with
all shingles in one global order, rarest first, the first common shingle of two similar texts lies in the prefix of
both, so each prefix shingle gets its own bucket. Neither strategy misses a similar pair, and each cluster uses the
one that shuffles less data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from railtally.llm.blocks import block_slices, counts_to_offsets, counts_to_group_ids
from railtally.llm.frames import prepare_document_join, salted_join
from railtally.llm.runtime import Materializer
from railtally.llm.shingle_weights import unpack_binary_rows
from railtally.operators.components import find_connected_components

# With at most this many slices of unmatched members, replication is too low for splitting a cluster to pay off.
SMALL_SLICE_COUNT = 2

# Prefixes use a threshold lowered by this margin, which far exceeds any rounding error in a similarity.
MARGIN = 1e-5

CANDIDATE_BUCKET_KEYS = ["pivot", "shingle"]
TILE_ASSIGNMENT_COLUMNS = ["pivot", "tile", "node", "group", "probe"]


def stray_tiles(
    members: DataFrame,
    links: DataFrame,
    vectors: DataFrame,
    threshold: float,
    slice_shingles: int,
    keep: Materializer,
) -> DataFrame:
    """Assign tiles so that each member that isn't `with_pivot` is compared with all potentially similar members.

    Each member has a `load` and a `group` that it is known to be connected to. `links` holds all edges found so
    far. The result has the columns in `TILE_ASSIGNMENT_COLUMNS`.
    """
    unsplit = members.selectExpr(
        "pivot",
        "node",
        "load",
        "with_pivot",
        "`group`",
        "0L AS shingle",
        "true AS leads",
    )
    clusters = keep(_find_candidate_buckets(unsplit, slice_shingles))
    large_clusters = clusters.where(col("stray_slices") > SMALL_SLICE_COUNT).select(
        "pivot", "count", "cost"
    )
    if large_clusters.isEmpty():
        return _assign_tiles(unsplit, clusters)

    candidates = salted_join(
        unsplit, large_clusters, ["pivot"], "count", ["node"]
    ).join(find_connected_components(links), "node", "left")
    candidates = keep(
        candidates.select(
            "pivot",
            "node",
            "load",
            "with_pivot",
            coalesce("root", "node").alias("group"),
        )
    )
    prefixes = _prefixes(
        vectors.join(prepare_document_join(candidates), "node", "left_semi"),
        threshold - MARGIN,
    )
    prefix_members = keep(prefixes.join(prepare_document_join(candidates), "node"))
    prefix_buckets = keep(_find_candidate_buckets(prefix_members, slice_shingles))
    split_pivots = keep(_cheaper_if_split(large_clusters, prefix_buckets))
    selected_buckets = keep(
        salted_join(prefix_buckets, split_pivots, ["pivot"], "meetings", ["shingle"])
    )
    return _assign_tiles(
        unsplit, keep(clusters.join(split_pivots, "pivot", "left_anti"))
    ).union(_assign_tiles(prefix_members, selected_buckets))


def all_slice_ids(slice_count_col: str) -> Column:
    return sequence(lit(0), col(slice_count_col) - 1)


def hash_slice_id(slice_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(slice_count_col))


def _prefixes(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return (node, shingle, leads) for each shingle that could be the first its text shares with a similar text.

    The overlap of two texts is confined to that shingle and the ones after it. For threshold t, the overlap is at
    least t times the total weight of either text, and 2t / (1 + t) times that of the lower-weight one. `leads` is
    true if the shingle also satisfies this stricter bound.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in block_slices(batch["shingles"])
        ):
            nodes, sizes, total_weights = (
                block[name].to_numpy() for name in ("node", "size", "total")
            )
            row_ids = counts_to_group_ids(sizes)
            shingles = unpack_binary_rows(block["shingles"], np.int64)
            cum_weights = np.append(
                0,
                np.cumsum(
                    unpack_binary_rows(block["weights"], np.float32), dtype=np.float64
                ),
            )
            suffix_ratio = (
                cum_weights[counts_to_offsets(sizes)[row_ids + 1]] - cum_weights[:-1]
            ) / total_weights[row_ids]
            columns = {
                "node": nodes[row_ids],
                "shingle": shingles,
                "leads": suffix_ratio >= 2 * threshold / (1 + threshold),
            }
            yield pa.record_batch(columns).filter(suffix_ratio >= threshold)

    packed_vectors = vectors.select("node", "size", "total", "shingles", "weights")
    return packed_vectors.mapInArrow(
        extract_prefixes, "node long, shingle long, leads boolean"
    )


def _find_candidate_buckets(members: DataFrame, slice_shingles: int) -> DataFrame:
    """Return the buckets that can yield a new link, with their slice counts and `cost` (total load of their tiles)."""
    load = F.sum("load")
    unmatched_load = F.sum(when(~col("with_pivot"), col("load")))
    slices = ceil(load / slice_shingles)
    unmatched_slices = ceil(unmatched_load / slice_shingles)
    bucket_stats = members.groupBy(*CANDIDATE_BUCKET_KEYS).agg(
        count("*").alias("count"),
        slices.alias("slices"),
        unmatched_slices.alias("stray_slices"),
        (
            load.cast("double") * unmatched_slices
            + unmatched_load.cast("double") * slices
        ).alias("cost"),
        (bool_or("leads") & (F.min("group") != F.max("group"))).alias("may_link"),
    )
    return bucket_stats.where("may_link AND stray_slices > 0").drop("may_link")


def _cheaper_if_split(clusters: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the pivots of the clusters that cost less when split, with their bucket count in `meetings`."""
    split_costs = buckets.groupBy("pivot").agg(
        count("*").alias("meetings"), F.sum("cost").alias("split_cost")
    )
    return (
        clusters.join(split_costs, "pivot", "left")
        .fillna(0)
        .where("split_cost < cost")
        .select("pivot", "meetings")
    )


def _assign_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair every slice of a bucket's unmatched members (the probes) with every slice of all its members."""
    members = salted_join(members, buckets, CANDIDATE_BUCKET_KEYS, "count", ["node"])
    probes = members.where("NOT with_pivot").withColumns(
        {
            "across": hash_slice_id("stray_slices"),
            "down": explode(all_slice_ids("slices")),
            "probe": lit(True),
        }
    )
    targets = members.withColumns(
        {
            "across": explode(all_slice_ids("stray_slices")),
            "down": hash_slice_id("slices"),
            "probe": lit(False),
        }
    )
    return (
        probes.unionByName(targets)
        .withColumn("tile", xxhash64("shingle", "across", "down"))
        .select(*TILE_ASSIGNMENT_COLUMNS)
    )
