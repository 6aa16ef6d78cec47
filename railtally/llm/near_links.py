"""Link texts that share an LSH band and meet the similarity threshold, without enumerating candidate pairs.

Each band bucket picks the text with the largest fraction of shared weight as its pivot. Buckets with the same pivot
form one candidate set (a "circle"), so a text is shuffled once per set rather than once per pair. A task merges the
texts of a set into groups, skipping pairs that are already connected. A large set is hash-partitioned into slices
that each include the pivot, which usually connects almost all of it. Texts left unconnected to the pivot are then
compared with the others in tiles assigned by `near_tiles`. Within a tile, an inverted index of rare shingles prunes
texts that share only boilerplate. The connected components are the same as if every pair in every bucket were verified.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from railtally.llm.blocks import counts_to_offsets, counts_to_group_ids, ranges
from railtally.llm.frames import prepare_document_join, salted_join
from railtally.llm.near_tiles import (
    TILE_ASSIGNMENT_COLUMNS,
    all_slice_ids,
    hash_slice_id,
    stray_tiles,
)
from railtally.llm.runtime import Materializer
from railtally.llm.shingle_weights import unpack_binary_rows

# Sentinel for a band that cannot match any other text.
NO_BAND = 0

# Fixed cost added to each member's shingle count, which bounds the number of members per slice.
MEMBER_OVERHEAD = 500

# A shingle is rare in a tile if at most this fraction of the members contain it.
RARE_SHINGLE_FRACTION = 0.25

# Similarities within rounding error of the threshold count as meeting it. Weights have 24 bits of precision.
TOLERANCE = 2.0**-22

GROUP_DDL = "pivot long, node long, root long, with_pivot boolean, linked_id long, similarity double"
LINK_COLUMNS = ["node", "root", "linked_id", "similarity"]


def find_similarity_links(
    vectors: DataFrame, threshold: float, slice_shingles: int, materialize: Materializer
) -> DataFrame:
    """Return (node, root) links with the same connected components as all similar pairs that share a band.

    `vectors` has one row per `node` with its `first_id`, `bands` and `total` weight. Its packed `shingles` and
    `weights` hold the `size` shingles that also occur in other texts, in one global order; their weights sum to
    `shared`. A root is not necessarily similar to its node. However, every node in a similar pair has a row whose
    `linked_id` is the `first_id` of a verified match, with the corresponding `similarity`.
    """
    members = _circle_members(vectors, materialize)
    num_slices = ceil(F.sum("load") / slice_shingles).alias("slices")
    pivot_stats = materialize(
        members.groupBy("pivot").agg(count("*").alias("count"), num_slices)
    )
    members = materialize(
        salted_join(members, pivot_stats, ["pivot"], "count", ["node"]).drop("count")
    )
    slice_ids = when(col("node") == col("pivot"), all_slice_ids("slices")).otherwise(
        array(hash_slice_id("slices"))
    )
    assignments = members.withColumns(
        {"tile": explode(slice_ids), "group": col("node"), "probe": lit(True)}
    )
    first_pass = materialize(_cluster_tiles(assignments, vectors, threshold))

    groups = first_pass.select("pivot", "node", "root", "with_pivot")
    sliced_members = members.where("slices > 1 AND node != pivot").join(
        groups, ["pivot", "node"]
    )
    sliced_members = materialize(
        sliced_members.withColumn(
            "group", when(col("with_pivot"), col("pivot")).otherwise(col("root"))
        )
    )
    links = first_pass.select(*LINK_COLUMNS)
    if not sliced_members.where("NOT with_pivot").isEmpty():
        tiles = stray_tiles(
            sliced_members,
            first_pass.select("node", "root"),
            vectors,
            threshold,
            slice_shingles,
            materialize,
        )
        links = links.union(
            _cluster_tiles(tiles, vectors, threshold).select(*LINK_COLUMNS)
        )
    return materialize(links.where("node != root OR similarity IS NOT NULL"))


def _circle_members(vectors: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one (pivot, node, load) row for each candidate set that a node belongs to."""
    load = (col("size") + MEMBER_OVERHEAD).alias("load")
    band_entries = vectors.select(
        "node",
        "shared",
        "total",
        load,
        explode(array_remove("bands", NO_BAND)).alias("band"),
    )
    pivot_node = F.max(struct(col("shared") / col("total"), "node"))["node"]
    buckets = band_entries.groupBy("band").agg(
        pivot_node.alias("pivot"), count("*").alias("count")
    )
    buckets = materialize(buckets.where("count > 1"))
    return materialize(
        salted_join(band_entries, buckets, ["band"], "count", ["node"])
        .select("pivot", "node", "load")
        .distinct()
    )


def _cluster_tiles(
    assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    prepared_assignments = prepare_document_join(
        assignments.select(*TILE_ASSIGNMENT_COLUMNS)
    )
    tiles = vectors.join(prepared_assignments, "node").groupBy("pivot", "tile")
    return tiles.applyInArrow(
        lambda tile: _merge_tile_groups(tile, threshold), GROUP_DDL
    )


def _merge_tile_groups(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge each probe's group with the groups of all similar members that share a band with it."""
    nodes, pivots, total_weight, shared_weight = (
        tile[name].to_numpy() for name in ("node", "pivot", "total", "shared")
    )
    groups = np.unique(tile["group"].to_numpy(), return_inverse=True)[1]
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(nodes), -1)
    overlaps = _WeightedOverlaps(tile)
    # For total weights a, b and overlap o, the similarity o / (a + b - o) >= t exactly when o >= (a + b) t / (1 + t).
    required_overlap = total_weight * (threshold - TOLERANCE) / (1 + threshold)

    best_matches = np.zeros(len(nodes), np.int64)
    best_similarities = np.zeros(len(nodes))
    probes = np.flatnonzero(tile["probe"].to_numpy())
    for probe in probes[np.argsort(-shared_weight[probes] / total_weight[probes])]:
        can_match = (
            np.minimum(shared_weight, shared_weight[probe])
            >= required_overlap + required_overlap[probe]
        )
        candidates = np.flatnonzero(can_match & (groups != groups[probe]))
        if (
            len(candidates)
            > max(RARE_SHINGLE_FRACTION * len(nodes), 1 / RARE_SHINGLE_FRACTION)
            and nodes[probe] != pivots[probe]
        ):
            candidates = candidates[
                overlaps.at_most(probe)[candidates]
                >= required_overlap[candidates] + required_overlap[probe]
            ]
        candidates = candidates[
            ((bands[candidates] == bands[probe]) & (bands[probe] != NO_BAND)).any(
                axis=1
            )
        ]
        if not len(candidates):
            continue
        overlap = overlaps.between(probe, candidates)
        is_match = overlap >= required_overlap[candidates] + required_overlap[probe]
        if is_match.any():
            matches = candidates[is_match]
            overlap = overlap[is_match]
            groups[np.isin(groups, groups[matches])] = groups[probe]
            _update_best_matches(
                best_matches,
                best_similarities,
                probe,
                matches,
                overlap / (total_weight[matches] + total_weight[probe] - overlap),
            )

    roots = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(roots, groups, nodes)
    in_pivot_group = np.isin(groups, groups[nodes == pivots])
    is_unmatched = best_similarities == 0
    return pa.table(
        {
            "pivot": pivots,
            "node": nodes,
            "root": roots[groups],
            "with_pivot": in_pivot_group,
            "linked_id": tile["first_id"].take(
                pa.array(best_matches, mask=is_unmatched)
            ),
            "similarity": pa.array(np.minimum(best_similarities, 1), mask=is_unmatched),
        }
    )


def _update_best_matches(
    best_matches: np.ndarray,
    best_similarities: np.ndarray,
    probe: int,
    matches: np.ndarray,
    found: np.ndarray,
) -> None:
    """Update the best match of `probe` and of each of its `matches` in place, given their similarities in `found`."""
    is_better = found > best_similarities[matches]
    best_matches[matches[is_better]], best_similarities[matches[is_better]] = (
        probe,
        found[is_better],
    )
    if found.max() > best_similarities[probe]:
        best_matches[probe], best_similarities[probe] = (
            matches[found.argmax()],
            found.max(),
        )


class _WeightedOverlaps:
    """Computes weighted overlaps (sums of element-wise minimum weights) between one tile member and many others."""

    def __init__(self, tile: pa.Table):
        unique_shingles, self._shingles = np.unique(
            unpack_binary_rows(tile["shingles"], np.uint64), return_inverse=True
        )
        self._weights = unpack_binary_rows(tile["weights"], np.float32)
        self._sizes = tile["size"].to_numpy()
        self._bounds = counts_to_offsets(self._sizes)
        self._dense = np.zeros(len(unique_shingles), np.float32)

    def between(self, one: int, candidates: np.ndarray) -> np.ndarray:
        probe_slice = slice(self._bounds[one], self._bounds[one + 1])
        candidate_entries = ranges(self._bounds[candidates], self._sizes[candidates])
        self._dense[self._shingles[probe_slice]] = self._weights[probe_slice]
        min_weights = np.minimum(
            self._dense[self._shingles[candidate_entries]],
            self._weights[candidate_entries],
        )
        self._dense[self._shingles[probe_slice]] = 0
        return np.add.reduceat(
            min_weights,
            counts_to_offsets(self._sizes[candidates])[:-1],
            dtype=np.float64,
        )

    def at_most(self, one: int) -> np.ndarray:
        """Return an upper bound on each member's overlap with `one`: exact for rare shingles, maximal for the rest."""
        offsets, lengths, member_idx, weights, common_weight = self._rare_index
        probe_slice = slice(self._bounds[one], self._bounds[one + 1])
        posting_counts = lengths[self._shingles[probe_slice]]
        postings = ranges(offsets[self._shingles[probe_slice]], posting_counts)
        rare_overlap = np.bincount(
            member_idx[postings],
            np.minimum(
                weights[postings], np.repeat(self._weights[probe_slice], posting_counts)
            ),
            len(common_weight),
        )
        return (rare_overlap + np.minimum(common_weight, common_weight[one])) * (
            1 + TOLERANCE
        )

    @cached_property
    def _rare_index(self) -> tuple[np.ndarray, ...]:
        """Inverted index of rare shingles (offsets, lengths, members, weights), plus each member's non-rare weight."""
        counts = np.bincount(self._shingles)
        member_idx = counts_to_group_ids(self._sizes)
        lengths = np.where(
            counts <= RARE_SHINGLE_FRACTION * len(self._sizes), counts, 0
        )
        is_rare = lengths[self._shingles] > 0
        postings = np.flatnonzero(is_rare)[np.argsort(self._shingles[is_rare])]
        common_weight = np.bincount(
            member_idx, self._weights * ~is_rare, len(self._sizes)
        )
        return (
            counts_to_offsets(lengths),
            lengths,
            member_idx[postings],
            self._weights[postings],
            common_weight,
        )
