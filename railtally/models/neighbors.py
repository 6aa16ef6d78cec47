"""Approximate nearest-neighbour search over station profiles, avoiding an all-pairs comparison.

A random projection tree recursively splits the stations at the median of a projection until its leaf
cells are small. Stations are compared only within a cell. Each tree separates some true neighbours, but
different trees separate different ones, so trees are added until few results come from only one tree.
"""

import math
from itertools import count as numbers

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    pandas_udf,
    percentile_approx,
    posexplode,
    sequence,
    struct,
)

from railtally.functions.columns import collect_sorted_list
from railtally.models.kernels import nearest
from railtally.operators.groups import top_n_per_group
from railtally.operators.station_hours import PROFILE_SIZE
from railtally.sources.scratch import checkpointed, staged

# Shuffling a station to a cell costs as much as thousands of distance computations, so the cell size
# grows with the square root of the number of stations, up to this limit.
MAX_CELL_SIZE = 4096
TREES_PER_BATCH = 8


def find_similar_stations(
    profiles: DataFrame,
    count: int = 5,
    max_singleton_ratio: float = 0.02,
    cell_size: int | None = None,
) -> DataFrame:
    """Return station_id, position, neighbor_id and exact distance for each station's `count` nearest neighbours.

    The search stops when singletons (pairs found by only one tree) make up at most `max_singleton_ratio` of
    the hits among the results. This Good-Turing ratio estimates what further trees could find (Good, 1953).
    """
    profiles = checkpointed(profiles.select("station_id", "profile"))
    # Add one because each station is its own nearest neighbour. At most k stations with identical
    # profiles can be selected, and only the first is queried, since they all share the same result.
    k = count + 1
    points = checkpointed(
        top_n_per_group(profiles, ["profile"], ["station_id"], k, "copy_no")
    )
    point_count = points.count()
    cell_size = max(cell_size or min(6 * math.isqrt(point_count), MAX_CELL_SIZE), 6 * k)
    depth = math.ceil(math.log2(max(point_count / cell_size, 1)))

    top_k = None
    for seed in numbers():
        candidates = _find_nearest_in_cells(
            _assign_cells(points, depth, seed).join(points, "station_id"), k
        )
        merged = (
            candidates
            if top_k is None
            else candidates.unionByName(top_k.drop("position"))
        )
        pairs = merged.groupBy("station_id", "neighbor_id")
        pair_stats = pairs.agg(
            F.min("distance").alias("distance"), F.sum("finds").alias("finds")
        )
        top_k = checkpointed(
            top_n_per_group(pair_stats, ["station_id"], ["distance", "neighbor_id"], k)
        )
        singletons, hits = (
            top_k.where("distance > 0")
            .select(count_if(col("finds") == 1), F.sum("finds"))
            .first()
        )
        if singletons <= max_singleton_ratio * (hits or 0):
            break

    neighbor_lists = top_k.groupBy("station_id").agg(
        collect_sorted_list(struct("neighbor_id", "distance"), "position").alias("list")
    )
    neighbors_by_profile = neighbor_lists.join(points, "station_id").select(
        "profile", "list"
    )
    neighbors = F.slice(
        F.filter("list", lambda neighbor: neighbor["neighbor_id"] != col("station_id")),
        1,
        count,
    )
    return (
        profiles.join(neighbors_by_profile, "profile")
        .select("station_id", posexplode(neighbors).alias("index", "neighbor"))
        .select("station_id", (col("index") + 1).alias("position"), "neighbor.*")
    )


def _assign_cells(points: DataFrame, depth: int, seed: int) -> DataFrame:
    """Return station_id and cell for each of `TREES_PER_BATCH` trees, shuffling only projections, not profiles."""

    @pandas_udf("array<float>")
    def project_udf(profiles: pd.Series) -> pd.Series:
        directions = np.random.default_rng(seed).normal(
            size=(PROFILE_SIZE, TREES_PER_BATCH * depth)
        )
        return pd.Series(list((np.stack(profiles) @ directions).astype(np.float32)))

    assignments = (
        points.select("station_id", project_udf("profile").alias("heights"))
        .withColumn(
            "cell", explode(sequence(lit(0).cast("long"), lit(TREES_PER_BATCH - 1)))
        )
        .withColumn("heights", F.slice("heights", col("cell") * depth + 1, depth))
    )
    for level in range(depth):
        assignments = checkpointed(assignments)
        projection = col("heights")[level]
        medians = staged(
            assignments.groupBy("cell").agg(
                percentile_approx(projection, 0.5, 200).alias("median")
            )
        )
        child_cell = col("cell") * 2 + (projection > col("median")).cast("long")
        assignments = assignments.join(medians, "cell").select(
            "station_id", "heights", child_cell.alias("cell")
        )
    return assignments.select("station_id", "cell")


def _find_nearest_in_cells(assigned_points: DataFrame, k: int) -> DataFrame:
    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("station_id")
        ids = cell["station_id"].to_numpy()
        vectors = np.stack(cell["profile"])
        is_query = cell["copy_no"] == 1
        indices, distances = nearest(vectors[is_query], vectors, k)
        query_ids = ids[is_query].repeat(indices.shape[1])
        return pd.DataFrame(
            {
                "station_id": query_ids,
                "neighbor_id": ids[indices.ravel()],
                "distance": distances.ravel(),
                "finds": 1,
            }
        )

    schema = "station_id long, neighbor_id long, distance double, finds long"
    return assigned_points.groupBy("cell").applyInPandas(search_cell, schema)
