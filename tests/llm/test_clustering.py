"""Test k-means clustering on synthetic vectors against Lloyd's algorithm using exact Python integers."""

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railtally.llm import definitions, jobs
from railtally.llm.clustering import RESULT_TYPES, cluster_vectors
from railtally.llm.ptolemy import (
    CentroidSearch,
    pivot_distances,
    select_farthest_pivots,
)
from tests.llm.support import (
    assert_equals_sql,
    assert_conflicting_columns_preserved,
    read_parquet_rows,
    rows_to_arrow,
    to_multiset,
    with_conflicting_columns,
)

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def vectors(spark, rows):
    return spark.createDataFrame(rows_to_arrow(rows, VECTORS_SCHEMA)).repartition(3)


def reference_clusters(rows, dimensions, num_clusters, seed, num_iterations=5):
    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    def sampling_key(row):
        return (
            "last"
            if row[0] is None
            else sha256(f"{seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    points = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [point for _, point in sorted(points, key=sampling_key)[:num_clusters]]
    for _ in range(num_iterations):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertia = [
        sum(distance for _, distance, label in assignments if label == n)
        for n in range(len(centroids))
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return [
        (vec_id, n, distance, inertia[n], sum(inertia), digests[n])
        for vec_id, distance, n in assignments
    ], centroids


def assert_same_clusters(rows, expected):
    assert to_multiset(rows, "vec_id", *RESULT_TYPES) == to_multiset(
        expected, *range(6)
    )


@given(
    st.integers(0, 10_000),
    st.sampled_from([1, 2, 3, 64]),
    st.sampled_from([2, 50, 2**25]),
    st.booleans(),
)
def test_lower_bounds_hold_and_search_is_exact(
    seed, dimensions, max_coordinate, use_distant_pivots
):
    # Ptolemy's inequality is tight in one dimension, which exposes rounding errors.
    rng = np.random.default_rng(seed)
    points, centroids, candidates = (
        rng.integers(-max_coordinate, max_coordinate, (count, dimensions))
        for count in (200, 12, 9)
    )
    pivots = select_farthest_pivots(candidates + use_distant_pivots * 2**25, 5)
    search = CentroidSearch(centroids, pivots)
    cached_distances = pivot_distances(points, pivots)
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (search.lower_bounds(cached_distances) <= distances).all()
    actual = search.nearest(points, cached_distances)
    assert (actual.cluster == distances.argmin(axis=1)).all() and (
        actual.distance == distances.min(axis=1)
    ).all()


def test_search_prunes_most_centroids_on_clustered_data():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (40, 6)) @ rng.integers(-2, 3, (6, 64))
    points = centroids[rng.integers(0, 40, 2000)] + rng.integers(-20, 20, (2000, 64))
    pivots = select_farthest_pivots(points[:40], 8)
    assert (
        CentroidSearch(centroids, pivots)
        .nearest(points, pivot_distances(points, pivots))
        .exact_checks
        < 2 * 2000
    )


def test_handles_edge_case_rows_ties_and_duplicates(spark):
    grid = np.random.default_rng(2).integers(-3, 4, (60, 2)) / 256
    invalid_vectors = [
        None,
        [],
        [0.1],
        [0.1] * 3,
        [None, 0.1],
        [math.nan, 0.1],
        [0.1, math.inf],
        [-math.inf, 0.1],
    ]
    rows = [
        *enumerate(grid.tolist()),
        *enumerate(invalid_vectors, 100),
        *[(7, [-0.001, -0.0])] * 40,
        *[(None, [0.5, 0.5]), (None, [-0.5, 0.5]), (200, [1e6, -1e6])],
    ]
    assignments_df, centroids = cluster_vectors(
        with_conflicting_columns(vectors(spark, rows), "point", "Cluster"), 2, 9, seed=3
    )
    expected, expected_centroids = reference_clusters(rows, 2, 9, seed=3)
    actual = assignments_df.collect()
    assert_same_clusters(actual, expected)
    assert_conflicting_columns_preserved(actual)
    assert centroids.tolist() == expected_centroids and actual[0]["point"] == "mine"


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, [0.5, 0.25])],
        [(None, [0.5, 1.0]), *[(2, [0.5, 0.25])] * 2],
    ],
)
def test_fewer_vectors_than_clusters(spark, rows):
    assignments_df, centroids = cluster_vectors(vectors(spark, rows), 2, 5)
    expected, expected_centroids = reference_clusters(rows, 2, 5, seed=0)
    assert_same_clusters(assignments_df.collect(), expected)
    assert centroids.tolist() == expected_centroids
    assert [dtype for _, dtype in assignments_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


def test_rejects_vector_magnitude_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(vectors(spark, [(1, [1e30, 0.0])]), 2, 5)


def test_job_matches_reference_kmeans(spark, sample_dir):
    expected, _ = reference_clusters(
        read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding"),
        64,
        40,
        seed=2,
    )
    assert_same_clusters(jobs.embedding_clusters(spark, sample_dir).collect(), expected)


def test_job_matches_reference_sql(spark, sample_dir):
    actual_df = jobs.embedding_clusters(spark, sample_dir)
    assert_equals_sql(
        actual_df, sample_dir, "embeddings", definitions.EMBEDDING_CLUSTERS_SQL
    )
