"""K-means clustering of embeddings, using integer arithmetic so that results are deterministic.

Vectors are quantized and materialized once, along with their distances to a few pivots. Each iteration scans
that table, finds the nearest centroids using the bounds in `ptolemy`, and shuffles only per-task partial sums
for each cluster, so skewed cluster sizes are not a problem. Only centroids are collected to the driver.
"""

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    get,
    lit,
    sha2,
    split,
)

from railtally.llm.frames import aside, restore_input_columns
from railtally.llm.ptolemy import (
    CentroidSearch,
    NearestCentroids,
    pivot_distances,
    select_farthest_pivots,
)
from railtally.llm.runtime import kept, working_tables
from railtally.workers import configure_workers

# Below this norm, the squared distance between any two vectors fits in a bigint.
MAX_VECTOR_NORM = 2**30

RESULT_TYPES = {
    "cluster": "int",
    "distance": "long",
    "cluster_inertia": "long",
    "inertia": "long",
    "centroid_sha256": "string",
}


class ClusteringResult(NamedTuple):
    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 0,
    pivots: int = 8,
) -> ClusteringResult:
    """Cluster rows by `embedding`, quantizing each component x to floor(scale * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each round assigns
    every vector to its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to
    the floor of its mean. A final assignment follows the last round. `pivots` only affects performance.

    `members` contains the other columns of `vectors`, followed by `cluster`, the squared `distance`, its sum
    per cluster (`cluster_inertia`) and over all rows (`inertia`), and `centroid_sha256`, the digest of the
    centroid's comma-separated components.

    Vectors that are null, do not have exactly `dimensions` components, or contain a null or non-finite value
    are dropped. Duplicate rows are all counted. During initialization, null IDs sort last and duplicate IDs are
    ordered by vector. With fewer vectors than `clusters` there is one centroid per vector, and with none the
    result is empty. Raises an error if the norm of a quantized vector is at least `MAX_VECTOR_NORM`.
    """
    spark = configure_workers(vectors.sparkSession)
    passthrough_df = vectors.drop("embedding")
    embedding = col("embedding").cast("array<double>")
    valid_df = vectors.where(_is_valid_embedding(embedding, dimensions))
    centroids = _init_centroids(valid_df, embedding, clusters, seed, scale, dimensions)
    if not len(centroids):
        null_columns = {
            name: lit(None).cast(data_type) for name, data_type in RESULT_TYPES.items()
        }
        return ClusteringResult(
            restore_input_columns(
                aside(passthrough_df).limit(0), passthrough_df, **null_columns
            ),
            centroids,
        )

    pivot_vectors = select_farthest_pivots(centroids, pivots)
    with working_tables(spark) as materialize:
        encode_udf = _measuring(pivot_vectors, scale, dimensions)
        points = materialize(
            aside(valid_df, without=["embedding"], point=encode_udf(embedding))
        )
        for _ in range(rounds):
            new_centroids = _update_centroids(
                points,
                spark.sparkContext.broadcast(CentroidSearch(centroids, pivot_vectors)),
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        assign_udf = _make_assign_udf(
            spark.sparkContext.broadcast(CentroidSearch(centroids, pivot_vectors))
        )
        assigned = kept(
            points.withColumn("point", assign_udf("point"))
            .select("*", "point.*")
            .drop("point")
        )
    metrics = _compute_cluster_metrics(assigned, centroids)
    return ClusteringResult(
        restore_input_columns(
            assigned, passthrough_df, cluster="cluster", distance="distance", **metrics
        ),
        centroids,
    )


def _is_valid_embedding(embedding: Column, dimensions: int) -> Column:
    """Check that the embedding has `dimensions` components, all finite and non-null.

    Relies on `array_contains` returning null when an array with nulls has no match, and on NaN sorting
    above infinity.
    """
    infinity = float("inf")
    is_finite = ~array_contains(embedding, -infinity) & (
        array_max(embedding) < infinity
    )
    return (array_size(embedding) == dimensions) & is_finite


def _init_centroids(
    valid_df: DataFrame,
    embedding: Column,
    clusters: int,
    seed: int,
    scale: int,
    dimensions: int,
) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sorted_df = valid_df.select(
        sort_key.alias("draw"), embedding.alias("vector")
    ).orderBy(asc_nulls_last("draw"), "vector")
    initial_vectors = pa.array(
        [row.vector for row in sorted_df.take(clusters)], pa.list_(pa.float64())
    )
    return _quantize(initial_vectors, scale, dimensions)


def _quantize(embeddings: pa.Array, scale: int, dimensions: int) -> np.ndarray:
    points = np.floor(embeddings.flatten().to_numpy().reshape(-1, dimensions) * scale)
    if (np.linalg.norm(points, axis=1) >= MAX_VECTOR_NORM).any():
        raise ValueError(
            f"At scale {scale}, a vector is too long for exact distances; choose a smaller scale"
        )
    return points.astype(np.int64)


def _measuring(pivots: np.ndarray, scale: int, dimensions: int):
    """Return a UDF that encodes each embedding as its quantized components and pivot distances, packed as binary."""

    def encode_points(embeddings: pa.Array) -> pa.Array:
        points = _quantize(embeddings, scale, dimensions)
        packed = [
            _packed(points.astype("<i4")),
            _packed(pivot_distances(points, pivots).astype("<f4")),
        ]
        return pa.StructArray.from_arrays(packed, ["components", "to_pivots"])

    return arrow_udf(encode_points, "struct<components binary, to_pivots binary>")


def _make_assign_udf(search: Broadcast):
    def assign(packed_points: pa.Array) -> pa.Array:
        _, nearest = _find_nearest_centroids(packed_points, search.value)
        return pa.StructArray.from_arrays(
            [nearest.cluster.astype(np.int32), nearest.distance],
            ["cluster", "distance"],
        )

    return arrow_udf(assign, "struct<cluster int, distance long>")


def _update_centroids(points: DataFrame, search: Broadcast) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids.

    Partial sums are shuffled as cells of a matrix whose last column holds the cluster sizes.
    """
    centroids = search.value.centroids
    shape = len(centroids), centroids.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            vectors, nearest = _find_nearest_centroids(batch["point"], search.value)
            for cluster in np.unique(nearest.cluster):
                members = vectors[nearest.cluster == cluster]
                sums[cluster] += np.append(members.sum(axis=0), len(members))
        yield pa.record_batch({"cell": np.flatnonzero(sums), "part": sums[sums != 0]})

    cells = (
        points.select("point")
        .mapInArrow(compute_partial_sums, "cell long, part long")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)


def _compute_cluster_metrics(
    assigned: DataFrame, centroids: np.ndarray
) -> dict[str, Column]:
    def lookup_by_cluster(values: list) -> Column:
        return get(split(lit(" ".join(map(str, values))), " "), "cluster")

    inertias = dict(assigned.groupBy("cluster").sum("distance").collect())
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return {
        "cluster_inertia": lookup_by_cluster(
            [inertias.get(cluster, 0) for cluster in range(len(centroids))]
        ).cast("long"),
        "inertia": lit(sum(inertias.values())).cast("long"),
        "centroid_sha256": lookup_by_cluster(digests),
    }


def _find_nearest_centroids(
    packed_points: pa.StructArray, search: CentroidSearch
) -> tuple[np.ndarray, NearestCentroids]:
    points = _unpack_matrix(packed_points.field("components"), "<i4").astype(np.int64)
    return points, search.nearest(
        points, _unpack_matrix(packed_points.field("to_pivots"), "<f4")
    )


def _packed(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _unpack_matrix(rows: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )
