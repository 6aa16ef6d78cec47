"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with the length of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from railtally.sources.scratch import checkpointed

# The hub of a large component has an edge to every member. Salt its join key into this many buckets to avoid skew.
HUB_SALT_BUCKETS = 1024


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column `edges`. The root is the component's smallest node."""
    stars = checkpointed(_canonicalize_edges(edges))
    while not _has_converged(stars):
        stars = checkpointed(_small_star(checkpointed(_large_star(stars))))
    return stars


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint (node) to the smaller (root), dropping self-loops and duplicates."""
    endpoints = edges.columns
    return (
        edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        .where("node != root")
        .distinct()
    )


def _with_min_root(edges: DataFrame) -> DataFrame:
    """Add each node's minimum root as `least`. The window sees only one row per salt bucket, even for a hub."""
    salted = edges.withColumn("slice", pmod(xxhash64("root"), lit(HUB_SALT_BUCKETS)))
    min_root = F.min(F.min("root")).over(Window.partitionBy("node")).alias("least")
    return salted.join(
        checkpointed(salted.groupBy("node", "slice").agg(min_root)), ["node", "slice"]
    ).drop("slice")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_root(edges.union(edges.select("root", "node")))
    return _canonicalize_edges(
        symmetric_edges.where("root > node").select(
            "root", least("node", "least").alias("target")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _canonicalize_edges(
        _with_min_root(edges).select(
            explode(array("node", "root")).alias("member"), "least"
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root and has no incoming edges."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("points").alias("points"), count("*").alias("mentions")
    )
    return degrees.where("points = 1 AND mentions > 1").isEmpty()
