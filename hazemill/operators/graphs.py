"""Connected components and shortest paths over an edge table with ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.joins import join_lookup
from hazemill.sources.scratch import materialize, spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``.

    The smallest node of each component is omitted from the result. Alternates large-star and
    small-star steps until the graph is a star forest (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The iteration count is roughly logarithmic in the longest path.
    """
    oriented_edges = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    current_edges = spool(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = spool(_small_star(_large_star(current_edges)))
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def bounded_shortest_paths(edges: DataFrame, length: str, max_hops: int) -> DataFrame:
    """Return the minimum ``hops`` and length per node pair, over paths of up to ``max_hops``."""
    one_hop_paths = materialize(
        edges.select("src", "dst", F.lit(1).alias("hops"), length)
    )
    next_edges = one_hop_paths.select(
        F.col("src").alias("dst"),
        F.col("dst").alias("_next"),
        F.col(length).alias("_further"),
    )
    paths = one_hop_paths
    for _ in range(max_hops - 1):
        extended_paths = join_lookup(paths, next_edges, ["dst"], "inner").select(
            "src", "_next", F.col("hops") + 1, F.col(length) + F.col("_further")
        )
        pairs = (
            one_hop_paths.union(extended_paths)
            .filter("src != dst")
            .groupBy("src", "dst")
        )
        paths = materialize(
            pairs.agg(F.min("hops").alias("hops"), F.min(length).alias(length))
        )
    return paths


def _lowest_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's lowest neighbor, if it is lower."""
    lowest = _lowest_neighbors(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, lowest, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the lowest of them."""
    edges = materialize(edges)
    rewired_edges = join_lookup(edges, _lowest_neighbors(edges), ["high"]).select(
        F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low")
    )
    return rewired_edges.filter("high > low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").isEmpty()
