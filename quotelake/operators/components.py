"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in path
length, the edge count never grows, and the edges of high-degree nodes are salted across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable via (``node``, ``neighbour``) edges."""
    edges = materialize(_orient_edges(edges), "edges")
    while not _has_converged(edges):
        edges = materialize(
            _small_star_step(materialize(_large_star_step(edges), "edges")), "edges"
        )
    return nodes.join(edges, "node", "left").select(
        "node", F.coalesce("neighbour", "node").alias("component")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    return oriented_edges.filter("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("neighbour"), F.col("node")).alias("least")
    )
    return SaltedFacts(edges, ["node"], "neighbour").join(min_neighbours)


def _large_star_step(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least AS neighbour"
    ).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
    )
    return rewired_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    # Once every component is a star, any node with a smaller neighbour has degree 1.
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("degree > 1 AND least < node").isEmpty()
