"""Graph utilities for clustering similar items: skewed bucket splitting, edge reduction and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize

EDGES_SCHEMA = "node long, neighbour long"
EDGES_PER_TASK = 500_000


class SpanningForest:
    """Union-find that reduces any number of edges to one per non-root node, pointing to its component's minimum node."""

    def __init__(self):
        self._edges = [np.empty((2, 0), np.int64)]
        self._unmerged = 0

    def link(self, nodes: np.ndarray, neighbours: np.ndarray) -> None:
        self._edges.append(np.stack([nodes, neighbours]))
        self._unmerged += len(nodes)
        if self._unmerged > EDGES_PER_TASK:
            self._merge()

    def edges(self) -> pa.RecordBatch:
        self._merge()
        return pa.record_batch(list(self._edges[0]), ["node", "neighbour"])

    def _merge(self) -> None:
        nodes, endpoints = np.unique(
            np.concatenate(self._edges, axis=1).ravel(), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_child = nodes != nodes[roots]
        self._edges, self._unmerged = [
            np.stack([nodes[is_child], nodes[roots[is_child]]])
        ], 0


def split_into_tiles(
    members_df: DataFrame,
    skewed_buckets_df: DataFrame,
    block_rows: int,
    is_resolved: Column | None = None,
) -> DataFrame:
    """Assign a ``tile`` and ``side`` to the ``node`` rows of each ``bucket``, so no task holds an entire skewed bucket.

    Buckets listed with their ``size`` in ``skewed_buckets_df`` are hash-partitioned into blocks of about ``block_rows``
    rows, with one tile per pair of blocks. Every other bucket is a single tile. Comparing the rows in each tile whose
    sides sum to zero covers every pair in a bucket exactly once.

    Members that need not be compared with each other can be flagged with ``is_resolved`` and counted in ``settled``
    instead of ``size``. They go into separate blocks, which are paired only with unresolved blocks.
    """
    if is_resolved is None:
        skewed_buckets_df = skewed_buckets_df.withColumn("settled", F.lit(0))
        is_resolved = F.lit(False)
    with_block_counts_df = members_df.join(
        materialize(skewed_buckets_df, "crowded"), "bucket", "left"
    ).withColumns(
        {
            "open": F.expr(f"coalesce(ceil(size / {block_rows}), 1)"),
            "closed": F.expr(f"coalesce(ceil(settled / {block_rows}), 0)"),
            "is_settled": is_resolved.eqNullSafe(True),
        }
    )
    replicated_df = with_block_counts_df.filter("open > 0").selectExpr(
        "*",
        "if(is_settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS own",
        "explode(sequence(0, if(is_settled, open, open + closed) - 1)) AS other",
    )
    tile_expr = "least(own, other) * (open + closed) + greatest(own, other) AS tile"
    return replicated_df.selectExpr(
        *members_df.columns, tile_expr, "CAST(signum(own - other) AS TINYINT) AS side"
    )


def with_component_leaders(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``candidate`` in the connected component of each ``node``.

    Both inputs are read several times and should be materialized. Up to ``edges_per_task`` edges are merged by a single
    task in one pass. Larger graphs use iterative contraction, which gives the same result.
    """
    if edges_df.count() <= edges_per_task:
        roots_df = nodes_df.select("node").join(
            edges_df.coalesce(1).mapInArrow(_merge_edges, EDGES_SCHEMA), "node", "left"
        )
        components_df = roots_df.select(
            "node", F.coalesce("neighbour", "node").alias("component")
        )
    else:
        components_df = connected_components(nodes_df.select("node"), edges_df)
    members_df = materialize(nodes_df.join(components_df, "node"), "members")
    leaders_df = members_df.groupBy("component").agg(F.min("candidate").alias("leader"))
    return (
        SaltedFacts(members_df, ["component"], "node")
        .join(leaders_df)
        .drop("component")
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in batches:
        forest.link(batch["node"].to_numpy(), batch["neighbour"].to_numpy())
    yield forest.edges()
