"""Shard rows by weighted rendezvous hashing over a tree of regions, racks and shards, using only built-in functions.

At each level every child derives an exponential arrival time from a hash of the row's key, with its weight as the rate,
and the row is routed to the earliest (based on Weil et al., "CRUSH", 2006). Each time depends only on its own subtree,
so changing weights moves rows only into, out of or within the subtrees that changed.

A spare shard has a position and weight in the tree but receives no rows. When a spare would have been selected, its
subtree is delayed until the arrival of its first active shard. The exponential distribution is memoryless, so active
shards still receive rows in exact proportion to weight, and activating a spare moves rows only to that shard.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.columns import column, let
from quotelake.llm.prefix_sums import with_prefix_sum

TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    spare: bool = False


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> list[Shard]:
    """Fill racks and regions with equal-weight shards 0 to ``num_shards - 1``, padding the last region with spares."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            spare=number >= num_shards,
        )
        for number in range(num_shards + -num_shards % shards_per_region)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are hashed as strings regardless of type; null is a single key."""
    if all(shard.spare for shard in layout) or not all(
        0 < shard.weight < float("inf") for shard in layout
    ):
        raise ValueError("A layout needs a working shard, and positive finite weights")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique")
    regions = F.from_json(
        F.lit(json.dumps(_build_subtrees(layout, TOPOLOGY_LEVELS, ()))),
        _tree_schema(len(TOPOLOGY_LEVELS)),
    )
    return let(
        F.xxhash64(key.cast("string")),
        lambda key_hash: _select_shard(key_hash, regions, len(TOPOLOGY_LEVELS)),
    )


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``. Slots are contiguous from 0 per shard, in hash order.

    Rows with equal keys, including null, share a shard; the tie-breaker columns in ``ties`` spread them across its
    slots and across tasks. Duplicate rows each get their own slot, and empty input returns no rows.
    """
    sharded = df.withColumn("shard", shard_for_key(column(key), layout))
    sort_key = F.xxhash64(F.lit("slot"), *map(column, [key, *ties]))
    return with_prefix_sum(sharded, "slot", F.lit(1), F.col("shard"), sort_key)


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new directory, as ``shard=N/part=M`` files of consecutive slots.

    The ``part`` partition column replaces any existing column of that name.
    """
    partitioned = assigned.withColumn(
        "part", F.expr(f"slot DIV {int(rows_per_file)}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], path: tuple
) -> list[dict]:
    get_name = attrgetter(levels[0])
    nodes = []
    for name, group in groupby(sorted(shards, key=get_name), get_name):
        members = list(group)
        fields = (
            {"children": _build_subtrees(members, levels[1:], (*path, name))}
            if levels[1:]
            else {"number": name}
        )
        weight = sum(shard.weight for shard in members)
        has_spares = any(shard.spare for shard in members)
        nodes.append(
            {
                "path": json.dumps([*path, name]),
                "weight": weight,
                "spares": has_spares,
                **fields,
            }
        )
    return nodes


def _tree_schema(depth: int) -> str:
    field_ddl = f"children: {_tree_schema(depth - 1)}" if depth > 1 else "number: int"
    return f"array<struct<path: string, weight: double, spares: boolean, {field_ddl}>>"


def _rendezvous_score(key: Column, node: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, node["path"]), 12) + 0.5) / float(
        1 << 52
    )
    return -F.log(uniform) / node["weight"]


def _arrival_times(key: Column, nodes: Column, depth: int) -> Column:
    """Return the arrival time of each subtree's first active shard. Only subtrees with spares are traversed."""

    def compute_delay(node: Column) -> Column:
        if depth == 1:
            return F.lit(float("inf"))
        earliest = F.array_min(
            F.transform(node["children"], lambda child: _rendezvous_score(key, child))
        )
        return F.array_min(_arrival_times(key, node["children"], depth - 1)) - earliest

    return F.transform(
        nodes,
        lambda node: _rendezvous_score(key, node)
        + F.when(node["spares"], compute_delay(node)).otherwise(0.0),
    )


def _select_shard(key: Column, nodes: Column, depth: int) -> Column:
    position = let(
        _arrival_times(key, nodes, depth),
        lambda times: F.array_position(times, F.array_min(times)),
    )
    selected_node = F.element_at(nodes, position.cast("int"))
    if depth == 1:
        return selected_node["number"]
    return let(
        selected_node["children"],
        lambda children: _select_shard(key, children, depth - 1),
    )
