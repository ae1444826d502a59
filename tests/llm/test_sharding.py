"""Test shard balance and data movement under weighted hierarchical hashing."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotelake.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.compare import list_data_files, get_physical_plan, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows

NUM_KEYS = 20_000


def get_shard_assignments(spark, *layouts):
    return collect_rows(
        spark.range(NUM_KEYS).select(
            [
                shard_for_key(F.col("id"), layout).alias(str(i))
                for i, layout in enumerate(layouts)
            ]
        )
    )


def assert_proportional_to_weights(assignments, layout):
    active_weights = {shard.number: shard.weight for shard in layout if not shard.spare}
    counts = Counter(assignments)
    assert counts.keys() == active_weights.keys()
    for shard_id, weight in active_weights.items():
        expected = NUM_KEYS * weight / sum(active_weights.values())
        assert abs(counts[shard_id] - expected) < 4.5 * expected**0.5


@pytest.mark.parametrize(
    "shards", [1, 16, 40, 42], ids=["first", "new region", "new rack", "same rack"]
)
def test_adding_shard_keeps_balance_and_moves_rows_only_to_new_shard(spark, shards):
    assignments = get_shard_assignments(
        spark, build_uniform_layout(shards), build_uniform_layout(shards + 1)
    )
    assert all(after in (before, shards) for before, after in assignments)
    assert_proportional_to_weights(
        [before for before, _ in assignments], build_uniform_layout(shards)
    )
    assert_proportional_to_weights(
        [after for _, after in assignments], build_uniform_layout(shards + 1)
    )


def test_increasing_shard_weight_moves_rows_only_to_enclosing_subtrees(spark):
    layout = build_uniform_layout(40)
    reweighted_layout = [
        replace(shard, weight=5.0) if shard.number == 5 else shard for shard in layout
    ]
    assignments = get_shard_assignments(spark, layout, reweighted_layout)
    assert_proportional_to_weights(
        [after for _, after in assignments], reweighted_layout
    )
    for before, after in assignments:
        for level in ("region", "rack", "number"):
            if getattr(layout[before], level) != getattr(layout[after], level):
                assert getattr(layout[after], level) == getattr(layout[5], level)
                break


def test_slots_are_contiguous_and_files_are_split_by_row_limit(spark, tmp_path):
    corpus = documents(
        spark, [(n, "text", "a") for n in range(40)] + make_edge_case_rows()
    ).withColumn("shard", F.lit("old"))
    assigned = assign_shards(corpus, build_uniform_layout(3), ties=["text"])
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(assigned.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
        and len(slots_by_shard) == 3
    )
    assert collect_rows(assigned.drop("shard", "slot")) == collect_rows(
        corpus.drop("shard")
    )
    assert "Python" not in get_physical_plan(assigned)
    write_shards(assigned, f"{tmp_path}/shards", rows_per_file=10)
    assert len(list_data_files(tmp_path)) == sum(
        -(-len(slots) // 10) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", 0.0)], [Shard(0, "a", "b"), Shard(0, "c", "d")]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)
