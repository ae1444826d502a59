"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quotelake.llm.graph import EDGES_SCHEMA, split_into_tiles, with_component_leaders
from quotelake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from quotelake.session import create_small_dataframe
from tests.compare import collect_rows
from tests.llm.brute_force import min_connected_ids
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

ROWS = [
    (n, generate_text(n % 6, 400) + f" Edit {n}" * (n % 4), "a") for n in range(1, 40)
]
ROWS += [*make_edge_case_rows(), (50, "Two words", "a")]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 4] for start in range(len(words) - 3)] or [
        words
    ] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    ids = [row[0] for row in ROWS]
    fingerprints = [reference_simhash(row[1]) for row in ROWS]
    components = min_connected_ids(within_hamming_distance(fingerprints, 4), ids)
    corpus = documents(spark, ROWS)
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in group_near_duplicates(corpus).collect()
    ]
    assert Counter(actual) == Counter(zip(ids, fingerprints, components, strict=True))

    groups = dict(
        zip(
            min_connected_ids(
                within_hamming_distance(fingerprints, 4), list(range(len(ROWS)))
            ),
            components,
            strict=True,
        )
    )
    deduplicated = drop_near_duplicates(corpus)
    assert len(groups) < len(set(fingerprints)) and deduplicated.dtypes == corpus.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        groups.values()
    )


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(0, 1024), (1, 1024), (4, 1024), (4, 8), (7, 16)]
)
def test_connected_components_match_brute_force_even_with_split_buckets(
    spark, distance, block_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints = {
        flip_random_bits(centre, num_bits)
        for centre in centres
        for num_bits in (0, distance, distance + 1)
    }
    fingerprints = sorted(
        fingerprints
        | {flip_random_bits(centres[2], rng.randint(1, 5)) for _ in range(200)}
    )
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        create_small_dataframe(spark, [(node,) for node in nodes], "node long"),
        distance,
        block_rows,
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    indices = list(range(len(nodes)))
    for node, neighbour in edges.collect():
        adjacency[nodes.index(node), nodes.index(neighbour)] = True
    assert min_connected_ids(adjacency | adjacency.T, indices) == min_connected_ids(
        within_hamming_distance(fingerprints, distance), indices
    )


@pytest.mark.parametrize("edges_per_task", [0, 1000])
def test_long_chains_converge_to_one_leader_in_single_or_multiple_passes(
    spark, edges_per_task
):
    shuffled_ids = random.Random(0).sample(range(24), 24)
    edges = create_small_dataframe(
        spark, list(zip(shuffled_ids, shuffled_ids[2:], strict=False)), EDGES_SCHEMA
    )
    nodes = spark.range(25).select(
        F.col("id").alias("node"), (100 - F.col("id")).alias("candidate")
    )
    expected = {
        node: 100 - max(shuffled_ids[index % 2 :: 2])
        for index, node in enumerate(shuffled_ids)
    } | {24: 76}
    assert (
        dict(
            collect_rows(
                with_component_leaders(nodes, edges, edges_per_task).select(
                    "node", "leader"
                )
            )
        )
        == expected
    )


def test_resolved_members_of_oversized_bucket_pair_only_with_unresolved_members(spark):
    members = spark.range(2000).selectExpr("id AS node", "0L AS bucket")
    oversized_buckets = create_small_dataframe(
        spark, [(0, 10, 1990)], "bucket long, size long, settled long"
    )
    tiles = split_into_tiles(
        members, oversized_buckets, 100, F.col("node") >= 10
    ).collect()
    assert (
        len(tiles) == 1990 + 10 * 21
        and max(Counter(row.tile for row in tiles).values()) < 150
    )
