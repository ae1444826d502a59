"""Tests for the distributed operators against brute-force references, with small blocks to exercise block boundaries."""

import bisect
import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.operators.asof import asof_join
from quotelake.operators.components import connected_components
from quotelake.operators.correlation import (
    correlation_edges,
    top_correlated_peers,
    pack_series,
)
from quotelake.operators.latest import latest_per_key
from quotelake.operators.merge import merge_rows, find_new_rows
from quotelake.operators.ranks import (
    group_medians,
    median,
    nearest_rank,
    rank_values,
    running_total,
)
from quotelake.operators.salting import SaltedFacts
from quotelake.session import scoped_settings, create_small_dataframe
from tests.builders import NAN
from tests.compare import collect_rows


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 5), ("a", 2, None), (None, 3, 7), (None, 1, 8)],
        "key string, id int, x int",
    )
    assert collect_rows(latest_per_key(df, ["key"], "id", rows=F.count("*"))) == [
        (None, 3, 7, 2),
        ("a", 2, None, 2),
    ]


def test_merge_preserves_rows_and_columns_missing_from_batch(spark):
    target_rows = [
        (None, 1.0, "null key"),
        (1, 1.0, "nulled"),
        (2, NAN, "same"),
        (3, 0.0, "same"),
        (4, 4.0, "absent"),
    ]
    target_df = create_small_dataframe(
        spark, target_rows, "key int, price float, note string"
    )
    batch_df = create_small_dataframe(
        spark,
        [(None, 2.0), (1, None), (2, NAN), (3, -0.0), (5, None)],
        "key int, price float",
    )
    assert collect_rows(
        merge_rows(target_df, batch_df, ["key"], tell_unchanged=True)
    ) == [
        (None, 2.0, "null key", "updated"),
        (1, None, "nulled", "updated"),
        (2, "NaN", "same", "unchanged"),
        (3, 0.0, "same", "unchanged"),
        (4, 4.0, "absent", "kept"),
        (5, None, None, "inserted"),
    ]


def test_find_new_rows_matches_nulls_nans_and_signed_zeros(spark):
    target_df = create_small_dataframe(
        spark, [(None,), (NAN,), (0.0,), (7.0,)], "price float"
    )
    batch_df = create_small_dataframe(
        spark, [(None,), (NAN,), (-0.0,), (1.0,), (1.0,)], "price float"
    )
    assert collect_rows(find_new_rows(batch_df, target_df)) == [(1.0,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(12_000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN id END AS key"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(-1, "hot"), (-1, "hot again"), (6, "cold"), (None, "null")],
        "key long, label string",
    )
    assert collect_rows(
        SaltedFacts(facts_df, ["key"], "id").join(lookup_df, how)
    ) == collect_rows(facts_df.join(lookup_df, "key", how))


def test_asof_join_ignores_future_rows_and_other_keys(spark):
    times = sorted(random.Random(1).sample(range(-50, 50), 12))
    prices_df = create_small_dataframe(
        spark,
        [("a", time, time or None) for time in times],
        "key string, time int, price int",
    )
    facts = [(key, time) for key in ("a", "a", "b") for time in range(-55, 55)]
    joined_df = asof_join(
        create_small_dataframe(spark, facts, "key string, time int"),
        prices_df,
        "key",
        "time",
    )
    prices = [None, *(time or None for time in times)]
    assert collect_rows(joined_df) == [
        (k, t, prices[bisect.bisect(times, t)] if k == "a" else None)
        for k, t in sorted(facts)
    ]


@pytest.mark.parametrize("max_per_task", [3, 10_000])
def test_quantiles_are_exact_with_and_without_range_bucketing(spark, max_per_task):
    rng = random.Random(2)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(500)],
        "ties": [rng.choice((-1.0, -0.0, 0.0, 1.0, 1.0001, None)) for _ in range(201)],
        "wide": [5e-324, -1e300, 1e300, 1e-300],
        "one": [3.0],
        "none": [None],
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    ranked_groups = rank_values(df, ["key"], "x", max_per_task).groupBy("key")
    summaries = collect_rows(
        ranked_groups.agg(
            F.sum("copies"), median(F.col("x")), nearest_rank(F.col("x"), 95)
        )
    )
    assert len(summaries) == len(groups)
    for key, *actual in summaries:
        values = sorted(x for x in groups[key] if x is not None)
        expected = (
            [statistics.median(values), values[math.ceil(len(values) * 95 / 100) - 1]]
            if values
            else [None] * 2
        )
        assert actual == [len(groups[key]), *expected]


@pytest.mark.parametrize("largest_group", [4, 10**12])
def test_group_medians_are_independent_of_group_size_bound(spark, largest_group):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", 9.0), (None, -3.0), ("b", None)]
    medians_df = group_medians(
        create_small_dataframe(spark, rows, "key string, x double"),
        ["key"],
        "x",
        largest_group,
    )
    assert collect_rows(medians_df) == [(None, -3.0), ("a", 1.5), ("b", None)]


def test_running_total_accumulates_across_range_partitions(spark):
    amounts_df = spark.range(1000).withColumn("amount", F.col("id") % 7)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = running_total(amounts_df, ["id"], "amount")
    prefix_sums = [0, *itertools.accumulate(i % 7 for i in range(1000))]
    expected = [(i, prefix_sums[i], prefix_sums[-1]) for i in range(1000)]
    assert (
        collect_rows(totals_df.select("id", "total_before", "grand_total")) == expected
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (61, 62),
        (62, 61),
    ]
    actual_df = connected_components(
        spark.range(100).toDF("node"),
        create_small_dataframe(spark, edges, "node long, neighbour long"),
    )
    assert dict(collect_rows(actual_df)) == reference_connected_components(
        range(100), edges
    )


@pytest.fixture(scope="module")
def many_series():
    rng = np.random.default_rng(4)
    factors = rng.normal(size=(3, 40))
    series = {
        f"s{i:02}": {
            hour: float(factors[i % 3, hour] + rng.normal() * i / 40)
            for hour in range(40)
            if rng.random() < 0.7
        }
        for i in range(25)
    }
    return series | {
        "twin": series["s03"],
        "triplet": series["s03"],
        "flat": dict.fromkeys(range(40), 0.1),
        "flat when shared": dict.fromkeys(range(40), 0.1)
        | {hour: hour / 7 for hour in range(50, 120)},
        "far from median": {hour: 1e6 + x for hour, x in series["s04"].items()}
        | dict.fromkeys(range(200, 300), 0.0),
        "short": dict(itertools.islice(series["s00"].items(), 9)),
    }


@pytest.fixture(scope="module")
def correlations(many_series):
    pair_stats = {}
    for (name, a), (peer, b) in itertools.permutations(many_series.items(), 2):
        x, y = (
            [series[hour] for hour in sorted(a.keys() & b.keys())] for series in (a, b)
        )
        if len(x) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
            pair_stats[name, peer] = statistics.correlation(x, y), len(x)
    return pair_stats


@pytest.fixture(scope="module")
def packed(spark, many_series):
    points = [
        (name, hour, value)
        for name, values in many_series.items()
        for hour, value in values.items()
    ]
    return pack_series(
        create_small_dataframe(spark, points, "key string, hour long, level double"),
        "key",
        "hour",
        "level",
    )


@pytest.mark.parametrize("block_size", [2, 7, 256])
def test_top_correlated_peers_are_independent_of_block_size(
    many_series, correlations, packed, block_size
):
    expected = []
    for name in sorted(many_series):
        peers = sorted(
            (-round(r, 12), peer, n)
            for (source, peer), (r, n) in correlations.items()
            if source == name
        )
        expected += [
            (name, rank, peer, pytest.approx(-r), n)
            for rank, (r, peer, n) in enumerate(peers[:3], start=1)
        ]
    actual_df = top_correlated_peers(packed, 3, 10, block_size)
    assert (
        collect_rows(
            actual_df.select("name", "rank_no", "peer", "correlation", "common")
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [2, 7, 256])
def test_correlation_edges_preserve_connected_components(
    many_series, correlations, packed, block_size
):
    correlated_pairs = [pair for pair, (r, _) in correlations.items() if r >= 0.9]
    edges = collect_rows(correlation_edges(packed, 0.9, 10, block_size))
    assert reference_connected_components(
        many_series, edges
    ) == reference_connected_components(many_series, correlated_pairs)
    assert len(edges) < len(correlated_pairs)
