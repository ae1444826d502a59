"""Test approximate aggregations against exact results."""

import bisect
import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotelake.analytics import distribution, queries
from tests import builders
from tests.compare import collect_rows, run_sql


def test_approx_daily_and_weekly_contract_counts_are_within_tolerance(spark, folder):
    symbols = defaultdict(set)
    symbols_sql = "SELECT underlying, date, symbol FROM quote_history WHERE COLUMNS('^(date|underlying|symbol)$') IS NOT NULL"
    for underlying, day, symbol in collect_rows(run_sql(symbols_sql, folder)):
        symbols[underlying, day].add(symbol)
    estimates = collect_rows(queries.approx_active_contracts(spark, folder))
    assert [row[:2] for row in estimates] == sorted(symbols)
    for underlying, day, *approx_counts in estimates:
        daily_symbols = [
            symbols.get((underlying, day - datetime.timedelta(days=days_ago)), set())
            for days_ago in range(7)
        ]
        assert approx_counts == pytest.approx(
            [len(daily_symbols[0]), len(set().union(*daily_symbols))], rel=0.05, abs=2
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    quotes = spark.range(400_000).selectExpr(
        "date_add(DATE'2025-03-03', int(id div 200000) * 6) AS date",
        "'U' AS underlying",
        "string(id % 300000) AS symbol",
    )
    sketches = distribution.build_contract_sketches(quotes)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    counts = [
        count
        for row in collect_rows(distribution.estimate_active_contracts(sketches))
        for count in row[2:]
    ]
    assert counts == pytest.approx([200_000, 200_000, 200_000, 300_000], rel=0.03)


def test_approx_spread_quantiles_are_within_rank_tolerance(spark, folder):
    spreads_by_group = defaultdict(list)
    spreads_sql = "SELECT underlying, best_sell_iv - best_buy_iv AS s FROM quote_history WHERE isfinite(s)"
    for underlying, spread in collect_rows(
        run_sql(f"{spreads_sql} AND underlying IS NOT NULL", folder)
    ):
        for group in (underlying, None):
            bisect.insort(spreads_by_group[group], spread)
    quantiles = collect_rows(queries.approx_spread_quantiles(spark, folder))
    assert Counter(row[0] for row in quantiles) == dict.fromkeys(spreads_by_group, 6)
    previous = {}
    for group, percentile, count, spread in quantiles:
        values = spreads_by_group[group]
        tolerance = 0.005 * count + 1
        assert (
            count == len(values)
            and spread in values
            and spread >= previous.get(group, spread)
        )
        assert (
            values.index(spread) + 1 - tolerance
            <= count * percentile / 100
            <= bisect.bisect(values, spread) + tolerance
        )
        previous[group] = spread


def test_shard_ranges_stay_balanced_around_hot_key(spark):
    keys = (
        [{"symbol": f"S{number:03}"} for number in range(640)]
        + [{"symbol": "S300"}] * 320
        + [{"date": None}]
    )
    shards = collect_rows(
        distribution.compute_shard_ranges(builders.make_history(spark, *keys))
    )
    assert [shard[0] for shard in shards] == list(range(1, len(shards) + 1)) and shards[
        0
    ][1] is None
    *other_sizes, hot_shard_size = sorted(shard[-1] for shard in shards)
    assert (
        sum(other_sizes) + hot_shard_size == len(keys)
        and max(other_sizes) <= 61
        and 321 <= hot_shard_size <= 321 + 61
    )
