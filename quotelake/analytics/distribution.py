"""Data distribution statistics on the clean table, for sizing partitions and shards. Duplicate rows are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_finite
from quotelake.operators.layers import is_traded, volatility_spread
from quotelake.operators.ranks import running_total
from quotelake.schemas import QUOTE_KEY

# 2^14 HyperLogLog registers take 8 KiB and have a standard error below 1%.
SKETCH_BITS = 14
QUANTILE_RANK_ERROR = 0.001
# A single task merges the partial sketches from all scan tasks, so cap the number of scan tasks on large tables.
MAX_PARTIAL_SKETCHES = 10_000


def build_contract_sketches(history: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the quoted symbols per underlying and date."""
    valid_quotes = history.dropna(subset=["date", "underlying", "symbol"])
    # Hash the symbols first, because the sketch ignores empty strings.
    return valid_quotes.groupBy("underlying", "date").agg(
        F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("sketch")
    )


def estimate_active_contracts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contracts per underlying for each date and its trailing week, using only the daily sketches."""
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("underlying", F.date_add("date", "age").alias("date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "contracts_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contracts_week"),
        )
        .filter("contracts_day IS NOT NULL")
    )


def estimate_spread_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate volatility spread quantiles per underlying and overall. The overall rows have a null underlying."""
    spreads = history.select("underlying", volatility_spread().alias("spread"))
    probabilities = [percentile / 100 for percentile in percentiles]
    spread_stats = (
        spreads.filter(F.col("underlying").isNotNull() & is_finite("spread"))
        .coalesce(MAX_PARTIAL_SKETCHES)
        .rollup("underlying")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "spread", probabilities, int(1 / QUANTILE_RANK_ERROR)
            ).alias("iv_spread"),
            F.lit(list(percentiles)).alias("pct"),
        )
    )
    quantiles = spread_stats.select(
        "underlying", "value_count", F.inline(F.arrays_zip("pct", "iv_spread"))
    )
    return quantiles.select("underlying", "pct", "value_count", "iv_spread")


def find_dominant_underlyings(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find underlyings with more than ``min_share`` of a date's rows. Counts are exact, as a sketch is no cheaper."""
    counts = (
        history.dropna(subset=["date", "underlying"])
        .groupBy("date", "underlying")
        .count()
    )
    totals = counts.groupBy("date").agg(F.sum("count").alias("date_rows"))
    heavy_hitters = counts.join(totals, "date").filter(
        F.col("count") > min_share * F.col("date_rows")
    )
    return heavy_hitters.withColumnRenamed("count", "estimated_rows")


def compute_shard_ranges(history: DataFrame, num_shards: int = 16) -> DataFrame:
    """Compute contiguous shard key ranges that balance the curated rows without splitting a key across shards."""
    key_counts = running_total(
        history.filter(is_traded()).groupBy(*QUOTE_KEY).count(), QUOTE_KEY, "count"
    )
    ranges = key_counts.groupBy(
        F.expr(f"total_before * {num_shards} div grand_total")
    ).agg(
        F.struct(
            F.min(F.struct(*QUOTE_KEY)).alias("lowest"),
            F.sum("count").alias("row_count"),
        ).alias("range")
    )
    # A hot key can leave some buckets empty, so renumber the remaining ranges (at most ``num_shards``).
    numbered_ranges = ranges.select(
        F.posexplode(F.sort_array(F.collect_list("range"))).alias("place", "range")
    )
    lower_bound_exprs = (f"range.lowest.{name} AS from_{name}" for name in QUOTE_KEY)
    return numbered_ranges.selectExpr(
        "place + 1 AS shard", *lower_bound_exprs, "range.row_count"
    )
