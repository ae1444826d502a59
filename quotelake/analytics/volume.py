"""Trading volume and spread aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.market import CALL, PUT, with_contract_terms
from quotelake.functions.casts import parse_amount
from quotelake.functions.numbers import finite, sum_amounts
from quotelake.operators.latest import current_quotes
from quotelake.operators.layers import is_traded, price_range, volatility_spread
from quotelake.operators.ranks import (
    count_rows_where,
    top_n_per_group,
    median,
    rank_values,
)


def rank_most_traded(
    history: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` contracts by turnover for each date and underlying, with their share of total turnover."""
    group_cols = ["date", "underlying"]
    contracts = _aggregate_daily_volume(history, listings, "volume_usdt").select(
        *group_cols, "symbol", F.col("total").alias("turnover")
    )
    totals = contracts.groupBy(*group_cols).agg(F.sum("turnover").alias("day_turnover"))
    top_contracts = top_n_per_group(
        contracts, group_cols, [F.desc("turnover"), "symbol"], top_n
    ).join(totals, group_cols)
    return top_contracts.selectExpr(
        *group_cols,
        "rank_no",
        "symbol",
        "turnover",
        "double(turnover) / double(day_turnover) AS share"
    )


def aggregate_volume(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up call and put volume by date, underlying and expiry. ``depth`` is the number of grouping columns."""
    rollup_cols = ("date", "underlying", "expires_at")
    totals = (
        _aggregate_daily_volume(history, listings, "volume_contracts")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            sum_amounts(F.when(F.col("type") == CALL, F.col("total"))).alias(
                "call_volume"
            ),
            sum_amounts(F.when(F.col("type") == PUT, F.col("total"))).alias(
                "put_volume"
            ),
            F.count_distinct("symbol").alias("traded_contracts"),
        )
    )
    ratio_expr = "try_divide(double(put_volume), double(call_volume)) AS put_call_ratio"
    return totals.selectExpr(
        "depth",
        *rollup_cols,
        "call_volume",
        "put_volume",
        ratio_expr,
        "traded_contracts"
    )


def aggregate_spreads_by_hour(history: DataFrame) -> DataFrame:
    """Summarize the price range and volatility spread of traded quotes by underlying, type and hour of day."""
    group_cols = ["underlying", "type", "hour"]
    spread_cols = price_range().alias("price_diff"), volatility_spread().alias(
        "iv_spread"
    )
    unpivoted = (
        current_quotes(
            history, "underlying", "type", is_traded().alias("traded"), *spread_cols
        )
        .filter("traded")
        .unpivot(group_cols, ["price_diff", "iv_spread"], "measure", "value")
        .withColumn("value", finite("value"))
    )
    is_iv_spread = F.col("measure") == "iv_spread"
    iv_spread = F.when(is_iv_spread, F.col("value"))
    return (
        rank_values(unpivoted, [*group_cols, "measure"], "value")
        .groupBy(*group_cols)
        .agg(
            count_rows_where(is_iv_spread).alias("quotes"),
            median(F.when(~is_iv_spread, F.col("value"))).alias("median_price_diff"),
            median(iv_spread).alias("median_iv_spread"),
            F.max(iv_spread).alias("max_iv_spread"),
            count_rows_where(iv_spread < 0).alias("negative_spreads"),
        )
    )


def _aggregate_daily_volume(
    history: DataFrame, listings: DataFrame, volume_column: str
) -> DataFrame:
    trades = current_quotes(history, parse_amount(volume_column)).filter(
        F.col(volume_column) > 0
    )
    return with_contract_terms(
        trades.groupBy("date", "symbol").agg(F.sum(volume_column).alias("total")),
        listings,
    )
