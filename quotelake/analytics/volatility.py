"""Implied volatility reports: term structure, delta skew, realized vs. implied, and correlation across underlyings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.market import (
    CALL,
    CHAIN_KEYS,
    MARKET_HOUR_KEYS,
    PUT,
    compute_hourly_returns,
    hours_to_expiry,
    get_listed_quotes,
)
from quotelake.functions.clock import HOURS_PER_YEAR, epoch_hour_to_date
from quotelake.functions.numbers import finite, interpolate
from quotelake.operators.components import connected_components
from quotelake.operators.correlation import (
    correlation_edges,
    top_correlated_peers,
    pack_series,
)
from quotelake.operators.latest import current_quotes
from quotelake.operators.ranks import group_medians
from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize

MIN_COMMON_HOURS = 10


def compute_term_structure(
    history: DataFrame, listings: DataFrame, tenor_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute hourly at-the-money implied volatility at constant maturities.

    Each expiry is represented by the call with delta closest to 0.5. Total variance is interpolated between expiries;
    a tenor outside their range uses the nearest expiry's volatility and is flagged as ``extrapolated``.
    """
    calls = _marks(history, listings).filter(
        (F.col("type") == CALL) & (hours_to_expiry() > 0)
    )
    atm_by_expiry = calls.groupBy(
        *MARKET_HOUR_KEYS, (hours_to_expiry() / 24).alias("days")
    ).agg(F.expr("min_by(mark_iv, struct(abs(delta - 0.5d), strike)) AS iv"))
    point_expr = "struct(days AS x, iv * iv * days AS y, iv)"
    brackets = (
        atm_by_expiry.withColumn("tenor_days", F.explode(F.lit(list(tenor_days))))
        .groupBy(*MARKET_HOUR_KEYS, "tenor_days")
        .agg(
            F.expr(f"max(if(days <= tenor_days, {point_expr}, NULL)) AS below"),
            F.expr(f"min(if(days >= tenor_days, {point_expr}, NULL)) AS above"),
        )
    )
    interpolated_iv = F.sqrt(
        interpolate(F.col("below"), F.col("above"), F.col("tenor_days"))
        / F.col("tenor_days")
    )
    return brackets.select(
        *MARKET_HOUR_KEYS,
        "tenor_days",
        F.coalesce(interpolated_iv, "below.iv", "above.iv").alias("atm_iv"),
        F.expr("below IS NULL OR above IS NULL AS extrapolated"),
    )


def compute_delta_skew(
    history: DataFrame, listings: DataFrame, delta: float = 0.25
) -> DataFrame:
    """Compute each chain's call and put implied volatility at the given delta, and the put/call skew ratio."""

    def interpolate_iv(option_type: str, target_delta: float) -> Column:
        point_expr = "struct(delta AS x, mark_iv AS y)"
        predicate_prefix = f"type = '{option_type}' AND delta"
        lower_point = F.expr(
            f"max_by({point_expr}, if({predicate_prefix} <= {target_delta}d, struct(delta, -strike), NULL))"
        )
        upper_point = F.expr(
            f"min_by({point_expr}, if({predicate_prefix} >= {target_delta}d, struct(delta, strike), NULL))"
        )
        return interpolate(lower_point, upper_point, F.lit(target_delta))

    iv_exprs = interpolate_iv(CALL, delta).alias("call_iv"), interpolate_iv(
        PUT, -delta
    ).alias("put_iv")
    chains = _marks(history, listings).groupBy(*CHAIN_KEYS).agg(*iv_exprs)
    return chains.withColumn("skew_ratio", F.try_divide("put_iv", "call_iv"))


def compute_realized_and_implied_volatility(
    history: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute the annualized volatility of hourly returns and the mean near-the-money mark IV per underlying and date."""
    realized = (
        compute_hourly_returns(ticks)
        .groupBy("underlying", epoch_hour_to_date(F.col("hour_no")).alias("date"))
        .agg(
            F.count("*").alias("return_count"),
            F.expr(
                f"sqrt({HOURS_PER_YEAR} * avg(log_return * log_return)) AS realized_vol"
            ),
        )
    )
    implied = (
        current_quotes(history, "underlying", finite("mark_iv"), finite("delta"))
        .filter(
            "underlying IS NOT NULL AND mark_iv > 0 AND abs(delta) BETWEEN 0.25 AND 0.75"
        )
        .groupBy("underlying", "date")
        .agg(F.avg("mark_iv").alias("implied_vol"))
    )
    return realized.join(implied, ["underlying", "date"], "full").fillna(
        {"return_count": 0}
    )


def find_correlated_peers(
    history: DataFrame, listings: DataFrame, num_peers: int = 3
) -> DataFrame:
    """Find each underlying's top ``num_peers`` peers by correlation of hourly implied volatility."""
    peers = top_correlated_peers(
        _build_volatility_series(history, listings), num_peers, MIN_COMMON_HOURS
    )
    return peers.selectExpr(
        "name AS underlying", "rank_no", "peer", "correlation", "common AS common_hours"
    )


def find_correlated_groups(
    history: DataFrame, listings: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Group underlyings into connected components, with an edge wherever the IV correlation is at least ``threshold``."""
    series = _build_volatility_series(history, listings)
    edges = correlation_edges(series, threshold, MIN_COMMON_HOURS)
    members = materialize(
        connected_components(series.selectExpr("name AS node"), edges), "members"
    )
    component_sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    members_with_size = SaltedFacts(members, ["component"], "node").join(
        component_sizes
    )
    return members_with_size.selectExpr(
        "node AS underlying", "component AS group_name", "group_size"
    )


def _marks(history: DataFrame, listings: DataFrame) -> DataFrame:
    marks = get_listed_quotes(history, listings, finite("delta"), finite("mark_iv"))
    return marks.filter("delta IS NOT NULL AND mark_iv > 0")


def _build_volatility_series(history: DataFrame, listings: DataFrame) -> DataFrame:
    marks = get_listed_quotes(history, listings, finite("mark_iv")).filter(
        "mark_iv > 0"
    )
    max_group_size = (
        listings.groupBy("underlying").count().agg(F.max("count")).first()[0] or 0
    )
    median_ivs = group_medians(
        marks, ["underlying", "hour_no"], "mark_iv", max_group_size
    )
    return pack_series(median_ivs, "underlying", "hour_no", "mark_iv")
