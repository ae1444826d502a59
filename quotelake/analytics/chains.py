"""Option chain reports across the strikes of one expiry. Each chain is sorted once to avoid pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.market import (
    CALL,
    CHAIN_KEYS,
    MARKET_HOUR_KEYS,
    PUT,
    is_call_or_put,
    get_listed_quotes,
    strike_sort_key,
    with_contract_terms,
)
from quotelake.functions.clock import has_valid_hour, hour_start, quote_epoch_hour
from quotelake.functions.numbers import finite
from quotelake.operators.latest import current_quotes, latest_per_key
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import QUOTE_KEY
from quotelake.session import materialize

GREEKS = ("delta", "gamma", "vega", "theta")
SNAPSHOT_FIELDS = {
    "bid": "best_bid_price",
    "ask": "best_ask_price",
    "iv": "mark_iv",
    "interest": "openinterest_contracts",
}

# Any integer-valued single-precision float has at most four digits in this base.
_DIGIT_BASE = 2.0**32
_FLOAT_DIGITS = 4


def get_current_chains(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest call and put quotes per strike, for contracts unexpired after the underlying's last quoted hour."""
    quotes = history.filter(has_valid_hour()).select(
        "symbol",
        quote_epoch_hour().alias("hour_no"),
        "row_id",
        *SNAPSHOT_FIELDS.values(),
    )
    latest = latest_per_key(quotes, ["symbol"], F.struct("hour_no", "row_id"))
    contracts = materialize(with_contract_terms(latest, listings), "contracts")
    as_of_times = contracts.groupBy("underlying").agg(
        hour_start(F.max("hour_no") + 1).alias("as_of")
    )
    pivot_exprs = (
        F.expr(f"max(if(type = '{option_type}', {column}, NULL)) AS {side}_{field}")
        for side, option_type in (("call", CALL), ("put", PUT))
        for field, column in SNAPSHOT_FIELDS.items()
    )
    contracts_with_as_of = SaltedFacts(contracts, ["underlying"], "symbol").join(
        as_of_times
    )
    unexpired_contracts = contracts_with_as_of.filter(
        F.expr("expires_at > as_of") & is_call_or_put()
    )
    return unexpired_contracts.groupBy(
        "underlying", "expires_at", "strike", "as_of"
    ).agg(*pivot_exprs)


def build_chain_documents(chains: DataFrame) -> DataFrame:
    """Nest ``get_current_chains`` output into one row per underlying and expiry, with ``strikes`` sorted ascending."""
    group_keys = ("underlying", "expires_at", "as_of")
    strike_struct = F.struct(
        *(name for name in chains.columns if name not in group_keys)
    )
    return chains.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(strike_struct)).alias("strikes")
    )


def aggregate_greeks(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum the Greeks weighted by open interest per underlying, hour and option type."""
    open_interest = finite("openinterest_contracts").alias("interest")
    return (
        get_listed_quotes(history, listings, open_interest, *map(finite, GREEKS))
        .filter("interest > 0")
        .groupBy(*MARKET_HOUR_KEYS, "type")
        .agg(
            F.count("*").alias("contracts"),
            F.sum("interest").alias("open_interest"),
            *(
                F.expr(f"sum({greek} * interest) AS {greek}_exposure")
                for greek in GREEKS
            ),
        )
    )


def compute_implied_forwards(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each chain's forward price and its best bid and ask from put-call parity, assuming zero interest rates.

    A long call and a short put at the same strike form a synthetic long forward.
    """
    quotes = get_two_sided_quotes(history, listings)
    calls, puts = (
        quotes.filter(F.col("type") == option_type).select(
            *CHAIN_KEYS, "strike", F.struct("bid", "ask", "mid").alias(side)
        )
        for side, option_type in (("call", CALL), ("put", PUT))
    )
    return (
        calls.join(puts, [*CHAIN_KEYS, "strike"])
        .groupBy(*CHAIN_KEYS)
        .agg(
            F.count("*").alias("pairs"),
            F.expr("median(strike + call.mid - put.mid) AS forward"),
            F.expr("max(strike + call.bid - put.ask) AS forward_bid"),
            F.expr("min(strike + call.ask - put.bid) AS forward_ask"),
        )
    )


def find_vertical_arbitrage(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Find quotes whose bid exceeds the ask at a more favorable strike, along with the cheapest such contract to buy."""
    better_strikes_window = (
        Window.partitionBy(*CHAIN_KEYS, "type")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    offer = F.expr("if(ask > 0, struct(ask, -place, symbol), NULL)")
    return (
        _get_bid_ask_quotes(history, listings)
        .filter(is_call_or_put())
        .withColumn("place", strike_sort_key())
        .withColumn("cheapest", F.min(offer).over(better_strikes_window))
        .filter("bid > cheapest.ask")
        .selectExpr(
            *QUOTE_KEY, "cheapest.symbol AS buy_symbol", "bid - cheapest.ask AS profit"
        )
    )


def compute_max_pain_strikes(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the max pain strike per date and expiry: the settlement strike that minimizes the payout of open options.

    Above a strike, the payout's slope is the open interest of calls at or below it minus that of puts above it. The
    minimum is therefore at the first strike where cumulative call and put open interest reaches total put open
    interest. The comparison is exact for any finite open interest because the sums are computed per 32-bit digit.
    """
    expiry_keys = ("date", "underlying", "expires_at")
    latest_open_interest = F.round(F.max_by("openinterest_contracts", "hour")).alias(
        "interest"
    )
    positions = (
        current_quotes(history, finite("openinterest_contracts"))
        .filter("openinterest_contracts IS NOT NULL")
        .groupBy("date", "symbol")
        .agg(latest_open_interest)
        .filter("interest > 0")
    )
    chain_window = Window.partitionBy(*expiry_keys)
    slope = F.lit(0.0)
    for digit_index in reversed(range(_FLOAT_DIGITS)):
        digit = F.floor(F.col("interest") / _DIGIT_BASE**digit_index % _DIGIT_BASE)
        cumulative_sum = F.sum(F.when(is_call_or_put(), digit).otherwise(0)).over(
            chain_window.orderBy("strike")
        )
        slope = slope * _DIGIT_BASE + (
            cumulative_sum
            - F.sum(F.when(F.col("type") == PUT, digit).otherwise(0)).over(chain_window)
        )
    exercise_value = F.expr(
        f"CASE type WHEN '{CALL}' THEN pain_strike - strike WHEN '{PUT}' THEN strike - pain_strike END"
    )
    return (
        with_contract_terms(positions, listings)
        .withColumn("slope", slope)
        .withColumn(
            "pain_strike",
            F.min(F.expr("if(slope >= 0, strike, NULL)")).over(chain_window),
        )
        .groupBy(*expiry_keys, "pain_strike")
        .agg(
            F.sum(F.col("interest") * F.greatest(exercise_value, F.lit(0))).alias(
                "payout"
            ),
            F.count_distinct("strike").alias("strikes"),
        )
    )


def get_two_sided_quotes(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listed quotes where ``0 < bid <= ask``, adding the ``mid`` price."""
    return (
        _get_bid_ask_quotes(history, listings)
        .filter("0 < bid AND bid <= ask")
        .withColumn("mid", F.expr("(bid + ask) / 2"))
    )


def _get_bid_ask_quotes(history: DataFrame, listings: DataFrame) -> DataFrame:
    price_cols = finite("best_bid_price").alias("bid"), finite("best_ask_price").alias(
        "ask"
    )
    return get_listed_quotes(history, listings, *price_cols)
