"""Enrich quotes with contract terms and underlying spot prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import (
    MICROS_PER_HOUR,
    first_hour_ending_at_or_after,
    to_epoch_hour,
    micros_since_hour_end,
)
from quotelake.functions.numbers import is_positive_finite
from quotelake.operators.asof import asof_join
from quotelake.operators.latest import current_quotes
from quotelake.schemas import QUOTE_KEY

CALL, PUT = "C", "P"

# Listed strikes have four decimal places.
STRIKE_SCALE = 10_000

# Grouping keys for an underlying in one hour, and for one of its expiries in that hour. After deduplication, each
# group has at most one row per listed contract, regardless of the size of the history.
MARKET_HOUR_KEYS = ("underlying", "date", "hour")
CHAIN_KEYS = (*MARKET_HOUR_KEYS, "expires_at")


def get_listed_quotes(
    history: DataFrame, listings: DataFrame, *cols: Column | str
) -> DataFrame:
    """Select ``cols`` from the current quotes of listed contracts and add the contract terms."""
    return with_contract_terms(current_quotes(history, *cols), listings)


def with_contract_terms(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``underlying``, ``type``, ``strike`` and ``expires_at`` by symbol, dropping unlisted symbols.

    Listings take precedence over the quote's own text fields. The listings table grows with the data, so Spark is left
    to choose the join strategy based on its size.
    """
    return df.join(
        listings.select("symbol", "underlying", "type", "strike", "expires_at"),
        "symbol",
    )


def with_spot(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``spot`` and ``spot_at`` from the underlying's latest valid tick at or before the end of each quote's hour."""
    prices = _get_latest_ticks(ticks, first_hour_ending_at_or_after("ticked_at"))
    return asof_join(
        quotes,
        prices.toDF("underlying", "hour_no", "spot", "spot_at"),
        "underlying",
        "hour_no",
    )


def is_call_or_put() -> Column:
    """Return whether a listed contract is a call or a put, the only types that can be priced."""
    return F.col("type").isin(CALL, PUT)


def scaled_strike() -> Column:
    """Return the listed strike as a fixed-point integer scaled by ``STRIKE_SCALE``."""
    return (F.col("strike") * STRIKE_SCALE).cast("long")


def strike_sort_key() -> Column:
    """Return a key that sorts the holder's most favorable strikes first: ascending for calls, descending for puts."""
    return F.when(F.col("type") == CALL, scaled_strike()).otherwise(-scaled_strike())


def hours_to_expiry() -> Column:
    """Return the fractional hours from the end of a quote's hour to its contract's expiry."""
    return micros_since_hour_end("expires_at", F.col("hour_no")) / MICROS_PER_HOUR


def get_priced_quotes(
    history: DataFrame, listings: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return each listed quote with its spot price, moneyness and time to expiry."""
    return with_spot(get_listed_quotes(history, listings), ticks).select(
        *QUOTE_KEY,
        "underlying",
        "spot",
        "spot_at",
        F.expr("strike / spot AS moneyness"),
        hours_to_expiry().alias("hours_to_expiry"),
    )


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute each underlying's hourly ``log_return`` where both that hour and the previous one have a close."""
    time_window = Window.partitionBy("underlying").orderBy("hour_no")
    closes = _get_latest_ticks(ticks, to_epoch_hour("ticked_at"))
    closes_with_lag = closes.withColumn(
        "previous", F.lag(F.struct("hour_no", "price")).over(time_window)
    )
    return closes_with_lag.filter("previous.hour_no = hour_no - 1").selectExpr(
        "underlying", "hour_no", "ln(price / previous.price) AS log_return"
    )


def _get_latest_ticks(ticks: DataFrame, epoch_hour: Column) -> DataFrame:
    return (
        ticks.filter(is_positive_finite("price"))
        .groupBy("underlying", epoch_hour.alias("hour_no"))
        .agg(
            F.max_by("price", F.struct("ticked_at", "tick_id")).alias("price"),
            F.max("ticked_at").alias("ticked_at"),
        )
    )
