"""Implied volatility from order book mid prices, used to cross-check the exchange's marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.chains import get_two_sided_quotes
from quotelake.analytics.market import CALL, hours_to_expiry, is_call_or_put, with_spot
from quotelake.functions.clock import HOURS_PER_YEAR
from quotelake.functions.pricing import intrinsic_value, implied_volatility
from quotelake.schemas import QUOTE_KEY

# Minimum time value as a fraction of spot. Below this, price rounding dominates the implied volatility.
MIN_TIME_VALUE = 0.00001


def mid_volatilities(
    history: DataFrame, listings: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute the mid-price implied volatility ``mid_iv`` for each two-sided quote of an unexpired contract."""
    quotes = get_two_sided_quotes(history, listings).filter(
        is_call_or_put() & (F.col("strike") > 0) & (hours_to_expiry() > 0)
    )
    spot, strike = F.col("spot"), F.col("strike")
    time_value = F.col("mid") - intrinsic_value(F.col("type") == CALL, spot, strike)
    valid_time_value = F.when(time_value >= MIN_TIME_VALUE * spot, time_value)
    mid_iv = implied_volatility(
        spot, strike, hours_to_expiry() / HOURS_PER_YEAR, valid_time_value
    )
    return (
        with_spot(quotes, ticks)
        .filter(spot.isNotNull())
        .select(*QUOTE_KEY, "spot", "mid", mid_iv.alias("mid_iv"))
    )
