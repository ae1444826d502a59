"""Black-Scholes pricing of European options with no interest or dividends, vectorized over Arrow batches.

By put-call parity, a call and a put with the same strike have equal time value, so only intrinsic value needs the type.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_VOLATILITY, MAX_VOLATILITY = 0.01, 10.0

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100

# Hart's rational approximation of the normal tail ("Computer Approximations", 1968), highest power first.
_TAIL_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def intrinsic_value(is_call: Column, spot: Column, strike: Column) -> Column:
    """Return an option's payoff if it expired at ``spot``."""
    return F.greatest(
        F.when(is_call, spot - strike).otherwise(strike - spot), F.lit(0.0)
    )


def time_value(
    spot: Column, strike: Column, years: Column, volatility: Column
) -> Column:
    """Return an option's Black-Scholes price minus its intrinsic value."""
    return _apply_vectorized(_time_value, spot, strike, years, volatility)


def implied_volatility(
    spot: Column, strike: Column, years: Column, target_time_value: Column
) -> Column:
    """Solve for the volatility that yields the target time value, or null if there is no solution within bounds."""
    return _apply_vectorized(
        _solve_implied_volatility, spot, strike, years, target_time_value
    )


def _apply_vectorized(func, *columns: Column) -> Column:
    @F.pandas_udf("double")
    def evaluate(*batches: pd.Series) -> pd.Series:
        with np.errstate(all="ignore"):
            return pd.Series(func(*(batch.to_numpy() for batch in batches)))

    return evaluate(*(column.cast("double") for column in columns))


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    abs_x = np.minimum(np.abs(x), 40)
    tail = (
        np.exp(-(abs_x**2) / 2)
        * np.polyval(_TAIL_NUMERATOR, abs_x)
        / np.polyval(_TAIL_DENOMINATOR, abs_x)
    )
    return np.where(x > 0, 1 - tail, tail)


def _d1(spot: np.ndarray, strike: np.ndarray, std_dev: np.ndarray) -> np.ndarray:
    return std_dev / 2 - np.abs(np.log(spot / strike)) / std_dev


def _time_value(
    spot: np.ndarray, strike: np.ndarray, years: np.ndarray, volatility: np.ndarray
) -> np.ndarray:
    std_dev = volatility * np.sqrt(years)
    d1 = _d1(spot, strike, std_dev)
    value = np.minimum(spot, strike) * _normal_cdf(d1) - np.maximum(
        spot, strike
    ) * _normal_cdf(d1 - std_dev)
    return np.maximum(value, 0)


def _solve_implied_volatility(
    spot: np.ndarray, strike: np.ndarray, years: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Apply Newton's method to the log price, falling back to bisection whenever a step leaves the bracket."""
    low = np.full(len(spot), MIN_VOLATILITY)
    high = np.full(len(spot), MAX_VOLATILITY)
    is_bracketed = (_time_value(spot, strike, years, low) <= wanted) & (
        wanted <= _time_value(spot, strike, years, high)
    )
    result = np.where(is_bracketed, 1.0, np.nan)
    active = np.flatnonzero(is_bracketed)
    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        s = spot[active]
        k = strike[active]
        t = years[active]
        guess = result[active]
        value = _time_value(s, k, t, guess)
        vega = (
            np.minimum(s, k)
            * np.sqrt(t / (2 * np.pi))
            * np.exp(-(_d1(s, k, guess * np.sqrt(t)) ** 2) / 2)
        )
        too_high = value > wanted[active]
        low[active], high[active] = np.where(too_high, low[active], guess), np.where(
            too_high, guess, high[active]
        )
        newton = guess - np.log(value / wanted[active]) * value / vega
        result[active] = np.where(
            (low[active] <= newton) & (newton <= high[active]),
            newton,
            (low[active] + high[active]) / 2,
        )
        active = active[np.abs(result[active] - guess) > _TOLERANCE]
    return result
