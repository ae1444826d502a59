"""GARCH volatility forecasts from each underlying's hourly returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotelake.analytics.market import compute_hourly_returns
from quotelake.functions.clock import HOURS_PER_YEAR

MIN_RETURNS = 24
MAX_PERSISTENCE = 0.999

_GRID_STEPS = (0.05, 0.01, 0.002, 0.0004)
_FORECAST_SCHEMA = "underlying string, return_count long, alpha double, beta double, loss double, next_vol double"


def garch_forecasts(ticks: DataFrame) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting per underlying, and forecast the next hour's annualized volatility.

    Ticks are first aggregated to hourly returns, so a task processes at most 8,784 values per underlying and year.
    """
    return (
        compute_hourly_returns(ticks)
        .groupBy("underlying")
        .applyInPandas(_fit_garch, _FORECAST_SCHEMA)
    )


def _fit_garch(returns: pd.DataFrame) -> pd.DataFrame:
    """Fit alpha and beta with a coarse-to-fine grid search over all admissible values."""
    squared_returns = returns.sort_values("hour_no")["log_return"].to_numpy() ** 2
    if len(squared_returns) < MIN_RETURNS or not squared_returns.any():
        return pd.DataFrame()
    alpha = beta = 0.5
    for step in _GRID_STEPS:
        offsets = step * np.arange(-10, 11)
        alphas, betas = (
            np.maximum(grid.ravel(), 0)
            for grid in np.meshgrid(alpha + offsets, beta + offsets)
        )
        admissible = alphas + betas <= MAX_PERSISTENCE
        alphas = alphas[admissible]
        betas = betas[admissible]
        losses, next_variances = _run_garch_filter(squared_returns, alphas, betas)
        best_idx = losses.argmin()
        alpha, beta = alphas[best_idx], betas[best_idx]
    forecast = np.sqrt(HOURS_PER_YEAR * next_variances[best_idx])
    return pd.DataFrame(
        [
            (
                returns["underlying"].iloc[0],
                len(squared_returns),
                alpha,
                beta,
                losses[best_idx],
                forecast,
            )
        ]
    )


def _run_garch_filter(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean Gaussian loss and one-step-ahead variance, vectorized over parameter pairs."""
    omega = squared_returns.mean() * (1 - alphas - betas)
    variance = np.full(len(alphas), squared_returns.mean())
    loss = np.zeros(len(alphas))
    for squared_return in squared_returns:
        loss += np.log(variance) + squared_return / variance
        variance = omega + alphas * squared_return + betas * variance
    return loss / len(squared_returns), variance
