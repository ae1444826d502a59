"""Arbitrage-free volatility surfaces per underlying and hour, used to price unquoted contracts.

Uses the SSVI parameterization of Gatheral and Jacquier ("Arbitrage-free SVI volatility surfaces", 2014). For an
expiry with at-the-money total variance theta, the total variance at log-moneyness k is

    theta / 2 * (1 + rho * z + sqrt((z + rho)^2 + 1 - rho^2)),  where z = eta * k / sqrt(theta * (1 + theta)).

There is no butterfly or calendar arbitrage if eta^2 * (1 + |rho|) <= 4 and theta is non-decreasing in maturity.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.market import (
    CALL,
    MARKET_HOUR_KEYS,
    hours_to_expiry,
    is_call_or_put,
    get_listed_quotes,
    with_spot,
)
from quotelake.functions.clock import (
    HOURS_PER_YEAR,
    first_hour_ending_at_or_after,
    to_epoch_hour,
)
from quotelake.functions.numbers import finite, interpolate
from quotelake.functions.pricing import intrinsic_value, time_value
from quotelake.operators.latest import current_quotes
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import QUOTE_KEY

_CELL_SIZE = 0.02
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_RHO = 0.99
# Log-variance residual at which a mark's weight is halved. Spikes get a near-zero weight.
_HALF_WEIGHT_RESIDUAL = 0.1
# The shape regression divides by a mark's variance, which downweighting cannot offset beyond this residual.
_OUTLIER_THRESHOLD = 3.0

_FIT_SCHEMA = "struct<rho: double, eta: double, term: array<struct<x: double, y: double>>, outliers: long, converged: boolean>"


def fit_surfaces(
    history: DataFrame, listings: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Fit a surface per underlying and hour, returning ``spot``, ``rho``, ``eta`` and the ``term`` structure.

    ``term`` holds (x = years, y = theta) points. All positive marks are used as input, and ``outliers`` counts those
    excluded from the shape regression. A surface is refined until it has ``converged`` or reaches the iteration
    limit, and is arbitrage-free in either case.

    Marks are first binned by moneyness and volatility and averaged into weighted points, so a surface's input size
    does not grow with the number of strikes. All surfaces in an Arrow batch are then fitted together.
    """
    marks = get_listed_quotes(history, listings, finite("mark_iv")).withColumn(
        "years", hours_to_expiry() / HOURS_PER_YEAR
    )
    bin_keys = F.expr(f"floor(k / sqrt(years) / {_CELL_SIZE})"), F.expr(
        f"floor(ln(mark_iv) / {_CELL_SIZE})"
    )
    return (
        with_spot(marks.where("mark_iv > 0 AND strike > 0 AND years > 0"), ticks)
        .where("spot IS NOT NULL")
        .withColumn("k", F.expr("ln(strike) - ln(spot)"))
        .groupBy(*MARKET_HOUR_KEYS, "hour_no", "spot", "years", *bin_keys)
        .agg(
            F.expr(
                "struct(years, avg(k), avg(mark_iv * mark_iv * years), count(*)) AS point"
            )
        )
        .groupBy(*MARKET_HOUR_KEYS, "hour_no", "spot")
        .agg(F.sort_array(F.collect_list("point")).alias("marks"))
        .withColumn("fit", F.arrow_udf(_fit_surface_batch, _FIT_SCHEMA)("marks"))
        .select(*MARKET_HOUR_KEYS, "hour_no", "spot", "fit.*")
    )


def value_contracts(surfaces: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute ``model_iv`` and ``model_price`` for every contract that is open at the end of a surface's hour.

    Theta is interpolated between fitted expiries. Outside that range, at-the-money volatility is extrapolated flat.
    """
    hour_ranges = surfaces.groupBy("underlying").agg(
        F.min("hour_no").alias("since"), F.max("hour_no").alias("until")
    )
    first_hour = F.greatest("since", to_epoch_hour("listed_at"))
    last_hour = F.least("until", first_hour_ending_at_or_after("expires_at") - 1)
    contract_hours = (
        SaltedFacts(
            listings.where(is_call_or_put() & (F.col("strike") > 0)),
            ["underlying"],
            "symbol",
        )
        .join(hour_ranges)
        .where(first_hour <= last_hour)
        .repartition("symbol")
        .withColumn("hour_no", F.explode(F.sequence(first_hour, last_hour)))
        .repartition("underlying", "hour_no")
    )
    spot = F.col("spot")
    strike = F.col("strike")
    years = F.col("years")
    extrapolated_theta = F.expr(
        "years * coalesce(below.y / below.x, above.y / above.x)"
    )
    price = intrinsic_value(F.col("type") == CALL, spot, strike) + time_value(
        spot, strike, years, F.col("model_iv")
    )
    return (
        contract_hours.join(surfaces, ["underlying", "hour_no"])
        .withColumn("years", hours_to_expiry() / HOURS_PER_YEAR)
        .withColumn(
            "below", F.expr("array_max(filter(term, point -> point.x <= years))")
        )
        .withColumn(
            "above", F.expr("array_min(filter(term, point -> point.x >= years))")
        )
        .withColumn(
            "theta",
            F.coalesce(
                interpolate(F.col("below"), F.col("above"), years), extrapolated_theta
            ),
        )
        .withColumn("z", F.expr("eta * ln(strike / spot) / sqrt(theta * (1 + theta))"))
        .withColumn(
            "model_iv",
            F.expr(
                "sqrt(theta / 2 * (1 + rho * z + sqrt(z * z + 2 * rho * z + 1)) / years)"
            ),
        )
        .withColumn("model_price", price)
        .select(
            *QUOTE_KEY,
            "underlying",
            "type",
            "strike",
            "expires_at",
            "spot",
            "model_iv",
            "model_price",
        )
    )


def with_marks(valuations: DataFrame, history: DataFrame) -> DataFrame:
    """Left join the exchange's ``mark_iv`` onto the valuations. It is null for contracts without a valid quote."""
    marks = (
        current_quotes(history, finite("mark_iv")).where("mark_iv > 0").drop("hour_no")
    )
    return valuations.join(marks, list(QUOTE_KEY), "left")


def _fit_surface_batch(surfaces: pa.Array) -> pa.Array:
    """Alternately fit each expiry's theta and each surface's shape by iteratively reweighted least squares."""
    years, k, variance, mark_counts = (
        field.to_numpy() for field in surfaces.flatten().flatten()
    )
    surface_idx = np.repeat(
        np.arange(len(surfaces)), surfaces.value_lengths().to_numpy()
    )
    is_new_expiry = (np.diff(surface_idx, prepend=-1) != 0) | (
        np.diff(years, prepend=0) != 0
    )
    expiry_idx = np.cumsum(is_new_expiry) - 1
    theta = pd.Series(variance).groupby(expiry_idx).median().to_numpy()
    expiry_to_surface = surface_idx[is_new_expiry]
    rho = np.zeros(len(surfaces))
    eta = np.zeros(len(surfaces))
    unconverged = np.ones(len(surfaces), bool)
    residual = np.log(variance / theta[expiry_idx])
    for _ in range(_MAX_ITERATIONS):
        weight = mark_counts / (
            1 + np.square(np.square(residual / _HALF_WEIGHT_RESIDUAL))
        )
        # Freeze converged surfaces so their results do not depend on the other surfaces in the batch.
        theta = theta * np.exp(
            unconverged[expiry_to_surface]
            * np.bincount(expiry_idx, weight * residual)
            / np.bincount(expiry_idx, weight)
        )
        scaled_k = k / np.sqrt(theta * (1 + theta))[expiry_idx]
        fit_mask = unconverged[surface_idx] & (np.abs(residual) <= _OUTLIER_THRESHOLD)
        shape_params = _fit_shape(
            surface_idx,
            scaled_k,
            np.where(fit_mask, variance / theta[expiry_idx], 1),
            weight * fit_mask,
        )
        rho, eta = np.where(unconverged, shape_params, (rho, eta))
        z = eta[surface_idx] * scaled_k
        skew = rho[surface_idx]
        smile = (1 + skew * z + np.sqrt(z * z + 2 * skew * z + 1)) / 2
        prev_residual = residual
        residual = np.log(variance / (theta[expiry_idx] * smile))
        unconverged = (
            np.bincount(
                surface_idx, np.abs(residual - prev_residual) > _CONVERGENCE_TOLERANCE
            )
            > 0
        )
        if not unconverged.any():
            break

    outlier_counts = np.bincount(
        surface_idx, mark_counts * (np.abs(residual) > _OUTLIER_THRESHOLD)
    ).astype(np.int64)
    monotonic_theta = pd.Series(theta).groupby(expiry_to_surface).cummax().to_numpy()
    points = pa.StructArray.from_arrays(
        [years[is_new_expiry], monotonic_theta], ["x", "y"]
    )
    term_structures = pa.ListArray.from_arrays(
        np.searchsorted(expiry_to_surface, np.arange(len(surfaces) + 1)), points
    )
    fields = {
        "rho": rho,
        "eta": eta,
        "term": term_structures,
        "outliers": outlier_counts,
        "converged": ~unconverged,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _fit_shape(
    surface_idx: np.ndarray, s: np.ndarray, u: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate rho and eta per surface from each mark's scaled moneyness s and its ratio u of total variance to theta.

    Squaring to remove the root gives the linear regression u - 1 = a*s + b*s*s/u, with a = rho*eta, 4b = eta^2 - a^2.
    """
    terms = s / u, s * s / (u * u), 1 - 1 / u
    normal_equations = np.array(
        [[np.bincount(surface_idx, weight * x * y) for x in terms[:2]] for y in terms]
    ).T
    a, b = (
        np.linalg.pinv(normal_equations[:, :, :2], rcond=1e-9, hermitian=True)
        @ normal_equations[:, :, 2:]
    )[:, :, 0].T
    eta = np.sqrt(a * a + 4 * np.maximum(b, 0))
    rho = np.clip(
        np.divide(a, eta, out=np.zeros_like(a), where=eta > 0), -_MAX_RHO, _MAX_RHO
    )
    return rho, np.minimum(eta, 2 / np.sqrt(1 + np.abs(rho)))
