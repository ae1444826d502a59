"""Isotonic regression to repair mark prices that are not monotonic in strike."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.market import (
    CHAIN_KEYS,
    is_call_or_put,
    get_listed_quotes,
    strike_sort_key,
)
from quotelake.functions.numbers import finite


def repair_prices(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Fit prices to the marks by least squares so that calls are non-increasing and puts non-decreasing in strike.

    A curve holds the calls or the puts of one expiry in one hour, so it has at most one point per listed strike.
    """
    marks = get_listed_quotes(history, listings, finite("mark_price")).filter(
        is_call_or_put() & (F.col("mark_price") >= 0)
    )
    points = F.sort_array(
        F.collect_list(F.struct(strike_sort_key(), "symbol", "mark_price"))
    )
    return (
        marks.groupBy(*CHAIN_KEYS, "type")
        .agg(points.alias("points"))
        .select("date", "hour", "points.symbol", "points.mark_price")
        .withColumn(
            "repaired_price", F.arrow_udf(never_rising, "array<double>")("mark_price")
        )
        .select(
            "date",
            "hour",
            F.inline(F.arrays_zip("symbol", "mark_price", "repaired_price")),
        )
    )


def never_rising(curves: pa.Array) -> pa.Array:
    """Fit a non-increasing isotonic regression to each curve. Most are already monotonic and are copied unchanged."""
    prices = curves.flatten().to_numpy().copy()
    offsets = curves.offsets.to_numpy() - curves.offsets[0].as_py()
    curve_ids = np.repeat(np.arange(len(curves)), np.diff(offsets))
    for curve_id in np.unique(
        curve_ids[1:][(np.diff(prices) > 0) & (np.diff(curve_ids) == 0)]
    ):
        curve_slice = slice(offsets[curve_id], offsets[curve_id + 1])
        prices[curve_slice] = _pool_adjacent_violators(prices[curve_slice].tolist())
    return pa.ListArray.from_arrays(offsets, prices)


def _pool_adjacent_violators(prices: list[float]) -> np.ndarray:
    totals, sizes = [], []
    for total in prices:
        size = 1
        while totals and totals[-1] / sizes[-1] < total / size:
            total = total + totals.pop()
            size = size + sizes.pop()
        totals.append(total)
        sizes.append(size)
    return np.repeat(np.divide(totals, sizes), sizes)
