"""Pearson correlations between many time series, without materializing a row for every pair.

The series are hash-partitioned into blocks. Each pair of blocks forms one tile of the correlation matrix, which a
single task computes with a few matrix products and reduces to the result the caller needs. A task holds only two
blocks in memory, regardless of the total number of series.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ranks import top_n_per_group
from quotelake.session import materialize

# Blocks are as large as task memory allows, because every series is replicated once per block.
VALUES_PER_BLOCK = 4_000_000
MAX_SERIES_PER_BLOCK = 1536

# Round correlations so that ties do not depend on each tile's floating-point summation order.
_ROUNDING_DIGITS = 12
# A variance below this fraction of the sum of squares indicates catastrophic cancellation and is recomputed directly.
_CANCELLATION_THRESHOLD = 1e-3


class Tile(NamedTuple):
    """Correlations between the series named in ``rows`` and those in ``columns``; NaN where undefined."""

    rows: np.ndarray
    columns: np.ndarray
    correlation: np.ndarray
    common: np.ndarray


def pack_series(
    points_df: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Materialize one row per series with its ``name``, ``times`` and ``values``. Times must be unique per key."""
    packed_df = points_df.groupBy(F.col(key_col).alias("name")).agg(
        F.collect_list(F.struct(time_col, value_col)).alias("points")
    )
    return materialize(
        packed_df.selectExpr(
            "name", f"points.{time_col} AS times", f"points.{value_col} AS values"
        ),
        "series",
    )


def top_correlated_peers(
    series_df: DataFrame, n: int, min_overlap: int, block_size: int | None = None
) -> DataFrame:
    """Return the ``n`` peers with the highest correlation for each packed series, breaking ties by peer name."""

    def top_peers_per_row(tile: Tile) -> pd.DataFrame:
        columns = np.argsort(-tile.correlation, axis=1, kind="stable")[:, :n]
        rows = np.repeat(np.arange(len(tile.rows)), columns.shape[1])
        columns = columns.ravel()
        stats = {
            "correlation": tile.correlation[rows, columns],
            "common": tile.common[rows, columns].astype("int64"),
        }
        return pd.DataFrame(
            {"name": tile.rows[rows], "peer": tile.columns[columns], **stats}
        ).dropna()

    def select_candidates(tile: Tile) -> pd.DataFrame:
        transposed = Tile(tile.columns, tile.rows, tile.correlation.T, tile.common.T)
        return pd.concat(
            map(
                top_peers_per_row,
                [tile] if tile.rows[0] == tile.columns[0] else [tile, transposed],
            )
        )

    schema = "name string, peer string, correlation double, common long"
    peers_df = _map_tiles(series_df, select_candidates, schema, min_overlap, block_size)
    return top_n_per_group(peers_df, ["name"], [F.desc("correlation"), "peer"], n)


def correlation_edges(
    series_df: DataFrame,
    threshold: float,
    min_overlap: int,
    block_size: int | None = None,
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) spanning the components formed by correlations of ``threshold`` or more.

    Each tile emits at most one edge per series, to the first name in its local connected component, so dense
    clusters produce few edges.
    """

    def build_spanning_edges(tile: Tile) -> pd.DataFrame:
        names, node_ids = np.unique(
            np.concatenate([tile.rows, tile.columns]), return_inverse=True
        )
        rows, columns = np.nonzero(tile.correlation >= threshold)
        endpoints = node_ids[rows], node_ids[len(tile.rows) + columns]
        labels = np.arange(len(names))
        while (labels[endpoints[0]] != labels[endpoints[1]]).any():
            min_labels = np.minimum(labels[endpoints[0]], labels[endpoints[1]])
            for endpoint in endpoints:
                np.minimum.at(labels, endpoint, min_labels)
            labels = labels[labels]
        return pd.DataFrame({"node": names, "neighbour": names[labels]})[
            labels != np.arange(len(names))
        ]

    return _map_tiles(
        series_df,
        build_spanning_edges,
        "node string, neighbour string",
        min_overlap,
        block_size,
    )


def _map_tiles(
    series_df: DataFrame,
    reduce_tile: Callable[[Tile], pd.DataFrame],
    schema: str,
    min_overlap: int,
    block_size: int | None,
) -> DataFrame:
    num_series, max_length = series_df.agg(F.count("*"), F.max(F.size("times"))).first()
    block_size = block_size or min(
        MAX_SERIES_PER_BLOCK, VALUES_PER_BLOCK // (max_length or 1) + 1
    )
    num_blocks = max(1, math.ceil(num_series / block_size))

    def process_tile(key: tuple, series_pdf: pd.DataFrame) -> pd.DataFrame:
        series_pdf = series_pdf.sort_values("name")
        row_mask, column_mask = (
            (series_pdf["block"] == block).to_numpy() for block in key
        )
        if not (row_mask.any() and column_mask.any()):
            return pd.DataFrame()
        names = series_pdf["name"].to_numpy()
        matrix = _to_dense_matrix(series_pdf)
        correlation, overlap = _correlate(
            matrix[row_mask], matrix[column_mask], min_overlap
        )
        if key[0] == key[1]:
            np.fill_diagonal(correlation, np.nan)
        return reduce_tile(
            Tile(names[row_mask], names[column_mask], correlation, overlap)
        )

    return (
        series_df.where(F.size("times") >= min_overlap)
        .withColumn("block", F.pmod(F.xxhash64("name"), F.lit(num_blocks)).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "row_block": F.least("block", "partner"),
                "column_block": F.greatest("block", "partner"),
            }
        )
        .groupBy("row_block", "column_block")
        .applyInPandas(process_tile, schema)
    )


def _to_dense_matrix(series_pdf: pd.DataFrame) -> np.ndarray:
    times, time_indices = np.unique(
        np.concatenate(list(series_pdf["times"])), return_inverse=True
    )
    matrix = np.full((len(series_pdf), len(times)), np.nan)
    series_indices = np.repeat(np.arange(len(series_pdf)), series_pdf["times"].map(len))
    matrix[series_indices, time_indices] = np.concatenate(list(series_pdf["values"]))
    return matrix


def _correlate(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    has_x, has_y = (1.0 - np.isnan(side) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    overlap = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(invalid="ignore", divide="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    is_valid = (overlap >= min_overlap) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~is_valid] = np.nan
    is_unstable = is_valid & (
        (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x)
        | (sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    rows, columns = np.nonzero(is_unstable)
    for chunk in np.array_split(
        np.arange(len(rows)), len(rows) * left.shape[1] // VALUES_PER_BLOCK + 1
    ):
        correlation[rows[chunk], columns[chunk]] = _correlate_pairs(
            left[rows[chunk]], right[columns[chunk]]
        )
    return correlation.round(_ROUNDING_DIGITS), overlap


def _correlate_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise correlations, centring each series on its mean over the overlapping times only."""
    pairs = np.where(np.isnan(left + right), np.nan, [left, right])
    has_variance = (np.nanmax(pairs, axis=2) > np.nanmin(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    norm_product = np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return np.divide(
        np.vecdot(x, y), norm_product, out=np.full(len(x), np.nan), where=has_variance
    )
