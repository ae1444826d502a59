"""Binary quantization of unit vectors, with confidence bounds on inner products (Gao and Long, "RaBitQ", 2024).

Each vector is randomly rotated and quantized to its signs. Its correction factor is its inner product with the
normalized sign vector. The sign vector's inner product with a query vector, divided by that factor, is an unbiased
estimate of the true inner product. With stochastic rounding, the query vector needs only four bits per dimension.
"""

import math
from typing import NamedTuple

import numpy as np

WORD_BITS = 64
LEVELS = 15


class QuantizedVectors(NamedTuple):
    """Per-vector packed ``signs``, correction ``factor``, packed zero-centered 4-bit ``levels`` and ``step`` size."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray


def padded_length(dim: int) -> int:
    """Return the dimension after zero-padding to whole words, which gives short vectors enough bits for valid bounds."""
    return dim + -dim % WORD_BITS


def random_rotation(dim: int, seed: tuple[int, ...]) -> np.ndarray:
    """Sample a uniformly random orthonormal map from ``dim`` to ``padded_length(dim)`` dimensions."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_length(dim), dim))
    )
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray, dither: np.ndarray) -> QuantizedVectors:
    """Quantize rotated unit vectors. ``dither`` holds one uniform sample from [0, 1) per dimension."""
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    step = 2 * np.abs(rotated).max(axis=1) / LEVELS
    levels = (
        np.floor(rotated / step[:, None] + LEVELS / 2 + dither)
        .clip(0, LEVELS)
        .astype(np.uint8)
    )
    packed = levels[:, 0::2] << 4 | levels[:, 1::2]
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1),
        factor.astype(np.float32),
        packed,
        step.astype(np.float32),
    )


def estimate_inner_products(
    codes: QuantizedVectors, queries: QuantizedVectors
) -> np.ndarray:
    """Return unbiased pairwise inner product estimates from the signs of ``codes`` (rows) and levels of ``queries``."""
    signs = np.unpackbits(codes.signs, axis=1) * np.float32(2) - 1
    levels = np.stack([queries.levels >> 4, queries.levels & 15], axis=2).reshape(
        len(queries.levels), signs.shape[1]
    )
    dequantized = (levels - np.float32(LEVELS / 2)) * queries.step[:, None]
    return (signs / (codes.factor[:, None] * math.sqrt(signs.shape[1]))) @ dequantized.T


def may_reach_threshold(
    codes: QuantizedVectors, queries: QuantizedVectors, threshold: float, z_score: float
) -> np.ndarray:
    """Flag the inner products whose upper confidence bound (``z_score`` standard errors) is at least ``threshold``."""
    num_bits = 8 * codes.signs.shape[1]
    squared_factor = codes.factor[:, None] ** 2
    # Sign quantization error only affects the query component orthogonal to the encoded vector. For a pair at or
    # above the threshold, the norm of that component is at most sqrt(1 - threshold**2).
    sign_variance = (1 - squared_factor).clip(0) * (1 - threshold**2) / (num_bits - 1)
    rounding_variance = queries.step[None, :] ** 2 / 4
    return (
        estimate_inner_products(codes, queries)
        + z_score * np.sqrt((sign_variance + rounding_variance) / squared_factor)
        >= threshold
    )
