"""The gap-weighted subsequence kernel between words (Lodhi et al., "Text Classification using String Kernels", 2002).

Word similarity is measured by shared character subsequences. An occurrence's weight decays with each character it
skips, so a word with inserted characters remains similar to the original.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np

SUBSEQUENCE_LENGTH = 3
MAX_SKIPPED_CHARS = 3
DECAY = 0.6
DEGREE = 3
START, STOP = "^^", "$"
FEATURE_BITS = 22
WORDS_PER_BATCH = 128


class LandmarkKernel:
    """The normalised kernel, raised to ``DEGREE``, between input words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self._count = len(landmarks)
        landmark_indices, features, weights = extract_subsequence_features(landmarks)
        feature_order = np.argsort(features, kind="stable")
        self._owners = landmark_indices[feature_order]
        self._weights = weights[feature_order]
        posting_counts = np.bincount(features, minlength=1 << FEATURE_BITS)
        self._starts = np.cumulative_sum(
            posting_counts, dtype=np.int32, include_initial=True
        )

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        rows, features, weights = extract_subsequence_features(words)
        starts = self._starts[features]
        counts = self._starts[features + 1] - starts
        postings = np.arange(counts.sum()) + np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        )
        flat_indices = np.repeat(rows * self._count, counts) + self._owners[postings]
        products = np.bincount(
            flat_indices,
            np.repeat(weights, counts) * self._weights[postings],
            len(words) * self._count,
        )
        return math.prod(
            [products.astype(np.float32).reshape(len(words), self._count)] * DEGREE
        )

    def weighted(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by ``coefficients``, in batches to limit memory use.

        With double-precision coefficients, a word's rounded result is independent of the other words in its batch.
        """
        sums = np.zeros((len(words), *coefficients.shape[1:]), np.float32)
        length_order = np.argsort([len(word) for word in words], kind="stable")
        for start in range(0, len(words), WORDS_PER_BATCH):
            rows = length_order[start : start + WORDS_PER_BATCH]
            sums[rows] = self([words[row] for row in rows]) @ coefficients
        return sums


def extract_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalised feature vectors as arrays of word index, subsequence hash and weight."""
    padded_words = [START + word + STOP for word in words]
    lengths = np.array([len(word) for word in padded_words], np.intp)
    code_points = np.frombuffer("".join(padded_words).encode("utf-32-le"), "<u4")
    starts = np.cumsum(lengths) - lengths
    chunks = [np.empty(0, np.int64)]
    for length in np.unique(lengths[lengths >= SUBSEQUENCE_LENGTH]).tolist():
        rows = np.flatnonzero(lengths == length)
        char_matrix = code_points[starts[rows, None] + np.arange(length)]
        positions, skip_counts = _subsequence_positions(length)
        hashes = np.zeros((len(rows), len(skip_counts)), np.uint32)
        for position in positions:
            hashes = ((hashes ^ hashes >> 15) + char_matrix[:, position]) * np.uint32(
                0x9E3779B1
            )
        # Sorting groups the occurrences of each subsequence; the low byte stores each occurrence's skip count.
        chunks.append(
            (
                rows[:, None] << 32
                | np.sort(hashes >> (32 - FEATURE_BITS) << 8 | skip_counts)
            ).ravel()
        )
    occurrences = np.concatenate(chunks)
    group_starts = np.flatnonzero(np.diff(occurrences >> 8, prepend=-1))
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED_CHARS + 1))[occurrences & 255], group_starts
    )
    rows = occurrences[group_starts] >> 32
    features = occurrences[group_starts] >> 8 & (1 << FEATURE_BITS) - 1
    return rows, features, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _subsequence_positions(word_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and skip counts of all ``SUBSEQUENCE_LENGTH`` subsequences within ``MAX_SKIPPED_CHARS``."""
    offsets = np.array(
        [
            (0, *rest)
            for rest in combinations(
                range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED_CHARS), SUBSEQUENCE_LENGTH - 1
            )
        ]
    )
    positions = (np.arange(word_length)[:, None, None] + offsets).reshape(
        -1, SUBSEQUENCE_LENGTH
    )
    positions = positions[positions[:, -1] < word_length].T
    return positions, (positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH).astype(
        np.uint32
    )
