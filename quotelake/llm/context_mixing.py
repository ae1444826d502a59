"""A byte-level language model using online logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Text is ASCII-lowercased, and each bit is predicted from the preceding 2, 3 and 5 bytes using exact counts over all
training texts. A mixer computes a weighted sum of the predicted log odds, with weights gated by bit position and by the
number of frequent contexts. A final refiner stage calibrates the result based on its confidence. The mixer and refiner
are updated online after each block of bytes. They are reset for every document, so scores do not depend on partitioning.

The model is a Spark table with one row per context and nibble, which predicts the four bits of that nibble. Each key
encodes its order and context in full, so keys never collide. An n-gram is a context plus the byte that follows it.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import slice_by_bytes

ORDERS = (2, 3, 5)
HISTORY_BYTES = max(ORDERS)
NUM_GATES = len(ORDERS) + 1
# Sentinel bytes that never occur in UTF-8: PADDING precedes each text, and END is predicted as the end-of-text marker.
PADDING, END = b"\xfe", b"\xff"

ORDER_SHIFT = 8 * (HISTORY_BYTES + 1)
COUNT_CHUNK_BYTES = 1 << 20
GRAMS_PER_FLUSH = 1_500_000
PSEUDO_COUNT = 0.3
FREQUENT_CONTEXT_THRESHOLD = 12
LOG_ODDS_SCALE = 12

BLOCK_SIZE = 256
NUM_LANES = 40
MIXER_LEARNING_RATE = 0.003
REFINER_LEARNING_RATE = 0.0005
MAX_GRADIENT_STEP = 0.1
UNCERTAIN_LOG_ODDS = 2
MAX_LOG_ODDS = 15

# Per nibble and bit: the offset in a row of the log odds of a 1 given the preceding bits, and the sign for this bit.
_NODES = (16 + np.arange(16)[:, None]) >> np.arange(4, 0, -1)
_SIGNS = (2 * (np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1) - 1).astype(np.int8)


class ContextOddsTable:
    """In-memory lookup table for a subset of model rows. Missing contexts have zero log odds and count as infrequent."""

    def __init__(self, rows: pa.Table):
        rows = rows.select(["key", "odds"]).sort_by("key")
        odds = pa.concat_arrays(
            [
                *rows["odds"].cast(pa.binary(16)).chunks,
                pa.array([bytes(16)], pa.binary(16)),
            ]
        )
        self._keys = np.append(rows["key"].to_numpy(), np.iinfo(np.int64).max)
        self._odds = np.frombuffer(odds.buffers()[1], np.int8)

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log odds of the last eight bits of each n-gram. The n-grams must be tagged with their order."""
        nibble_odds = []
        for keys, nibble in _split_nibbles(ngrams):
            rows = np.searchsorted(self._keys, keys)
            rows[self._keys[rows] != keys] = len(self._keys) - 1
            nibble_odds.append(
                self._odds.take(16 * rows[:, None] + _NODES.take(nibble, axis=0))
                * _SIGNS.take(nibble, axis=0)
            )
        return np.hstack(nibble_odds)

    def lacking(self, keys: np.ndarray) -> np.ndarray:
        """Return the keys that are missing from this table."""
        return keys[self._keys[np.searchsorted(self._keys, keys)] != keys]


def compute_code_lengths(
    model: Sequence[ContextOddsTable], texts: list[bytes]
) -> np.ndarray:
    """Return each text's code length in bits, including its end marker, under a model split into disjoint tables.

    Texts of similar length are batched and processed in lockstep.
    """
    lookup_odds = _build_odds_lookup(model, _distinct_ngrams(texts))
    code_lengths = np.zeros(len(texts))
    for rows in batched(
        sorted(range(len(texts)), key=lambda row: -len(texts[row])), NUM_LANES
    ):
        code_lengths[list(rows)] = _mix_predictions(
            lookup_odds, [_pad_text(texts[row]) for row in rows]
        )
    return code_lengths


def find_missing_keys(odds_table: ContextOddsTable, texts: list[bytes]) -> np.ndarray:
    """Return the distinct model keys that are needed to score the texts but missing from ``odds_table``."""
    ngrams = _distinct_ngrams(texts)
    tagged_ngrams = np.concatenate(
        [_sorted_unique(_truncate_to_order(ngrams, order)) for order in ORDERS]
    )
    return np.concatenate(
        [
            odds_table.lacking(_sorted_unique(keys))
            for keys, _ in _split_nibbles(tagged_ngrams)
        ]
    )


def train_context_model(texts_df: DataFrame) -> DataFrame:
    """Count all contexts in a single text column and return model rows of ``key``, ``count`` and 16-byte ``odds``.

    Each task pre-aggregates its n-gram counts. These are then shuffled, sorted by context and summed in a streaming pass.
    """
    partial_counts_df = texts_df.mapInArrow(_count_ngrams, "gram long, count long")
    sorted_counts_df = partial_counts_df.repartition(
        F.shiftright("gram", 8)
    ).sortWithinPartitions("gram")
    return sorted_counts_df.mapInArrow(
        _aggregate_ngram_counts, "key long, count long, odds binary"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_counts() -> Iterator[pa.RecordBatch]:
        ngrams, counts = _merge_counts(partial_counts)
        for order in ORDERS:
            yield pa.record_batch(
                list(_merge_counts([(_truncate_to_order(ngrams, order), counts)])),
                ["gram", "count"],
            )

    partial_counts = []
    for batch in batches:
        for rows in slice_by_bytes(batch[0]):
            for ngrams in _iter_ngram_chunks(
                batch[0][rows].cast(pa.binary()).to_pylist()
            ):
                partial_counts.append(np.unique(ngrams, return_counts=True))
                if (
                    sum(len(counts) for _, counts in partial_counts[1:])
                    > GRAMS_PER_FLUSH // 2
                ):
                    partial_counts = [_merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > GRAMS_PER_FLUSH:
                    yield from flush_counts()
                    partial_counts = []
    if partial_counts:
        yield from flush_counts()


def _aggregate_ngram_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ngrams = counts = np.zeros(0, np.int64)
    for batch in batches:
        ngrams, counts = _merge_counts(
            [(ngrams, counts), (batch["gram"].to_numpy(), batch["count"].to_numpy())]
        )
        # Keep the last context buffered, since it may continue in the next batch.
        if num_complete := np.searchsorted(ngrams, ngrams[-1] >> 8 << 8):
            yield from _build_model_rows(ngrams[:num_complete], counts[:num_complete])
            ngrams = ngrams[num_complete:]
            counts = counts[num_complete:]
    if len(ngrams):
        yield from _build_model_rows(ngrams, counts)


def _build_model_rows(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for keys, nibble in _split_nibbles(ngrams):
        is_first = _first_occurrence_mask(keys)
        histogram = np.bincount(
            16 * (np.cumsum(is_first) - 1) + nibble, counts, 16 * is_first.sum()
        ).reshape(-1, 16)
        odds = pa.Array.from_buffers(
            pa.binary(16),
            len(histogram),
            [None, pa.py_buffer(_compute_bit_log_odds(histogram).tobytes())],
        )
        totals = histogram.sum(axis=1).astype(np.int64)
        yield pa.record_batch(
            {"key": keys[is_first], "count": totals, "odds": odds.cast(pa.binary())}
        )


def _build_odds_lookup(
    model: Sequence[ContextOddsTable], ngrams: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping any of the sorted n-grams to four log odds per order and nibble, packed as signed bytes."""
    packed_odds = np.empty((len(ngrams), len(ORDERS)), "<u8")
    for order_idx, order in enumerate(ORDERS):
        tagged_ngrams, inverse = np.unique(
            _truncate_to_order(ngrams, order), return_inverse=True
        )
        packed_odds[:, order_idx] = (
            sum(table.of(tagged_ngrams) for table in model).view("<u8").take(inverse)
        )
    hash_bits = len(ngrams).bit_length() + 2

    def hash_to_slots(queries: np.ndarray) -> np.ndarray:
        return (
            queries.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - hash_bits
        ).view(np.int64)

    hash_index = np.zeros(1 << hash_bits, np.int32)
    hash_index[hash_to_slots(ngrams)] = np.arange(len(ngrams))

    def lookup_odds(queries: np.ndarray) -> np.ndarray:
        # The hash index resolves most n-grams; collisions fall back to binary search. Padding is never scored.
        indices = hash_index.take(hash_to_slots(queries))
        is_collision = (ngrams.take(indices) != queries) & (
            queries.astype(np.uint8) != PADDING[0]
        )
        indices[is_collision] = np.searchsorted(ngrams, queries[is_collision])
        return np.ascontiguousarray(
            np.moveaxis(packed_odds.take(indices, axis=0), -1, 0)
        )[..., None].view("<u4")

    return lookup_odds


def _mix_predictions(
    lookup_odds: Callable[[np.ndarray], np.ndarray], streams: list[bytes]
) -> np.ndarray:
    weights = np.repeat(_initial_weights()[:, None], len(streams), axis=1)
    slopes = np.tile(np.array([[1, 0]], np.float32), (len(streams), 1, 1))
    loss_nats = np.zeros(len(streams))
    for start in range(0, len(streams[0]) - HISTORY_BYTES, BLOCK_SIZE):
        blocks = [
            stream[start : start + HISTORY_BYTES + BLOCK_SIZE]
            for stream in streams
            if len(stream) > start + HISTORY_BYTES
        ]
        padded = b"".join(
            [block.ljust(HISTORY_BYTES + BLOCK_SIZE, PADDING) for block in blocks]
        )
        num_lanes = len(blocks)
        window = np.frombuffer(padded, np.uint8).reshape(num_lanes, -1)
        loss_nats[:num_lanes] += _predict_and_update(
            lookup_odds(_encode_ngrams(window)),
            window,
            weights[:, :num_lanes],
            slopes[:num_lanes],
        )
    return loss_nats / math.log(2)


def _predict_and_update(
    packed_odds: np.ndarray, window: np.ndarray, weights: np.ndarray, slopes: np.ndarray
) -> np.ndarray:
    """Return each lane's log loss on one block, and apply an in-place gradient step to its mixer and refiner.

    Log odds refer to the observed bit. Both stages are odd functions, so the probabilities of 0 and 1 sum to one.
    """
    num_lanes = len(window)
    inputs = packed_odds.view(np.int8).astype(np.float32)
    gates = sum(packed_odds & 1)[..., 0].astype(np.uint8)
    gated_weights = weights.reshape(len(ORDERS), -1, 8).take(
        gates + NUM_GATES * np.arange(num_lanes)[:, None], axis=1
    )
    # The refiner is piecewise linear in the mixer's log odds, with separate slopes for low- and high-confidence bits.
    mixed = np.empty((num_lanes, 2, 8 * BLOCK_SIZE), np.float32)
    np.multiply(
        np.einsum("olbk,olbk->lbk", gated_weights, inputs).reshape(num_lanes, -1),
        1 / LOG_ODDS_SCALE,
        out=mixed[:, 0],
    )
    mixed[:, 0].clip(-UNCERTAIN_LOG_ODDS, UNCERTAIN_LOG_ODDS, out=mixed[:, 1])
    odds_against = np.exp((-slopes @ mixed).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)).reshape(
        num_lanes, BLOCK_SIZE, 8
    )
    odds_against[window[:, HISTORY_BYTES:] == PADDING[0]] = 0
    inverse_prob = 1 + odds_against

    error = odds_against / inverse_prob
    inputs *= error
    one_hot_gates = (
        gates[:, None, :] == np.arange(NUM_GATES, dtype=np.uint8)[:, None]
    ).astype(np.float32)
    weights += (MIXER_LEARNING_RATE / LOG_ODDS_SCALE * (one_hot_gates @ inputs)).clip(
        -MAX_GRADIENT_STEP, MAX_GRADIENT_STEP
    )
    slopes += (
        REFINER_LEARNING_RATE * (error.reshape(num_lanes, 1, -1) @ mixed.mT)
    ).clip(-MAX_GRADIENT_STEP, MAX_GRADIENT_STEP)
    return np.log(inverse_prob).reshape(num_lanes, -1).sum(axis=1)


def _pad_text(text: bytes) -> bytes:
    return PADDING * HISTORY_BYTES + text.lower() + END


def _encode_ngrams(window: np.ndarray) -> np.ndarray:
    """Pack each byte after the initial history, together with its preceding context, into one integer."""
    padded = np.zeros((len(window), 7 - HISTORY_BYTES + window.shape[1]), np.uint8)
    padded[:, 7 - HISTORY_BYTES :] = window
    sliding_view = np.ndarray(
        window[:, HISTORY_BYTES:].shape, ">i8", padded, strides=padded.strides
    )
    return sliding_view & (1 << ORDER_SHIFT) - 1


def _iter_ngram_chunks(texts: list[bytes]) -> Iterator[np.ndarray]:
    stream = np.frombuffer(b"".join(map(_pad_text, texts)), np.uint8)
    for start in range(0, len(stream) - HISTORY_BYTES, COUNT_CHUNK_BYTES):
        window = stream[None, start : start + HISTORY_BYTES + COUNT_CHUNK_BYTES]
        yield _encode_ngrams(window)[window[:, HISTORY_BYTES:] != PADDING[0]]


def _distinct_ngrams(texts: list[bytes]) -> np.ndarray:
    return _sorted_unique(
        np.concatenate(
            [np.zeros(0, np.int64), *map(_sorted_unique, _iter_ngram_chunks(texts))]
        )
    )


def _truncate_to_order(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate n-grams to a context of ``order`` bytes and tag them with that order."""
    return ngrams & (1 << 8 * (order + 1)) - 1 | order << ORDER_SHIFT


def _split_nibbles(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the model keys and nibble values for the high, then the low, nibble of each n-gram's last byte."""
    contexts = ngrams >> 8 << 5
    high_nibble = ngrams >> 4 & 15
    yield contexts, high_nibble
    yield contexts + 16 + high_nibble, ngrams & 15


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_first_occurrence_mask(sorted_values)]


def _merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(ngrams, counts)`` pairs into sorted, distinct n-grams and their total counts."""
    ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    sort_idx = np.argsort(ngrams, kind="stable")
    starts = np.flatnonzero(_first_occurrence_mask(ngrams[sort_idx]))
    return ngrams[sort_idx[starts]], np.add.reduceat(counts[sort_idx], starts)


def _compute_bit_log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute the quantized log odds that the next bit is 1, for every bit prefix of a nibble.

    The first bit's log odds carry a flag in their parity: they are rounded to odd for frequent contexts, even otherwise.
    """
    odds = np.zeros((len(counts), 16), np.int8)
    is_frequent = (counts.sum(axis=1) >= FREQUENT_CONTEXT_THRESHOLD)[:, None]
    for bit in range(4):
        log_counts = np.log(
            counts.reshape(len(counts), 1 << bit, 2, -1).sum(axis=3) + PSEUDO_COUNT
        )
        log_odds = (LOG_ODDS_SCALE * (log_counts[:, :, 1] - log_counts[:, :, 0])).clip(
            -126, 126
        )
        quantized = (
            np.rint(log_odds)
            if bit
            else 2 * np.rint((log_odds - is_frequent) / 2) + is_frequent
        )
        odds[:, 1 << bit : 2 << bit] = quantized
    return odds


def _initial_weights() -> np.ndarray:
    """Return mixer weights per order, gate and bit, peaking at the longest frequent context and decaying on both sides."""
    longest_frequent = np.maximum(np.arange(NUM_GATES) - 1, 0)
    decay = 0.4 ** np.abs(np.arange(len(ORDERS))[:, None] - longest_frequent)
    return np.repeat((0.62 * decay)[:, :, None], 8, axis=2).astype(np.float32)
