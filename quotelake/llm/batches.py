"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20

# Keep batches small: the JVM and the Python worker hold several off-heap copies of each one.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``target_bytes`` to bound memory usage per slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    # Arrow and the C allocator would otherwise retain the batch's memory, even while the worker is idle.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words, in order, with their source row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list for each of ``num_rows`` rows. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per worker and caches the result.

    Workers reuse their copy of a broadcast variable across tasks, so a result stored there persists with its state.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "result" not in broadcast.value:
            broadcast.value["result"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["result"]

    return get_or_create


class WordCache:
    """Memoizes an expensive function per distinct word.

    Caches the first ``capacity`` words, which should include the frequent ones. Later words are recomputed per call.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.string()).dictionary_encode()
        # Hash the small set of requested words and probe it with the larger cache, which is cheaper than the reverse.
        matches = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        value_indices = np.full(len(encoded.dictionary), -1)
        value_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = encoded.dictionary.filter(pa.array(value_indices < 0))
        value_indices[value_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        values = pa.concat_arrays([self._values, self._compute(cache_misses)])
        if len(self._words) < self._capacity:
            self._words = pa.concat_arrays([self._words, cache_misses])[
                : self._capacity
            ]
            self._values = values[: self._capacity]
        return values.take(value_indices).take(encoded.indices)
