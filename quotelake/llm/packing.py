"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import SMALL_BATCH_CONFIG
from quotelake.llm.columns import column
from quotelake.session import materialize, scoped_settings

SEQUENCES_PER_LANE = 1 << 36


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. Bit ``f`` of the bitset is set if a bin has ``f`` free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._bitset = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or in a new one, and return the bin id and the piece's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {self._capacity}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._remove(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._remove(_lowest_set_bit(self._bitset))
            self._add(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _add(self, bin_id: int, free_space: int) -> None:
        self._bins_by_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._open += 1

    def _remove(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    open_bins: int = 256,
    pieces_per_lane: int = 20_000,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack pieces by ``length``, adding or replacing ``sequence_id`` and ``offset`` (contiguous from 0 per sequence).

    A hash of ``keys`` buckets the pieces into lanes of about ``pieces_per_lane`` and orders each lane, which is packed
    as an independent stream. The result is therefore unaffected by input partitioning and task retries. Duplicate rows
    are all packed, pieces with a null or zero length get nulls, and a piece longer than ``capacity`` raises an error.

    Only the lengths are sent to the packer. Its assignments are joined back, so the packing workers hold no token ids.
    """
    if min(capacity, open_bins, pieces_per_lane) < 1:
        raise ValueError(
            "The capacity, the open bins and the lane size must be positive"
        )
    sort_key = F.xxhash64(*map(column, keys), "length").alias("order")
    row_id = F.monotonically_increasing_id().alias("row_id")
    # Materializing evaluates the pieces, so this also limits the batch size of the upstream tokenizer.
    with scoped_settings(pieces.sparkSession, SMALL_BATCH_CONFIG):
        indexed = materialize(
            pieces.select(F.struct("*").alias("row"), sort_key, row_id), "pieces"
        )
    lane = F.pmod("order", F.lit(indexed.count() // pieces_per_lane + 1)).alias("lane")
    length = F.coalesce(F.col("row.length").cast("long"), F.lit(0)).alias("length")
    partitioned = indexed.select("row_id", lane, length, "order").repartition("lane")
    lanes = partitioned.sortWithinPartitions("lane", "order", "row_id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, bins = None, None
        for batch in batches:
            lane_ids = batch["lane"].to_numpy()
            lengths = batch["length"].to_numpy()
            placements = np.zeros((2, len(batch)), np.int64)
            for row in np.flatnonzero(lengths):
                if lane_ids[row] != current_lane:
                    current_lane = lane_ids[row]
                    bins = OpenBins(capacity, open_bins)
                placements[:, row] = bins.place(int(lengths[row]))
            sequence_ids = pa.array(
                lane_ids * SEQUENCES_PER_LANE + placements[0], mask=lengths == 0
            )
            offsets = pa.array(placements[1], mask=lengths == 0)
            yield pa.record_batch(
                {
                    "row_id": batch["row_id"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    assignments = materialize(
        lanes.mapInArrow(pack_partition, "row_id long, sequence_id long, offset long"),
        "places",
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return indexed.join(assignments, "row_id").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and its pieces' start ``offsets``, for the attention mask."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(pieces)
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
