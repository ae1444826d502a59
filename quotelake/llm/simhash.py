"""Near-duplicate detection with SimHash, using deletion-variant signatures for exact Hamming distance search.

If two fingerprints within distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at most one
bit. Each segment is indexed once per bit with that bit as a wildcard, so the two share a signature (Zhang et al.,
"HmSearch", 2013). Segments are longer than in a plain pigeonhole index, which gives far fewer false candidates.

With billions of fingerprints, even these signatures often collide by chance. They are then extended with an anchor: a
subset of the bits outside the segment. Several anchors are indexed, so that at least one is guaranteed to match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.columns import column, clean_text, unique_column_name
from quotelake.llm.graph import (
    EDGES_SCHEMA,
    SpanningForest,
    split_into_tiles,
    with_component_leaders,
)
from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
MAX_ANCHOR_BLOCKS = 2


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash deduplication.

    Documents match if their fingerprints, computed over shingles of ``shingle_words`` words, differ in at most
    ``max_distance`` bits. ``block_rows`` limits the fingerprints per comparison block and does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    block_rows: int = 1024
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.block_rows < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(
                "Shingles and blocks need a positive size, and the distance must be from 0 to 63"
            )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a text as a long, after lowercasing A-Z.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text shorter than ``shingle_words`` is
    a single shingle. Null texts and texts without words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null texts and texts without words have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    fingerprints, components = _group(documents, config)
    joined = SaltedFacts(fingerprints, ["node"], "identity").join(
        components.select("node", "leader")
    )
    doc_id = F.col("identity.id").alias(config.id_column)
    component_id = F.col("leader.id").alias("component_id")
    return joined.select(doc_id, F.col("node").alias("fingerprint"), component_id)


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, chosen by smallest id and then smallest text hash."""
    _, components = _group(documents, config)
    key = unique_column_name(documents, "identity")
    row_num = unique_column_name(documents, "copy")
    leaders = components.filter("candidate = leader").select(F.col("leader").alias(key))
    keyed = documents.withColumn(key, _row_key(config))
    # Spark also applies the one-row-per-key limit before the shuffle, and the join reuses that shuffle.
    deduplicated = keyed.withColumn(
        row_num, F.row_number().over(Window.partitionBy(key).orderBy(key))
    ).filter(F.col(row_num) == 1)
    return deduplicated.join(leaders, key, "semi").drop(key, row_num)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges that connect the distinct fingerprints in ``node`` into near-duplicate components.

    The components are the same as if every pair within ``max_distance`` bits had an edge. This is a sort-merge
    self-join on the signature. Matches are verified and reduced to a spanning forest incrementally, so a dense cluster
    of near-duplicates is never expanded into all its pairs.
    """
    layout = np.array(
        signature_layout(nodes.count(), max_distance, block_rows), np.uint64
    ).view(np.int64)
    masks, anchors = (F.lit(bits).cast("array<long>") for bits in layout.T.tolist())
    segments = nodes.select(
        "node", F.inline(F.arrays_zip(masks, anchors)).alias("mask", "anchor")
    )
    segments = segments.withColumn("segment", F.expr("node & (mask | anchor)"))
    # A signature covers two segment values, so segment counts reveal skewed buckets while aggregating far fewer rows.
    frequent_segments = (
        segments.groupBy("mask", "anchor", "segment")
        .count()
        .filter(F.col("count") > block_rows // 2)
    )
    skewed_buckets = (
        _with_signatures(frequent_segments)
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"))
    )
    tiles = split_into_tiles(
        _with_signatures(segments).select("bucket", "node"), skewed_buckets, block_rows
    )
    keyed = tiles.select(F.xxhash64("bucket", "tile").alias("key"), "side", "node")

    def self_join_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches):
            yield _build_verified_edges(
                *(values.to_numpy() for values in batch.columns), max_distance
            )

    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(self_join_partition, EDGES_SCHEMA)
        .distinct()
    )


def signature_layout(
    num_fingerprints: int, max_distance: int, block_rows: int
) -> list[tuple[int, int]]:
    """Return the (segment, anchor) bit masks to index. Every layout finds the same matches.

    The bits outside a segment are assigned round-robin to ``max_distance + k`` blocks, so at least ``k`` blocks match
    exactly. Each combination of ``k`` blocks forms an anchor. ``k`` increases from 0 while random collisions alone
    would put more than ``block_rows`` rows in a bucket.
    """
    for blocks_per_anchor in range(MAX_ANCHOR_BLOCKS + 1):
        layout, num_blocks = set(), max_distance + blocks_per_anchor
        for mask in _segment_masks(max_distance):
            outside_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
            blocks = [
                sum(outside_bits[offset::num_blocks]) for offset in range(num_blocks)
            ]
            layout.update(
                (mask, sum(anchor))
                for anchor in combinations(blocks, blocks_per_anchor)
            )
        fixed_bits = min((mask | anchor).bit_count() for mask, anchor in layout) - 1
        if num_fingerprints >> fixed_bits <= block_rows:
            break
    return sorted(layout)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _row_key(config: SimHashConfig) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts the smallest non-null id first."""
    doc_id = column(config.id_column)
    text_hash = F.xxhash64(clean_text(config.text_column))
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    )


def _group(documents: DataFrame, config: SimHashConfig) -> tuple[DataFrame, DataFrame]:
    """Return each document's row key and fingerprint, and each distinct fingerprint's component leader."""
    node = fingerprint(clean_text(config.text_column), config.shingle_words).alias(
        "node"
    )
    fingerprints = materialize(
        documents.select(_row_key(config).alias("identity"), node), "simhashes"
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("identity").alias("candidate")),
        "distinct-simhashes",
    )
    edges = materialize(
        link_fingerprints(nodes, config.max_distance, config.block_rows),
        "simhash-links",
    )
    return fingerprints, with_component_leaders(nodes, edges)


def _segment_masks(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    return [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]


def _with_signatures(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per bit. ``bucket`` hashes that bit's position, the other bits and the anchor."""
    first_bit = "bit_count(~mask & (mask - 1))"
    exploded = segments.selectExpr(
        "*",
        f"explode(sequence({first_bit}, {first_bit} + bit_count(mask) - 1)) AS wildcard",
    )
    return exploded.withColumn(
        "bucket",
        F.expr("xxhash64(wildcard, anchor, segment | shiftleft(1L, wildcard))"),
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same key are in the same batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        pending = [combined.slice(last_key_start)]
        yield combined.slice(0, last_key_start)
    yield from pending


def _build_verified_edges(
    keys: np.ndarray, sides: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    forest = SpanningForest()
    remaining_in_group = np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    rows = np.arange(len(keys))
    for offset in range(1, remaining_in_group.max(initial=0) + 1):
        rows = rows[remaining_in_group[rows] >= offset]
        matches = rows[
            np.bitwise_count((nodes[rows] ^ nodes[rows + offset]).view(np.uint64))
            <= max_distance
        ]
        matches = matches[sides[matches] + sides[matches + offset] == 0]
        forest.link(nodes[matches], nodes[matches + offset])
    return forest.edges()
