"""Near-duplicate detection by cosine similarity, prefiltering on binary codes to avoid shuffling full vectors to buckets.

1. Deduplicate identical vectors, then quantize each one and assign it to one LSH bucket per band of random sign bits.
2. Within each bucket, use confidence bounds from the codes to select the vectors that may have a match.
3. Fetch full vectors for those candidates only, verify their pairs exactly, and reduce the matches locally to link
   counts and a spanning forest. Each pair is counted once, in the first band where it collides.

A large cluster of near-duplicates would need a quadratic number of comparisons. However, all vectors within half the
threshold angle of a pivot match each other, so links inside such a ball are counted without pairwise comparisons, and
its members are compared only with vectors outside it.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.binary_codes import (
    QuantizedVectors,
    encode,
    may_reach_threshold,
    padded_length,
    random_rotation,
)
from quotelake.llm.columns import column
from quotelake.llm.graph import SpanningForest, split_into_tiles, with_component_leaders
from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize

MIN_BAND_BITS = 6
ROUNDING_TOLERANCE = 1e-9
VECTORS_PER_BATCH = 1024
ENCODED_SCHEMA = "node long, buckets array<long>, signs binary, factor float, levels binary, step float"


@dataclass(frozen=True)
class CosineLshConfig:
    """LSH settings for linking vectors with a cosine similarity of at least ``threshold``.

    ``miss_rate`` is the false negative rate of banding for pairs exactly at the threshold; it is far lower for more
    similar pairs. Confidence bounds are ``deviations`` standard errors wide. Buckets hold about ``bucket_rows``
    unrelated vectors regardless of table size, and those larger than ``block_rows`` are split.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    deviations: float = 5.0
    bucket_rows: int = 256
    block_rows: int = 1024
    seed: int = 0
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")

    def banding(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of bands and the number of bits per band."""
        bits = max(MIN_BAND_BITS, (num_vectors // self.bucket_rows).bit_length())
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob)), bits


def group_similar_vectors(
    vectors_df: DataFrame, config: CosineLshConfig = CosineLshConfig()
) -> DataFrame:
    """Return one row per vector: its id, ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    Every link is verified in double precision. Vectors that are null, empty or all zeros, or that contain a null or
    non-finite value, have no links. Vectors of different lengths are never linked. Repeated rows count as duplicates of
    each other. ``component_id`` is null only if the component has no non-null id. Empty input returns no rows.
    """
    id_col = column(config.id_column)
    vector_col = column(config.vector_column)
    is_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_vector = F.when(
        is_finite & F.exists(vector_col, lambda x: x != 0), vector_col
    )
    rows_df = vectors_df.select(
        F.struct(id_col.isNull(), id_col.alias("id")).alias("candidate"),
        valid_vector.alias("vector"),
    )
    # Two independent hashes distinguish billions of vectors, so the final join does not need to shuffle the vectors.
    rows_df = rows_df.withColumn(
        "digest",
        F.expr("struct(xxhash64(vector), xxhash64(size(vector), reverse(vector)))"),
    )

    dedup_aggs = [F.count("*").alias("copies"), F.min("candidate").alias("candidate")]
    distinct_df = (
        rows_df.filter("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(*dedup_aggs)
    )
    # Generate IDs in the task that writes them, so a task retry cannot duplicate an ID or change it later.
    distinct_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    matches_df = materialize(
        _build_similarity_edges(distinct_df, config), "vector-links"
    )

    edges_df = matches_df.filter("neighbour IS NOT NULL").select("node", "neighbour")
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    groups_df = (
        with_component_leaders(distinct_df.drop("vector"), edges_df)
        .drop("candidate")
        .join(link_counts_df, "node", "left")
    )
    labelled_df = SaltedFacts(
        rows_df.select("digest", "candidate"), ["digest"], "candidate"
    ).join(groups_df, "left")
    component_id = F.coalesce("leader.id", "candidate.id")
    return labelled_df.select(
        F.col("candidate.id").alias(config.id_column),
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("candidate.id")).alias("kept"),
    )


def _build_similarity_edges(
    distinct_df: DataFrame, config: CosineLshConfig
) -> DataFrame:
    """Return rows of ``node``, a partial count of ``links`` to copies of other vectors, and a nullable forest ``neighbour``."""
    bands, bits = config.banding(distinct_df.count())
    encoded_df = distinct_df.select("node", "vector").mapInArrow(
        functools.partial(_encode_vectors, config.seed, bands, bits), ENCODED_SCHEMA
    )
    members_df = materialize(encoded_df, "vector-codes").select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    )
    members_df = members_df.withColumn(
        "earlier", F.slice("buckets", 1, F.col("band"))
    ).drop("buckets", "band")
    pivot = F.min_by("node", F.xxhash64("node")).alias("pivot")
    bucket_sizes_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"), pivot
    )
    skewed_buckets_df = materialize(
        bucket_sizes_df.filter(F.col("size") > config.block_rows), "crowded-buckets"
    )
    balls_df = materialize(
        _assign_pivot_balls(
            members_df.join(skewed_buckets_df, "bucket"), distinct_df, config.threshold
        ),
        "balls",
    )
    members_df = members_df.join(balls_df.select("node", "ball"), "node", "left")
    in_largest_ball = F.col("ball") == F.col("largest_ball")
    tiles_df = split_into_tiles(
        members_df,
        _with_largest_ball(skewed_buckets_df, members_df),
        config.block_rows,
        in_largest_ball,
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(tile, config)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(tile, config)
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        rows, columns = np.nonzero(
            is_candidate
            & (unit_vectors[left] @ unit_vectors[right].T >= config.threshold)
        )
        return _build_link_counts_and_forest(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            left[rows],
            right[columns],
        )

    candidates_df = tiles_df.groupBy("bucket", "tile").applyInArrow(
        filter_candidates, tiles_df.schema
    )
    candidate_vectors_df = candidates_df.join(
        distinct_df.select("node", "copies", "vector"), "node"
    )
    verified_df = candidate_vectors_df.groupBy("bucket", "tile").applyInArrow(
        verify_candidates, "node long, links long, neighbour long"
    )
    balls_with_size_df = SaltedFacts(balls_df, ["ball"], "node").join(
        balls_df.groupBy("ball").agg(F.sum("copies").alias("in_ball"))
    )
    return verified_df.union(
        balls_with_size_df.selectExpr("node", "in_ball - copies", "nullif(ball, node)")
    )


def _assign_pivot_balls(
    skewed_members_df: DataFrame, distinct_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``node`` close to the ``pivot`` of one of its buckets, with its ``copies`` and that pivot as ``ball``."""
    node_vectors_df = (
        skewed_members_df.select("node", "pivot")
        .distinct()
        .join(distinct_df.select("node", "copies", "vector"), "node")
    )
    pivots_df = skewed_members_df.select("pivot").distinct()
    centres_df = distinct_df.selectExpr("node AS pivot", "vector AS centre").join(
        pivots_df, "pivot"
    )

    def dot_product(left: str, right: str) -> Column:
        return F.expr(
            f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
        )

    norm_product = F.sqrt(
        dot_product("vector", "vector") * dot_product("centre", "centre")
    )
    is_close = dot_product("vector", "centre") > norm_product * (
        math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
    )
    close_pairs_df = (
        SaltedFacts(node_vectors_df, ["pivot"], "node")
        .join(centres_df)
        .filter(is_close & norm_product.between(1e-100, 1e100))
    )
    # Pivots are always ranked by the same hash, so most members of a cluster pick the same one.
    return close_pairs_df.groupBy("node", "copies").agg(
        F.min_by("pivot", F.xxhash64("pivot")).alias("ball")
    )


def _with_largest_ball(
    skewed_buckets_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return each skewed bucket's ``largest_ball`` and its member counts inside (``settled``) and outside (``size``) it."""
    counts_df = members_df.filter("ball IS NOT NULL").groupBy("bucket", "ball").count()
    largest_df = counts_df.groupBy("bucket").agg(
        F.max(F.struct("count", "ball")).alias("largest")
    )
    return skewed_buckets_df.join(largest_df, "bucket", "left").selectExpr(
        "bucket",
        "largest.ball AS largest_ball",
        "coalesce(largest.count, 0) AS settled",
        "size - settled AS size",
    )


def _encode_vectors(
    seed: int, bands: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @functools.lru_cache(maxsize=4)
    def get_random_params(dim: int) -> tuple[np.ndarray, ...]:
        # Use separate rotations for the bands, so that sharing a bucket does not bias a pair's similarity estimate.
        num_rotations = math.ceil(bands * bits / padded_length(dim))
        hyperplanes = np.hstack(
            [random_rotation(dim, (seed, i + 1)) for i in range(num_rotations)]
        )[:, : bands * bits]
        rng = np.random.default_rng((seed, 0, dim))
        salts = rng.integers(1 << 63, size=bands)
        return (
            random_rotation(dim, (seed, 0)),
            rng.random(padded_length(dim)),
            hyperplanes,
            salts,
        )

    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_BATCH):
            chunk = batch.slice(start, VECTORS_PER_BATCH)
            dims = pc.list_value_length(chunk["vector"])
            for dim in dims.unique().to_pylist():
                same_dim_rows = chunk.filter(pc.equal(dims, dim))
                unit_vectors = _normalize_vectors(same_dim_rows["vector"])
                rotation, dither, hyperplanes, salts = get_random_params(dim)
                buckets = (unit_vectors @ hyperplanes > 0).reshape(-1, bands, bits) @ (
                    1 << np.arange(bits)
                ) ^ salts
                bucket_lists = pa.FixedSizeListArray.from_arrays(
                    buckets.ravel(), bands
                ).cast(pa.list_(pa.int64()))
                signs, factor, levels, steps = encode(unit_vectors @ rotation, dither)
                codes = [_to_binary(signs), factor, _to_binary(levels), steps]
                yield pa.record_batch(
                    [same_dim_rows["node"], bucket_lists, *codes],
                    ["node", "buckets", *QuantizedVectors._fields],
                )


def _find_candidate_pairs(
    tile: pa.Table, config: CosineLshConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides, and a boolean mask of candidate pairs.

    A pair is a candidate if it may reach the threshold, does not share a ball, and did not collide in an earlier band.
    """
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    signs = _from_binary(tile["signs"])
    levels = _from_binary(tile["levels"])
    codes = QuantizedVectors(
        signs, tile["factor"].to_numpy(), levels, tile["step"].to_numpy()
    )
    left_codes, right_codes = (
        QuantizedVectors(*(field[rows] for field in codes)) for rows in (left, right)
    )
    is_candidate = may_reach_threshold(
        left_codes, right_codes, config.threshold, config.deviations
    )
    ball_ids = pc.coalesce(tile["ball"], pc.bit_wise_not(tile["node"])).to_numpy()
    is_candidate &= ball_ids[left, None] != ball_ids[right]
    if not sides.any():
        nodes = tile["node"].to_numpy()
        is_candidate &= nodes[:, None] < nodes[None, :]
    rows, columns = np.nonzero(is_candidate)
    for buckets in _to_matrix(tile["earlier"].combine_chunks()).T:
        already_seen = buckets[left[rows]] == buckets[right[columns]]
        is_candidate[rows[already_seen], columns[already_seen]] = False
        rows, columns = rows[~already_seen], columns[~already_seen]
    return left, right, is_candidate


def _build_link_counts_and_forest(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    forest = SpanningForest()
    forest.link(left, right)
    children, roots = (endpoint.to_numpy() for endpoint in forest.edges().columns)
    neighbours = nodes.copy()
    neighbours[children] = nodes[roots]
    result = pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "neighbour": pa.array(neighbours, mask=neighbours == nodes),
        }
    )
    return result.filter(pa.array(link_counts > 0))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), len(lists[0]))
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _from_binary(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy()), np.uint8).reshape(len(values), -1)
