"""Test that SimHash signature length scales with table size without missing near-duplicate pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from quotelake.llm import simhash
from quotelake.llm.simhash import BITS, link_fingerprints, signature_layout
from quotelake.session import create_small_dataframe

TABLE_SIZES = [0, 10**10, 10**12]


@pytest.mark.parametrize("fingerprints", TABLE_SIZES)
@pytest.mark.parametrize("max_distance", range(5))
def test_fingerprints_at_max_distance_share_a_signature(fingerprints, max_distance):
    flip_masks = np.array(
        list(map(sum, combinations([1 << bit for bit in range(BITS)], max_distance))),
        np.uint64,
    )
    shares_signature = np.zeros(len(flip_masks), bool)
    for mask, anchor in signature_layout(fingerprints, max_distance, 1024):
        shares_signature |= (np.bitwise_count(flip_masks & mask) <= 1) & (
            flip_masks & anchor == 0
        )
    assert shares_signature.all()


@pytest.mark.parametrize(
    ("fingerprints", "signatures"),
    [(10**9, 64), (10**10, 320), (10**11, 320), (10**12, 960)],
)
def test_expected_bucket_size_stays_within_limit(fingerprints, signatures):
    layout = signature_layout(fingerprints, 4, 1024)
    assert sum(mask.bit_count() for mask, _ in layout) == signatures
    assert all(
        fingerprints / 2 ** ((mask | anchor).bit_count() - 1) <= 1024
        for mask, anchor in layout
    )


@pytest.mark.parametrize("fingerprints", TABLE_SIZES)
def test_every_layout_links_the_same_pairs(spark, monkeypatch, fingerprints):
    monkeypatch.setattr(
        simhash, "signature_layout", lambda *_: signature_layout(fingerprints, 4, 1024)
    )
    rng = random.Random(0)
    flip_masks = np.array(
        [
            sum(1 << bit for bit in rng.sample(range(BITS), 1 + n % 6))
            for n in range(60)
        ],
        np.uint64,
    )
    originals = np.array([rng.getrandbits(BITS) for _ in flip_masks], np.uint64)
    pairs = np.stack([originals, originals ^ flip_masks], axis=1).view(np.int64)
    nodes = create_small_dataframe(
        spark, [(node,) for node in pairs.ravel().tolist()], "node long"
    )
    edges = link_fingerprints(nodes, 4, block_rows=2).collect()
    assert set(map(frozenset, edges)) == set(
        map(frozenset, pairs[np.bitwise_count(flip_masks) <= 4].tolist())
    )
