"""Test tokenization against the underlying tokenizer, and packing against a naive best-fit implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm.batches import SLICE_BYTES
from quotelake.llm.packing import OpenBins, assemble_sequences, pack_pieces
from quotelake.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_placement_matches_naive_best_fit(lengths, max_open_bins):
    bins, free_spaces, used_by_bin = OpenBins(20, max_open_bins), [], Counter()
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        if space < 20:
            free_spaces.remove(space)
        elif length < 20 and len(free_spaces) == max_open_bins:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - length] * (space > length)
        bin_id, offset = bins.place(length)
        assert offset == 20 - space == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        OpenBins(20, 1).place(21)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_packed_sequences_preserve_all_tokens(spark, name, word_by_word):
    rows = (
        [(n, generate_text(n, n), "a") for n in range(150)]
        + make_edge_case_rows()
        + [(800, "a " * 255, "a"), (801, "a " * 256, "a")]
    )
    rows.append((802, "  ́x ΟΔΟΣ. 's 12 ^ x^2 a<|endoftext|>b  ", "a"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(256, len(ids), 256))):
            expected[
                doc_id, piece_index, 256 * piece_index, len(piece), piece.tobytes()
            ] += 1
    corpus = documents(spark, rows)
    pieces = tokenize_into_pieces(
        corpus,
        resolve_tokenizer_path(name),
        max_length=256,
        end_id=1,
        word_by_word=word_by_word,
    )
    packed = pack_pieces(pieces, 256, open_bins=8, pieces_per_lane=300)
    assert Counter(collect_rows(packed.drop("sequence_id", "offset"))) == expected

    sequences = assemble_sequences(packed).collect()
    actual_pieces = Counter()
    for _, token_ids, offsets in sequences:
        assert offsets[0] == 0 and len(token_ids) <= 4 * 256
        actual_pieces.update(
            piece.tobytes()
            for piece in np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        )
    assert actual_pieces == Counter(piece[4] for piece in expected.elements())
    assert len(sequences) <= 1.06 * sum(piece[3] for piece in expected.elements()) / 256


def test_packing_preserves_columns_and_is_independent_of_partitioning(spark):
    rows = [(n % 50, 0, n % 9 or None, 77) for n in range(200)]
    pieces = documents(spark, rows, "doc_id long, piece int, length int, offset int")
    packed = pack_pieces(pieces, 16, pieces_per_lane=50)
    assert collect_rows(packed) == collect_rows(
        pack_pieces(pieces.coalesce(1), 16, pieces_per_lane=50)
    )
    assert collect_rows(packed.drop("sequence_id", "offset")) == collect_rows(
        pieces.drop("offset")
    )
    assert all(
        (row.length is None) == (row.sequence_id is None) for row in packed.collect()
    )


def test_packing_does_not_send_token_ids_to_python_workers(spark, monkeypatch):
    pieces = spark.range(200).selectExpr(
        "id AS doc_id", "0 AS piece", "9 AS length", "repeat('x', 9999) AS token_ids"
    )
    bytes_received = spark.sparkContext.accumulator(0)
    map_in_arrow = type(pieces).mapInArrow

    def track_batch_bytes(batch):
        bytes_received.add(batch.nbytes)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_bytes, batches)), schema
        )

    monkeypatch.setattr(type(pieces), "mapInArrow", spy_map_in_arrow)
    assert collect_rows(
        pack_pieces(pieces, 64).drop("sequence_id", "offset")
    ) == collect_rows(pieces)
    assert 0 < bytes_received.value < 200 * 100


def test_packing_limits_upstream_arrow_batch_size(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["id"], "batch_bytes": [batch.nbytes] * len(batch)}
            )

    texts = spark.range(300, numPartitions=1).selectExpr(
        "id", "repeat('a ', 50000) AS text"
    )
    pieces = texts.mapInArrow(
        measure_batches, "doc_id long, batch_bytes long"
    ).selectExpr("*", "0 AS piece", "9 AS length")
    batch_sizes = [row.batch_bytes for row in pack_pieces(pieces, 64).collect()]
    assert len(batch_sizes) == 300 and max(batch_sizes) < 1.1 * SLICE_BYTES
