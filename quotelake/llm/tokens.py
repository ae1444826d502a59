"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from quotelake.llm.batches import (
    WordCache,
    group_values_by_row,
    cache_per_worker,
    slice_by_bytes,
    split_words,
)
from quotelake.llm.columns import column, clean_text

TOKEN_TYPE = np.dtype("<u4")
WORD_MARKER = "^"
WORDS_PER_CALL = 256
WORD_CACHE_SIZE = 1_000_000

Encoder = Callable[[pa.Array], list[np.ndarray]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    max_length: int,
    end_id: int,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``max_length`` tokens.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``, as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``; duplicate
    rows yield duplicate pieces. The ``tokenizers`` file is read on the driver and sent to the executors.

    Set ``word_by_word`` if the tokenizer discards whitespace and never uses context across it. Each distinct word is
    then tokenized only once, which produces the same ids several times faster.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: _build_encoder(tokenizer_bytes, word_by_word)
    )
    texts = documents.select(
        column(id_column).alias("id"), clean_text(text_column).alias("text")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                yield _build_piece_batch(
                    batch["id"][rows], encode(batch["text"][rows]), max_length, end_id
                )

    fields = StructType.fromDDL("piece int, start long, length long, token_ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["id"], *fields])
    ).withColumnRenamed("id", id_column)


def _build_encoder(tokenizer_bytes: bytes, word_by_word: bool) -> Encoder:
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _build_word_encoder(tokenizer)
        if word_by_word
        else _build_text_encoder(tokenizer)
    )


def _build_text_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids, TOKEN_TYPE
            )
            for text in texts
        ]

    return encode


def _build_word_encoder(tokenizer: Tokenizer) -> Encoder:
    marker_ids = tokenizer.encode(WORD_MARKER, add_special_tokens=False).ids

    def encode_words(words: tuple[str, ...]) -> pa.ListArray:
        # Tokenizing one marker-delimited string is much faster than tokenizing a list of words. Fall back to the list
        # if a word also produces the marker's token id.
        delimited_text = f" {WORD_MARKER} ".join([*words, ""])
        ids = np.array(
            tokenizer.encode_batch_fast([delimited_text], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )
        is_marker = ids == marker_ids[0]
        if len(marker_ids) == 1 and is_marker.sum() == len(words):
            return group_values_by_row(
                pa.array(ids[~is_marker]), np.cumsum(is_marker)[~is_marker], len(words)
            )
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return group_values_by_row(
            pa.array(encoded.ids, pa.uint32()), np.array(encoded.word_ids), len(words)
        )

    def encode_distinct(words: pa.Array) -> pa.ListArray:
        encoded = [
            encode_words(batch) for batch in batched(words.to_pylist(), WORDS_PER_CALL)
        ]
        return pa.chunked_array(encoded, pa.list_(pa.uint32())).combine_chunks()

    encode_cached = WordCache(encode_distinct, WORD_CACHE_SIZE)

    def encode(texts: pa.Array) -> list[np.ndarray]:
        words, rows = split_words(texts)
        ids = encode_cached(words)
        text_starts = np.searchsorted(rows, np.arange(1, len(texts)))
        return np.split(
            ids.values.to_numpy().astype(TOKEN_TYPE, copy=False),
            ids.offsets.to_numpy()[text_starts],
        )

    return encode


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: list[np.ndarray], max_length: int, end_id: int
) -> pa.RecordBatch:
    end_token = np.array([end_id], TOKEN_TYPE)
    records = []
    for row, ids in enumerate(token_ids):
        tokens = np.concatenate([ids, end_token])
        records += [
            (row, start, tokens[start : start + max_length])
            for start in range(0, len(tokens), max_length)
        ]
    rows, starts, pieces = zip(*records, strict=True)
    return pa.record_batch(
        {
            "id": doc_ids.take(pa.array(rows)),
            "piece": pa.array([start // max_length for start in starts], pa.int32()),
            "start": pa.array(starts, pa.int64()),
            "length": pa.array(map(len, pieces), pa.int64()),
            "token_ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )
