"""Document scoring with a context-mixing model and a smoothed unigram baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.llm.batches import group_values_by_row, slice_by_bytes, split_words
from quotelake.llm.columns import column, clean_text
from quotelake.llm.context_mixing import (
    ContextOddsTable,
    compute_code_lengths,
    find_missing_keys,
    train_context_model,
)
from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize

SMOOTHING = 0.5
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
WORDS_PER_FLUSH = 1_000_000
BUNDLE_BYTES = 4 << 20
ROW_BYTES = 32
PARTIAL_SCORES_SCHEMA = """held_out boolean, n_bytes long, bits double,
                   n_tokens long, n_known long, logs double, rare array<string>"""


def score_documents(
    documents_df: DataFrame,
    held_out: Column,
    *,
    common_contexts: int = 2_000_000,
    common_words: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document. Text is ASCII-lowercased.

    ``score`` is the log10 probability of the text and its end marker under context mixing, and ``bits_per_byte`` is the
    corresponding code length per symbol. ``base_score`` is the log10 probability of its ``n_tokens`` tokens (words plus
    end token) under a unigram model of the ``train_tokens`` training tokens, with add-0.5 smoothing. ``n_known`` is the
    number of in-vocabulary tokens.

    At most ``common_words`` word counts and ``common_contexts`` context model rows are broadcast. The rest are looked
    up with a join, so these limits do not affect results. Null or empty text is scored as just the end marker, duplicate
    rows are each trained on and scored, and a null ``held_out`` is treated as false. With no training rows, every byte
    costs eight bits. Empty input returns no rows.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts_df = documents_df.select(
        column(id_column).alias("id"),
        is_held_out,
        clean_text(text_column).alias("text"),
    )
    train_df = texts_df.filter("NOT held_out").select("text")
    token_counts_df = train_df.mapInArrow(_count_tokens, "token string, count long")
    vocab_df = materialize(
        token_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    total_tokens, vocab_size, min_common_count = _summarize_counts(
        vocab_df, common_words
    )
    common_vocab = vocab_df.filter(F.col("count") >= min_common_count).toArrow()
    contexts_df = materialize(train_context_model(train_df), "contexts")
    partial_scores_df = _compute_partial_scores(
        texts_df, contexts_df, common_contexts, common_vocab
    )
    # Generate IDs in the task that writes them, so a task retry cannot duplicate an ID or change it later.
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id()), "scores"
    )

    rare_words = SaltedFacts(
        partial_scores_df.select("row", F.explode("rare").alias("token")),
        ["token"],
        "row",
    )
    matches_by_row = rare_words.join(
        vocab_df.filter(F.col("count") < min_common_count)
    ).groupBy("row")
    log_gain = F.log10(1 + F.col("count") / SMOOTHING)
    rare_scores_df = matches_by_row.agg(
        F.count("*").alias("rare_known"), F.sum(log_gain).alias("rare_logs")
    )
    oov_log_prob = math.log10(SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1)))
    return (
        partial_scores_df.drop("rare")
        .join(rare_scores_df, "row", "left")
        .select(
            F.col("id").alias(id_column),
            "held_out",
            "n_tokens",
            F.expr("n_known + coalesce(rare_known, 0)").alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            (
                F.expr("logs + coalesce(rare_logs, 0)")
                + F.col("n_tokens") * oov_log_prob
            ).alias("base_score"),
            (F.col("bits") * -math.log10(2)).alias("score"),
            F.expr("bits / (n_bytes + 1)").alias("bits_per_byte"),
        )
    )


def _tokenize(lowercased: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts followed by one end token per text, and the row index of each token."""
    words, rows = split_words(lowercased)
    end_tokens = pa.repeat(pa.scalar(END_TOKEN, words.type), len(lowercased))
    return pa.concat_arrays([words, end_tokens]).dictionary_encode(), np.concatenate(
        [rows, np.arange(len(lowercased))]
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts() -> pa.RecordBatch:
        encoded = pa.concat_arrays(tokens).dictionary_encode()
        totals = np.bincount(encoded.indices, np.concatenate(counts)).astype(np.int64)
        return pa.record_batch({"token": encoded.dictionary, "count": totals})

    tokens, counts = [], []
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            chunk_tokens, _ = _tokenize(pc.ascii_lower(batch["text"][rows]))
            tokens.append(chunk_tokens.dictionary)
            counts.append(np.bincount(chunk_tokens.indices))
            if sum(map(len, counts)) > WORDS_PER_FLUSH:
                yield merge_counts()
                tokens, counts = [], []
    if counts:
        yield merge_counts()


def _summarize_counts(counts_df: DataFrame, limit: int) -> tuple[int, int, int]:
    """Return the total count, row count and a count threshold met by at most ``limit`` rows, using a 256-bin histogram."""
    bins = (
        counts_df.groupBy(F.floor(4 * F.log2("count")))
        .agg(F.max("count"), F.count("*"), F.sum("count"))
        .collect()
    )
    total, num_rows, min_common_count = 0, 0, 1
    for _, bin_max, bin_rows, bin_total in sorted(bins, reverse=True):
        total = total + bin_total
        num_rows = num_rows + bin_rows
        if num_rows > limit:
            min_common_count = max(min_common_count, bin_max + 1)
    return total, num_rows, min_common_count


def _bundle_texts(texts_df: DataFrame) -> DataFrame:
    """Hash texts into bundles of about ``BUNDLE_BYTES``, using smaller bundles if needed to maintain parallelism."""
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 0
    )
    num_bundles = max(
        total_bytes // BUNDLE_BYTES + 1,
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Coalesce makes the pmod result non-nullable, so joins add no null filter and all consumers reuse one shuffle.
    return texts_df.withColumn(
        "bundle",
        F.coalesce(F.pmod(F.xxhash64("id", "text"), F.lit(num_bundles)), F.lit(0)),
    )


def _compute_partial_scores(
    texts_df: DataFrame,
    contexts_df: DataFrame,
    common_contexts: int,
    common_vocab: pa.Table,
) -> DataFrame:
    """Return each text's code length, its common words' log-probability gain over unseen words, and its remaining words.

    Each bundle first lists the context keys missing from the broadcast table, then is cogrouped with their model rows.
    """
    is_common = F.col("count") >= _summarize_counts(contexts_df, common_contexts)[2]
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    broadcast_odds = broadcast(
        ContextOddsTable(contexts_df.filter(is_common).select("key", "odds").toArrow())
    )
    broadcast_vocab = broadcast(
        (
            common_vocab["token"],
            np.log10(1 + common_vocab["count"].to_numpy() / SMOOTHING),
        )
    )

    def list_missing_keys(bundle: pa.Table) -> pa.Table:
        keys = find_missing_keys(
            broadcast_odds.value, bundle["text"].cast(pa.binary()).to_pylist()
        )
        return pa.table(
            {"asker": pa.repeat(bundle["bundle"][0], len(keys)), "key": keys}
        )

    def score_bundle(bundle: pa.Table, rare_contexts: pa.Table) -> pa.Table:
        common_tokens, common_gains = broadcast_vocab.value
        lowercased = pc.ascii_lower(bundle["text"].combine_chunks())
        code_lengths = compute_code_lengths(
            [broadcast_odds.value, ContextOddsTable(rare_contexts)],
            lowercased.cast(pa.binary()).to_pylist(),
        )
        tokens, rows = _tokenize(lowercased)
        dict_indices = (
            pc.index_in(common_tokens, value_set=tokens.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        log_gain = np.zeros(len(tokens.dictionary))
        log_gain[dict_indices[dict_indices >= 0]] = common_gains[dict_indices >= 0]
        log_gain = log_gain[tokens.indices]
        rare_indices = np.flatnonzero(log_gain == 0)
        rare_indices = rare_indices[np.argsort(rows[rare_indices], kind="stable")]
        pa.default_memory_pool().release_unused()
        return pa.table(
            {
                "id": bundle["id"],
                "held_out": bundle["held_out"],
                "n_bytes": pc.binary_length(lowercased).cast(pa.int64()),
                "bits": code_lengths,
                "n_tokens": np.bincount(rows),
                "n_known": np.bincount(rows[log_gain > 0], minlength=len(lowercased)),
                "logs": np.bincount(rows, log_gain),
                "rare": group_values_by_row(
                    tokens.take(rare_indices).dictionary_decode(),
                    rows[rare_indices],
                    len(lowercased),
                ),
            }
        )

    bundles_df = _bundle_texts(texts_df)
    missing_keys_df = bundles_df.groupBy("bundle").applyInArrow(
        list_missing_keys, "asker long, key long"
    )
    rare_contexts_df = missing_keys_df.join(
        contexts_df.filter(~is_common).select("key", "odds").hint("merge"), "key"
    )
    schema = StructType(
        [texts_df.schema["id"], *StructType.fromDDL(PARTIAL_SCORES_SCHEMA)]
    )
    return (
        bundles_df.groupBy("bundle")
        .cogroup(rare_contexts_df.groupBy("asker"))
        .applyInArrow(score_bundle, schema)
    )
