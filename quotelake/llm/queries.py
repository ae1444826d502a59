"""Queries that run the training-data operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import in_fold
from quotelake.llm.embeddings import CosineLshConfig, group_similar_vectors
from quotelake.llm.language_model import score_documents
from quotelake.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from quotelake.llm.packing import pack_pieces
from quotelake.llm.secrets import SECRET_FORMATS, NOVEL, learn_identifiers, scan_secrets
from quotelake.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from quotelake.llm.simhash import SimHashConfig, group_near_duplicates
from quotelake.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from quotelake.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from quotelake.session import materialize

MIX_CONFIG = MixConfig(share=1.5, max_epochs=2)
SOURCE_WEIGHTS = (3, 1, 2)
NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=4, max_distance=4)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096
PIECE_KEYS = ("doc_id", "piece", "ids_crc32")
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return each document piece with its token ids, their checksum and its position in the training sequences."""
    return pack_pieces(
        _tokenize_with_checksums(documents), SEQUENCE_LENGTH, keys=PIECE_KEYS
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        _tokenize_with_checksums(documents).drop("token_ids"),
        SEQUENCE_LENGTH,
        keys=PIECE_KEYS,
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, returning one row per piece."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after scaling out by one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    documents = read_corpus_table(spark, data_dir, "documents")
    records = materialize(
        documents.select("doc_id", size, F.crc32(text_bytes).alias("text_crc32")),
        "records",
    )
    assigned = assign_shards(
        records.withColumn("law", F.lit("key")),
        build_uniform_layout(NUM_SHARDS),
        ties=["text_crc32"],
    )
    return assigned.withColumn(
        "grown_shard",
        shard_for_key(F.col("doc_id"), build_uniform_layout(NUM_SHARDS + 1)),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of fixed-format secrets, plus all spans as ``kind:start:end``.

    A span covers the full match of its format, so an assignment's span starts at the variable name.
    """

    def to_full_match(span: Column) -> Column:
        rank = F.array_position(F.lit([*SECRET_FORMATS, NOVEL]), span["kind"]).alias(
            "rank"
        )
        return F.struct(
            span["match_start"].alias("start"),
            rank,
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        return F.array_join(
            F.transform(
                matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span["kind"] != NOVEL)), 256
    ).alias("base_sha256")
    scanned = scan_secrets(documents, learn_identifiers(documents))
    return scanned.select(
        "doc_id",
        *map(count_spans, SECRET_FORMATS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under language models trained on 80% of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 5, 1)
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        CosineLshConfig(threshold=0.95),
    )


def build_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 25% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_toxicity(documents, labels.filter(~_label_is_held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is rejected."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = toxicity_score(spark, build_toxicity_model(spark, documents, data_dir))
    scored = documents.select(
        "doc_id", _label_is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _tokenize_with_checksums(documents: DataFrame) -> DataFrame:
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(TOKENIZER),
        max_length=SEQUENCE_LENGTH,
        end_id=END_OF_DOCUMENT,
        word_by_word=True,
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def _label_is_held_out() -> Column:
    return in_fold(F.col("doc_id"), 4, 2)
