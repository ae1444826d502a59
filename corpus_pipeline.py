"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage consumes the full output of the previous one. That output is materialized to shared storage before the next
stage starts, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.mixing import assign_cyclic_weights, mix_documents
from quotelake.llm.secrets import learn_identifiers, redact_secrets
from quotelake.llm.simhash import drop_near_duplicates
from quotelake.llm.toxicity import drop_toxic
from quotelake.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the toxicity labels in ``sf_dir``."""
    return drop_toxic(
        docs,
        queries.build_toxicity_model(spark, docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_CONFIG)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, keeping all documents."""
    return _with_char_counts(redact_secrets(docs, learn_identifiers(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, emitting each document with its original id once per epoch that includes it.

    The last document of each source is truncated to fit the budget.
    """
    return _with_char_counts(
        mix_documents(
            docs,
            assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
            queries.MIX_CONFIG,
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning every chunk with its token ids and position."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks. Empty input yields no rows."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
