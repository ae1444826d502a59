"""Test the built-in corpus queries against reference SQL where available, on held-out rows, and on empty tables."""

import zlib
from pathlib import Path

import pytest

from quotelake.llm import queries, sql
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import run_sql

REFERENCE_SQL_BY_QUERY = {
    queries.mix_sources: sql.SOURCE_TARGETS,
    queries.score_language: sql.UNIGRAM_SCORES,
    queries.find_secrets: sql.SECRETS_PER_FORMAT,
    queries.embedding_groups: sql.COSINE_GROUPS,
}
QUERIES_WITHOUT_SQL = (
    queries.pack_sequences,
    queries.shard_documents,
    queries.score_toxicity,
    queries.simhash_groups,
)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL_BY_QUERY[query], data_dir)
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_SQL],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_shard_metadata_matches_text_and_rows_move_only_to_new_shard(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.shard_documents(spark, data_dir).collect():
        text_bytes = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert 0 <= row.shard < queries.NUM_SHARDS and row.grown_shard in (
            row.shard,
            queries.NUM_SHARDS,
        )
    assert not texts


def test_packing_wastes_under_two_percent(spark, data_dir):
    packed = queries.pack_sequences(spark, data_dir)
    num_tokens, num_sequences = packed.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens > 0.98 * num_sequences * queries.SEQUENCE_LENGTH


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    labelled = queries.score_toxicity(spark, dataset_dir).join(
        queries.read_corpus_table(spark, dataset_dir, "labels"), "doc_id"
    )
    outcomes = collect_rows(labelled.filter("held_out").select("predicted", "toxic"))
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (1, 0)
    ) and true_positives > 9 * outcomes.count((0, 1))
