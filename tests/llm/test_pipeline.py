"""Test that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm.packing import assemble_sequences
from quotelake.llm.queries import END_OF_DOCUMENT, TOKENIZER, read_corpus_table
from quotelake.llm.secrets import PLACEHOLDER, SecretScanner
from quotelake.llm.tokens import resolve_tokenizer_path
from quotelake.session import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def words(rows):
    return sum(len((row.text or "").encode().split()) for row in rows)


def test_each_stage_transforms_corpus_with_edge_case_rows(spark, data_dir):
    edge_cases = documents(spark, make_edge_case_rows()).withColumn(
        "doc_id", F.col("doc_id") + 10**6
    )
    docs = read_corpus_table(spark, data_dir, "documents").unionByName(
        edge_cases, allowMissingColumns=True
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, redacted, mixed, packed = (
        result.collect() for result in results
    )

    labels = dict(
        read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    counts_before, counts_after = (
        Counter(labels.get(row.doc_id) for row in rows) for rows in (raw, non_toxic)
    )
    assert (
        counts_after[1] < 0.2 * counts_before[1]
        and counts_after[0] > 0.97 * counts_before[0]
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated) < len(
        non_toxic
    ) and set(deduplicated) <= set(non_toxic)
    scanner = SecretScanner()
    assert len(redacted) == len(deduplicated) and not any(
        scanner.spans(row.text or "") for row in redacted
    )
    assert {row.text for row in deduplicated if not scanner.spans(row.text or "")} <= {
        row.text for row in redacted
    }
    assert any(PLACEHOLDER in row.text for row in mixed) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert words(mixed) == pytest.approx(1.5 * words(redacted), abs=12)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pack_stage_preserves_all_tokens(spark, data_dir):
    rows = [(n, generate_text(n, 900 * n), "a") for n in range(6)]
    packed = corpus_pipeline.pack(spark, documents(spark, rows), data_dir)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = [[] for _ in rows]
    for row in packed.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    assert tokens_by_doc == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for _, text, _ in rows
    ]


def test_empty_corpus_returns_no_pieces(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
