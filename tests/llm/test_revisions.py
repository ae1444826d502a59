"""Test revision diffs against set differences of lines. All texts are synthetic."""

import re

import xxhash

from quotelake.llm.fingerprints import INITIAL_WIDTH
from quotelake.llm.revisions import compare_corpora, compare_texts
from tests.compare import get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, make_edge_case_rows


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def digest(text):
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)


def get_paragraph_hashes(rows, doc_id):
    text = min(
        (text or "" for row_doc_id, text, _ in rows if row_doc_id == doc_id),
        key=digest,
        default="",
    )
    return {
        digest(trimmed) for line in text.split("\n") if (trimmed := line.strip(" \t\r"))
    }


def test_corpus_diff_matches_line_set_difference(spark):
    before = {1: range(3000), 2: range(150), 3: range(5), 4: range(9)}
    after = {
        1: range(2, 3001),
        2: range(100, 250),
        4: range(8, -1, -1),
        5: range(3),
        902: [7],
        906: [8],
        None: [9],
    }
    old_rows = [
        (doc_id, make_paragraphs(numbers), "a") for doc_id, numbers in before.items()
    ] + make_edge_case_rows(300)
    new_rows = [
        (doc_id, make_paragraphs(numbers), "a") for doc_id, numbers in after.items()
    ] * 2
    diffs = compare_corpora(
        documents(spark, old_rows), documents(spark, new_rows)
    ).collect()
    assert sorted((row.doc_id for row in diffs), key=str) == sorted(
        {row[0] for row in old_rows + new_rows}, key=str
    )
    for row in diffs:
        old_hashes = get_paragraph_hashes(old_rows, row.doc_id)
        new_hashes = get_paragraph_hashes(new_rows, row.doc_id)
        assert (sorted(row.removed), sorted(row.added)) == (
            sorted(old_hashes - new_hashes),
            sorted(new_hashes - old_hashes),
        )
    widths = {row.doc_id: row.width for row in diffs}
    assert widths[1] == widths[4] == INITIAL_WIDTH < widths[2]


def test_skewed_doc_id_is_retried_as_single_document(spark):
    old_corpus = documents(
        spark, [(1, make_paragraphs(range(60)), "a")] * 2500 + [(2, "same", "a")]
    )
    diffs = compare_corpora(old_corpus, documents(spark, [(2, "same", "a")])).collect()
    assert sorted((row.doc_id, len(row.removed), len(row.added)) for row in diffs) == [
        (1, 60, 0),
        (2, 0, 0),
    ]


def test_empty_corpora_return_no_rows(spark):
    empty_corpus = documents(spark, [])
    assert compare_corpora(empty_corpus, empty_corpus).isEmpty()
    assert compare_texts(empty_corpus, "text", ["source"]).isEmpty()


def test_compare_texts_runs_in_jvm_and_preserves_other_columns(spark):
    rows = [
        (1, make_paragraphs(range(4)), make_paragraphs(range(1, 5)), 0),
        (2, None, "", 0),
        (2, None, "", 0),
        (None, "one", None, 0),
    ]
    versions = documents(
        spark, rows, "doc_id long, text string, later string, later_difference int"
    )
    compared = compare_texts(versions, "text", ["later"])
    assert not re.search("Python|Pandas", get_physical_plan(compared))
    diffs = sorted(compared.collect(), key=lambda row: str(row.doc_id))
    assert [row.later_difference.likeness for row in diffs] == [0.6, 1.0, 1.0, 0.0]
    assert [row.text == row.later for row in diffs] == [False, True, True, False]
    assert all(row[name] == name for row in diffs for name in CONFLICTING_COLUMN_NAMES)
