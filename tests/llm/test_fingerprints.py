"""Test paragraph sketch subtraction and decoding against exact set differences."""

import pytest
import xxhash
from pyspark.sql import functions as F

from quotelake.llm.fingerprints import (
    NUM_HASHES,
    INITIAL_WIDTH,
    compare_fingerprints,
    build_fingerprint,
    parse_sketch,
    decode_difference,
    serialize_sketch,
)
from quotelake.session import create_small_dataframe
from tests.compare import get_physical_plan
from tests.llm.corpus import make_edge_case_rows


def make_paragraphs(start, stop):
    return "\n".join(f"Paragraph {i} é" for i in range(start, stop))


def digests(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def test_decoding_recovers_exact_paragraph_difference(spark):
    pairs = [(make_paragraphs(0, 3 * n), make_paragraphs(n, 4 * n)) for n in range(60)]
    pairs += [
        (make_paragraphs(0, 20_000), make_paragraphs(9000, 30_000)),
        ("a\r\n\r\n b\na", "b\na"),
        ("a", None),
    ]
    pairs += [
        (text, other) for _, text, _ in make_edge_case_rows() for other in (text, "")
    ]
    versions_df = create_small_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, cells string, digests string",
    )
    diff_df = versions_df.select(
        "n",
        compare_fingerprints(
            build_fingerprint(F.col("cells")), build_fingerprint(F.col("digests"))
        ).alias("it"),
    )
    widths = set()
    for pair_index, diff in diff_df.collect():
        old, new = map(digests, pairs[pair_index])
        assert diff.complete and (sorted(diff.removed), sorted(diff.added)) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert diff.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        widths.add(diff.width)
    assert min(widths) == INITIAL_WIDTH < max(
        widths
    ) and "Python" not in get_physical_plan(diff_df)


def test_serialized_sketches_recover_small_edit_in_long_text(spark):
    rows = [
        (make_paragraphs(0, 3000), make_paragraphs(shift, 3000 + shift), shift)
        for shift in (0, 3, 500)
    ] + [(None, "", -1)]
    versions_df = create_small_dataframe(
        spark, rows, "old string, new string, shift int"
    )
    serialized_df = versions_df.select(
        "shift",
        *(
            serialize_sketch(build_fingerprint(F.col(name))["table"]).alias(name)
            for name in ("old", "new")
        ),
    )
    decoded_df = serialized_df.withColumn(
        "found",
        decode_difference(parse_sketch(F.col("old")), parse_sketch(F.col("new"))),
    )
    empty, unchanged, edited, rewritten = sorted(decoded_df.collect())
    assert (
        empty.old == empty.new == "[]"
        and unchanged.old == unchanged.new
        and unchanged.old.count(",") < NUM_HASHES * INITIAL_WIDTH
    )
    assert edited.found.complete and set(edited.found.removed) == digests(
        make_paragraphs(0, 3)
    )
    assert (
        set(edited.found.added) == digests(make_paragraphs(3000, 3003))
        and not rewritten.found.complete
    )
