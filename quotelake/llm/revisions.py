"""Diff document versions by fingerprint, either across columns of one table or between two corpora."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm import fingerprints
from quotelake.llm.columns import column, clean_text
from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize


def compare_texts(df: DataFrame, original: str, revisions: Sequence[str]) -> DataFrame:
    """Replace the named text columns with serialized fingerprints and compare each revision with the original.

    Adds or replaces ``<revision>_difference`` with the fields of ``fingerprints.compare_fingerprints``. Null text is
    treated as empty, duplicate rows are preserved, and empty input returns no rows.
    """
    text_columns = (original, *revisions)
    fingerprinted = df.withColumns(
        {name: fingerprints.build_fingerprint(column(name)) for name in text_columns}
    )
    serialized = {
        name: fingerprints.serialize_sketch(column(name)["table"])
        for name in text_columns
    }
    differences = {
        f"{name}_difference": fingerprints.compare_fingerprints(
            column(original), column(name)
        )
        for name in revisions
    }
    return fingerprinted.withColumns(serialized | differences)


def compare_corpora(
    old: DataFrame, new: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the ``removed`` and ``added`` paragraph digests and final sketch ``width`` for each id in either corpus.

    Texts are read once and never shuffled. The two versions of a document are compared as fixed-size sketches. Only
    those whose difference fails to decode are retried, with increasingly wide sketches built from the stored digests.

    Missing documents and null texts have no paragraphs. Null is a valid id. Duplicate ids within a corpus resolve to
    the text with the smallest hash. Two empty corpora return no rows.
    """

    def compute_digests(corpus: DataFrame, is_new: bool) -> DataFrame:
        # Wrap the id in a struct to make the join key null-safe.
        key = F.struct(column(id_column).alias("id")).alias("key")
        text = clean_text(text_column)
        digests = fingerprints.paragraph_digests(text).alias("digests")
        return corpus.select(
            key,
            F.lit(is_new).alias("is_new"),
            F.xxhash64(text).alias("text_hash"),
            digests,
        )

    # The row ids are only used to salt hot keys, and are generated in the task that writes them.
    versions = (
        compute_digests(old, False)
        .union(compute_digests(new, True))
        .withColumn("row", F.monotonically_increasing_id())
    )
    pending = materialize(versions, "paragraph-digests")
    width = fingerprints.INITIAL_WIDTH
    results = []
    while True:
        diffs = materialize(_diff_versions(pending, width), "differences")
        results.append(
            diffs.filter("complete").select(
                F.col("key.id").alias(id_column), "removed", "added", "width"
            )
        )
        retry_keys = diffs.filter("NOT complete").select("key")
        if retry_keys.isEmpty():
            return functools.reduce(DataFrame.union, results)
        pending = materialize(
            SaltedFacts(pending, ["key"], "row").join(retry_keys, "semi"),
            "stuck-digests",
        )
        width *= fingerprints.GROWTH_FACTOR


def _diff_versions(versions: DataFrame, width: int) -> DataFrame:
    def select_sketch(condition: Column) -> Column:
        return F.coalesce(
            F.min_by("table", F.when(condition, F.col("text_hash"))),
            F.array().cast(fingerprints.SKETCH_SCHEMA),
        )

    sketched = versions.withColumn(
        "table", fingerprints.build_sketch(F.col("digests"), width)
    )
    is_new = F.col("is_new")
    paired = sketched.groupBy("key").agg(
        select_sketch(~is_new).alias("old"), select_sketch(is_new).alias("new")
    )
    # Using a generator decodes the difference once instead of once per field.
    return paired.select(
        "key",
        F.inline(
            F.array(fingerprints.decode_difference(F.col("old"), F.col("new"), width))
        ),
    )
