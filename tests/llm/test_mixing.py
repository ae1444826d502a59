"""Test source mixing against a reference implementation of token budget redistribution."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from quotelake.llm.prefix_sums import with_prefix_sum
from quotelake.session import scoped_settings, create_small_dataframe
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    (n, generate_text(n, 5 + n % 40), "hot" if n % 3 else f"s{n % 7}")
    for n in range(120)
] + make_edge_case_rows(3000)
ROWS.append((950, "", "wordless"))


def count_tokens(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(rows):
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += count_tokens(text)
    sorted_sources = sorted(token_counts, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        rate = (1.5 * token_counts.total() - sum(capped.values())) / sum(
            weights[s] for s in token_counts if s not in capped
        )
        newly_capped = {
            s: 2 * token_counts[s]
            for s in token_counts
            if s not in capped and rate * weights[s] > 2 * token_counts[s]
        }
        if not newly_capped:
            return {source: rate * weights[source] for source in token_counts} | capped
        capped |= newly_capped


def test_truncates_each_source_at_budget_regardless_of_partitioning(spark):
    corpus_df = documents(spark, ROWS)
    targets = compute_redistributed_targets(ROWS)
    plan_df = plan_mix(corpus_df, assign_cyclic_weights(corpus_df, (3, 1, 2)))
    actual = collect_rows(plan_df)
    tokens_by_source = Counter()
    truncated_counts = Counter()
    for _, doc_tokens, _, target, selected_tokens, source in actual:
        assert (
            target == pytest.approx(targets[source])
            and 0 <= selected_tokens <= 2 * doc_tokens
        )
        tokens_by_source[source] += selected_tokens
        truncated_counts[source] += bool(doc_tokens and selected_tokens % doc_tokens)
    assert Counter((row[0], row[1]) for row in actual) == Counter(
        (doc_id, count_tokens(text)) for doc_id, text, _ in ROWS
    )
    assert (
        all(
            abs(tokens_by_source[source] - target) <= 0.5
            for source, target in targets.items()
        )
        and max(truncated_counts.values()) == 1
    )
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            collect_rows(
                plan_mix(
                    corpus_df.coalesce(1), assign_cyclic_weights(corpus_df, (3, 1, 2))
                )
            )
            == actual
        )


def test_mix_matches_budget_and_preserves_columns(spark):
    corpus_df = documents(spark, ROWS)
    mixed_df = mix_documents(corpus_df, assign_cyclic_weights(corpus_df, (3, 1, 2)))
    tokens_by_source = Counter()
    for doc_id, text, source, *extra_values in mixed_df.collect():
        assert any(row[0] == doc_id and (row[1] or "").startswith(text) for row in ROWS)
        assert tuple(extra_values) == CONFLICTING_COLUMN_NAMES
        tokens_by_source[source] += count_tokens(text)
    assert mixed_df.dtypes == corpus_df.dtypes
    assert all(
        abs(tokens_by_source[source] - target) <= 0.5
        for source, target in compute_redistributed_targets(ROWS).items()
    )


def test_truncates_within_duplicate_rows_and_excludes_unweighted_sources(spark):
    corpus_df = documents(
        spark, [(1, " a  b\nc d", "kept")] * 4 + [(2, "e f g h", "unweighted")]
    )
    weights_df = create_small_dataframe(
        spark, [("kept", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mix_documents(corpus_df, weights_df, MixConfig(share=0.55))
    assert collect_rows(mixed_df.select("text")) == [
        (" a  b\nc",),
        (" a  b\nc d",),
        (" a  b\nc d",),
    ]


def test_prefix_sum_matches_window_sum_and_distributes_skewed_group(spark):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 10 = 0, NULL, 'hot') AS group", "xxhash64(id) AS key"
    )
    expected_sum = F.sum("id").over(Window.partitionBy("group").orderBy("key")) - F.col(
        "id"
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        prefix_sum_df = with_prefix_sum(
            df, "before", F.col("id"), F.col("group"), F.col("key")
        )
        actual = prefix_sum_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row.before) for row in actual) == collect_rows(
        df.select("id", expected_sum)
    )
    assert max(Counter(row.task for row in actual).values()) < 2000
