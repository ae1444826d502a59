"""Mix sources to target weights with exact word counts, using only built-in Spark functions.

Each source's documents are ordered pseudo-randomly by hash. The source is read in that order, epoch after epoch, until
its word budget is exhausted; the document that crosses the budget is truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.columns import NOT_SPACE, column, first_words, clean_text, word_count
from quotelake.llm.prefix_sums import with_prefix_sum
from quotelake.operators.salting import SaltedFacts
from quotelake.session import materialize

ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError("A mix needs a share of at least 0 and at least one epoch")


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    sources = (
        documents.select(column(source_column).alias("source"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    # The sort is distributed. The global index is the index within a partition (lower 33 bits) plus its offset.
    index_exprs = (
        "spark_partition_id() AS task",
        f"monotonically_increasing_id() % {1 << 33} AS place",
    )
    indexed = materialize(sources.selectExpr("source", *index_exprs), "sources")
    offset = (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias(
        "before"
    )
    weight = F.get(
        F.lit(list(map(float, weights))),
        F.expr(f"int((before + place) % {len(weights)})"),
    ).alias("weight")
    return indexed.join(
        indexed.groupBy("task").count().select("task", offset), "task"
    ).select("source", weight)


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words to sample from each document, given a ``weight`` for each ``source``.

    Returns the id, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` and ``source``. Per source,
    ``taken`` sums to the rounded target. Null is a valid source; a source without a positive weight contributes
    nothing. Null or empty text has size 0, duplicate rows count separately, and empty input returns no rows.
    """
    allocated = _with_epoch_allocation(documents, weights, config)
    partial_epoch_words = F.greatest(F.lit(0), F.least("size", "left"))
    taken = (F.col("epochs") * F.col("size") + partial_epoch_words).alias("taken")
    return allocated.select(
        F.col("id").alias(config.id_column),
        "size",
        "source_size",
        "target",
        taken,
        "origin.source",
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, once per epoch with all columns, truncating each source's last text.

    Documents without words are dropped. Each source's plan reduces to a cutoff key, so the texts are filtered against
    that key and never sorted.
    """
    cutoff = F.max(
        F.when((F.col("left") > 0) & (F.col("size") > 0), F.struct("key", "left"))
    ).alias("end")
    cutoffs = materialize(
        _with_epoch_allocation(documents, weights, config)
        .groupBy("origin", "epochs")
        .agg(cutoff),
        "mix-ends",
    )
    non_empty = documents.filter(clean_text(config.text_column).rlike(NOT_SPACE))
    keyed = non_empty.select(
        F.struct("*").alias("row"),
        _source_key(config.source_column),
        _random_key(config),
    )
    joined = SaltedFacts(keyed, ["origin"], "key").join(cutoffs)

    num_copies = F.col("epochs") + F.when(F.col("key") < F.col("end.key"), 1).otherwise(
        0
    )
    full_documents = joined.select(
        "row", F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
    ).select("row.*")
    return full_documents.union(
        _truncate_to_budget(joined.filter(F.col("key") == F.col("end.key")), config)
    )


def _source_key(source_column: str) -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return F.struct(column(source_column).alias("source")).alias("origin")


def _random_key(config: MixConfig) -> Column:
    return F.xxhash64(
        F.lit(config.seed), column(config.id_column), clean_text(config.text_column)
    ).alias("key")


def _with_epoch_allocation(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each document's size, its source's full ``epochs``, and the budget ``left`` for it in the last epoch."""
    size = word_count(clean_text(config.text_column)).alias("size")
    doc_sizes = documents.select(
        column(config.id_column).alias("id"),
        _source_key(config.source_column),
        _random_key(config),
        size,
    )
    doc_sizes = materialize(doc_sizes, "mix-sizes")
    budgets = _allocate_source_budgets(doc_sizes, weights, config)
    with_budgets = SaltedFacts(doc_sizes, ["origin"], "key").join(budgets)
    with_offsets = with_prefix_sum(
        with_budgets, "before", F.col("size"), F.col("origin"), F.col("key")
    )
    return with_offsets.withColumn("left", F.col("remainder") - F.col("before"))


def _allocate_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing whatever exceeds a source's capacity."""
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    valid_weights = valid_weights.groupBy(_source_key("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(valid_weights, "origin", "left")
    )
    sources = materialize(sources, "source-sizes")
    weight = F.col("weight")
    capacity = F.when(
        weight.isNotNull(), F.col("source_size") * config.max_epochs
    ).otherwise(0)

    # Water-filling: the rate (words per unit of weight) rises as the excess of capped sources is redistributed.
    rate, next_rate = -1.0, 0.0
    while next_rate is not None and next_rate > rate * (1 + ROUNDING_TOLERANCE):
        rate = next_rate
        is_capped = capacity <= weight * next_rate
        remaining_budget = F.sum("source_size") * float(config.share) - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_rate = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped, weight))
        ).first()[0]
    targets = sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * rate)
    )
    return targets.selectExpr(
        "origin",
        "source_size",
        "target",
        "CAST(round(target) AS BIGINT) DIV greatest(source_size, 1) AS epochs",
        "CAST(round(target) AS BIGINT) % greatest(source_size, 1) AS remainder",
    )


def _truncate_to_budget(cutoff_rows: DataFrame, config: MixConfig) -> DataFrame:
    """Truncate each source's last document to the remaining budget. Duplicates of that row consume it one by one."""
    text = F.col("row").getField(config.text_column)
    size = word_count(text)
    duplicate_index = (
        F.row_number().over(Window.partitionBy("origin").orderBy("key")) - 1
    )
    in_budget = cutoff_rows.withColumn(
        "left", F.col("end.left") - duplicate_index * size
    ).filter("left > 0")
    truncated = F.when(
        F.col("left") < size, first_words(text, F.col("left"))
    ).otherwise(text)
    fields = cutoff_rows.schema["row"].dataType.names
    return in_budget.select(
        [
            (truncated if name == config.text_column else F.col("row")[name]).alias(
                name
            )
            for name in fields
        ]
    )
