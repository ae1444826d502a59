"""Exact ranks, quantiles and running totals for groups that may be too large for a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import materialize

VALUES_PER_TASK = 1_000_000


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return distinct rows with their count in ``copies``, ranked by ``value_col`` (finite or null) within ``keys``.

    ``last_rank`` is the cumulative count of the group's non-null values, including ties, and ``value_count`` is the
    total. Group the result by ``keys`` and aggregate with ``median``, ``nearest_rank`` and ``count_rows_where``.

    Spark's built-in exact percentile holds a whole group in one task's memory, so this pre-aggregates duplicates
    instead. If a group still exceeds ``max_per_task`` rows, the data is range-partitioned into roughly equal parts,
    however tightly the values cluster. Partitions are ranked independently, and only their sizes are combined.
    """
    counts_df = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies")), "tally"
    )
    weight = F.when(F.col(value_col).isNotNull(), F.col("copies")).otherwise(0)
    if counts_df.groupBy(*keys).count().filter(F.col("count") > max_per_task).isEmpty():
        running_count, total = _running_and_group_totals(weight, keys, [value_col])
        return counts_df.withColumns({"value_count": total, "last_rank": running_count})

    partitioned_df = materialize(
        counts_df.repartitionByRange(*keys, value_col).withColumn(
            "_band", F.spark_partition_id()
        ),
        "bands",
    )
    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = partitioned_df.withColumn("_group", F.struct(*keys))
    running_count, total = _running_and_group_totals(
        F.col("_size"), ["_group"], ["_band"]
    )
    sizes_df = keyed_df.groupBy("_band", "_group").agg(F.sum(weight).alias("_size"))
    offsets_df = sizes_df.select(
        "_band",
        "_group",
        (running_count - F.col("_size")).alias("_before"),
        total.alias("value_count"),
    )
    local_rank, _ = _running_and_group_totals(weight, ["_band", "_group"], [value_col])
    ranked_df = keyed_df.join(offsets_df, ["_band", "_group"]).withColumn(
        "last_rank", F.col("_before") + local_rank
    )
    return ranked_df.drop("_band", "_group", "_before")


def median(value: Column) -> Column:
    """Aggregate ranked rows to their median, averaging the two middle values when the count is even."""
    lower_rank = F.expr("(value_count + 1) div 2")
    upper_rank = F.expr("value_count div 2 + 1")
    return (_value_at_rank(value, lower_rank) + _value_at_rank(value, upper_rank)) / 2


def nearest_rank(value: Column, percent: int) -> Column:
    """Aggregate ranked rows to the smallest value with at least ``percent`` percent of values at or below it."""
    return _value_at_rank(value, F.expr(f"(value_count * {percent} + 99) div 100"))


def count_rows_where(condition: Column) -> Column:
    """Aggregate ranked rows to the number of original rows that meet a condition."""
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, max_group_size: int
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group, using Spark's cheaper built-in if groups fit in one task."""
    if max_group_size <= VALUES_PER_TASK:
        return df.groupBy(*keys).agg(F.median(value_col).alias(value_col))
    return (
        rank_values(df.select(*keys, value_col), keys, value_col)
        .groupBy(*keys)
        .agg(median(F.col(value_col)).alias(value_col))
    )


def running_total(df: DataFrame, order_by: Sequence[str], count_col: str) -> DataFrame:
    """Add ``total_before``, the sum of ``count_col`` over all preceding rows, and ``grand_total``.

    ``order_by`` must be unique. Each range partition is summed by its own task, and only the subtotals are collected
    to the driver. Range boundaries are sampled, so the data is materialized to give both steps the same partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    subtotals = dict(partitioned_df.groupBy("_range").agg(F.sum(count_col)).collect())
    offsets = [
        0,
        *itertools.accumulate(
            subtotals.get(partition_id, 0)
            for partition_id in range(max(subtotals, default=0) + 1)
        ),
    ]
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    local_sum, _ = _running_and_group_totals(F.col(count_col), ["_range"], order_by)
    totals = {
        "total_before": partition_offset + local_sum - F.col(count_col),
        "grand_total": F.lit(offsets[-1]),
    }
    return partitioned_df.withColumns(totals).drop("_range")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank_no``. Each task applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def _value_at_rank(value: Column, rank: Column) -> Column:
    return F.min(F.when(F.col("last_rank") >= rank, value))


def _running_and_group_totals(
    amount: Column, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column]:
    """Return window expressions for the running total of ``amount`` (including ties) and its group total."""
    running_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(amount).over(running_window), F.sum(amount).over(group_window)
