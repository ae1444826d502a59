"""Distributed prefix sums (running totals) within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.columns import unique_column_name

RANGES_PER_TASK = 4


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group_key: Column,
    sort_key: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``sort_key``, a 64-bit hash.

    Hashes are uniform, so their leading bits split every group into balanced key ranges without sampling. Each range is
    sorted and summed independently, then offset by the total of the preceding ranges. A skewed group is therefore
    spread over all partitions, and the result does not depend on the partition count. Null is a valid group; the order
    of rows with equal sort keys is unspecified.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading_bits = F.shiftright(
        sort_key, 64 - (RANGES_PER_TASK * num_partitions).bit_length()
    )
    range_column = unique_column_name(df, "key_range")
    offset_column = unique_column_name(df, "range_start")
    bucketed = df.withColumn(
        range_column, F.struct(group_key.alias("group"), leading_bits.alias("number"))
    )

    totals = bucketed.groupBy(range_column).agg(F.sum(value).alias("total"))
    range_window = Window.partitionBy(f"{range_column}.group").orderBy(
        f"{range_column}.number"
    )
    offsets = totals.select(
        range_column,
        (F.sum("total").over(range_window) - F.col("total")).alias(offset_column),
    )

    row_window = (
        Window.partitionBy(range_column)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col(offset_column) + F.sum(value).over(row_window) - value
    return (
        bucketed.join(offsets, range_column)
        .withColumn(output_column, prefix_sum)
        .drop(range_column, offset_column)
    )
