"""Audit columns that track the clean table's load history, for tables that do not generate them automatically."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.stores.tables import Table

MAX_WRITE_TASKS = 10_000


def append_load(table: Table, quotes: DataFrame) -> None:
    """Append quotes with the next ``load_id``, a ``loaded_at`` timestamp and a ``row_id`` above all existing ones.

    Tasks generate interleaved row IDs without coordinating, so the IDs are not consecutive.
    """
    max_row_id, max_load_id = 0, 0
    if table.exists():
        existing = table.read(allow_empty=True)
        max_row_id, max_load_id = existing.selectExpr(
            "coalesce(max(row_id), 0)", "coalesce(max(load_id), 0)"
        ).first()
    # The lower 33 bits of this ID hold the row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    load_df = quotes.coalesce(MAX_WRITE_TASKS).select(
        (max_row_id + 1 + row_index * MAX_WRITE_TASKS + F.spark_partition_id()).alias(
            "row_id"
        ),
        "*",
        F.lit(max_load_id + 1).cast("long").alias("load_id"),
        F.timestamp_micros(F.lit(time.time_ns() // 1000)).alias("loaded_at"),
    )
    table.append(load_df)
