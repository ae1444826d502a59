"""Upsert and deduplicate an incoming batch against stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted


def outer_join_by_key(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the null-safe full outer join of two DataFrames that are each unique on ``keys``.

    The result has the key columns and the structs ``stored`` and ``batch``, each null where its side has no match.
    """
    join_key = f"struct({', '.join(map(quoted, keys))}) AS _key"

    def pack_columns(df: DataFrame, alias: str) -> DataFrame:
        value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
        return df.selectExpr(join_key, f"struct({value_cols}) AS {alias}")

    return (
        pack_columns(stored_df, "stored")
        .join(pack_columns(batch_df, "batch"), "_key", "full")
        .select("_key.*", "stored", "batch")
    )


def merge_rows(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    tell_unchanged: bool = False,
) -> DataFrame:
    """Upsert a batch into stored rows, both unique on ``keys``, and record each key's outcome in ``action``.

    Batch values take precedence, including nulls. Columns missing from the batch keep their stored values. The action
    is ``inserted``, ``updated`` or ``kept``; with ``tell_unchanged``, a no-op update is reported as ``unchanged``.
    """
    stored_cols = [name for name in stored_df.columns if name not in keys]
    batch_cols = [name for name in batch_df.columns if name not in keys]
    shared_cols = [quoted(name) for name in batch_cols if name in stored_cols]

    def build_merge_expr(name: str) -> str:
        field = quoted(name)
        if field in shared_cols:
            return f"if(batch IS NULL, stored.{field}, batch.{field}) AS {field}"
        return f"batch.{field}" if name in batch_cols else f"stored.{field}"

    is_unchanged = " AND ".join(
        [
            str(tell_unchanged),
            *(f"stored.{field} <=> batch.{field}" for field in shared_cols),
        ]
    )
    return outer_join_by_key(stored_df, batch_df, keys).selectExpr(
        *map(quoted, keys),
        *map(build_merge_expr, dict.fromkeys(batch_cols + stored_cols)),
        f"""CASE WHEN stored IS NULL THEN 'inserted' WHEN batch IS NULL THEN 'kept'
                 WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action""",
    )


def find_new_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct batch rows that are not already stored. Nulls match, NaNs match and -0.0 matches 0.0.

    Aggregates over a union instead of using an anti-join, so both sides are partially deduplicated before the shuffle.
    """
    columns = [quoted(name) for name in batch_df.columns]
    union_df = batch_df.selectExpr(*columns, "false AS _stored").union(
        stored_df.selectExpr(*columns, "true AS _stored")
    )
    return (
        union_df.groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def prune_to_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return stored rows whose key hash is in the batch. Stored rows are not shuffled if the batch is small."""
    key_hash = F.xxhash64(*map(quoted, keys))
    return stored_df.join(
        batch_df.select(key_hash.alias("_key")).distinct(),
        key_hash == F.col("_key"),
        "left_semi",
    )


def collect_distinct_dates(df: DataFrame, date_col: str = "date") -> list[str | None]:
    """Collect the distinct values of a date column for pruning reads. The result is bounded at one value per day."""
    return [
        day
        for (day,) in df.select(date_col)
        .distinct()
        .select(F.col(date_col).cast("string"))
        .collect()
    ]
