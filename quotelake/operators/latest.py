"""Deduplicate rows to the latest version of each key.

These operators use aggregates rather than window functions: partial aggregation runs before the shuffle, so a key
with billions of versions shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted
from quotelake.functions.clock import has_valid_hour, quote_epoch_hour
from quotelake.schemas import QUOTE_COLUMNS, QUOTE_KEY


def has_full_key() -> Column:
    """Return whether a quote's date, hour and symbol are all non-null. The hour is not range-checked."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in QUOTE_KEY))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, followed by any ``aggregates`` over all rows of the key.

    Null keys are grouped like any other value.
    """
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.expr(f"struct({value_cols})"), order_by).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    select_exprs = (
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    )
    return latest_df.selectExpr(*select_exprs, *aggregates)


def latest_quotes(quotes_df: DataFrame, order_by: str) -> DataFrame:
    """Return the quote columns of the row with the greatest ``order_by`` for each complete key."""
    return latest_per_key(
        quotes_df.filter(has_full_key()).select(*QUOTE_COLUMNS, order_by),
        QUOTE_KEY,
        order_by,
    ).drop(order_by)


def current_quotes(history_df: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Return ``value_cols`` from the last appended version of every quote that has a symbol and a valid hour.

    The result also includes the key and ``hour_no``. Regardless of duplicates in the history, there is at most one
    row per contract and hour (8,784 per contract a year), which bounds the size of downstream window partitions.
    Columns are projected before the shuffle, so fixed-width values use hash aggregation and avoid a sort.
    """
    versions_df = history_df.filter(
        has_valid_hour() & F.col("symbol").isNotNull()
    ).select(*QUOTE_KEY, "row_id", *value_cols)
    value_names = map(quoted, versions_df.drop(*QUOTE_KEY, "row_id").columns)
    latest_exprs = [F.expr(f"max_by({name}, row_id) AS {name}") for name in value_names]
    return versions_df.groupBy(*QUOTE_KEY).agg(
        quote_epoch_hour().alias("hour_no"), *latest_exprs
    )
