"""Incremental loads. Each reads and rewrites only the dates present in its batch."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import storage
from quotelake.functions.clock import Dates, not_in_dates, in_dates
from quotelake.operators.latest import has_full_key, latest_per_key, latest_quotes
from quotelake.operators.layers import curate_quotes, cast_quotes
from quotelake.operators.merge import collect_distinct_dates, merge_rows, find_new_rows
from quotelake.schemas import QUOTE_KEY
from quotelake.session import materialize
from quotelake.sinks.files import append_new_rows
from quotelake.stores.collections import Collection
from quotelake.stores.dated import DatePartitionedFolder
from quotelake.stores.tables import Table
from quotelake.stores.versioned import VersionedFolder

log = logging.getLogger(__name__)


class AppendResult(NamedTuple):
    """The appended rows, with the input (``offered``) and ``appended`` row counts."""

    rows: DataFrame
    offered: int
    appended: int


def append_unseen(raw: DataFrame, table: Table) -> AppendResult:
    """Cast raw quotes and append those not already in the clean table, so reruns are idempotent.

    Rows are compared on all columns, so a restated quote counts as new even though its key already exists.
    """
    batch = cast_quotes(raw)
    counts_by_date = dict(
        batch.groupBy("date").count().selectExpr("string(date)", "count").collect()
    )
    existing = (
        table.read(allow_empty=True).filter(in_dates(counts_by_date))
        if table.exists()
        else batch.limit(0)
    )
    new_rows = materialize(find_new_rows(batch, existing), "new-rows")
    table.append(new_rows)
    result = AppendResult(new_rows, sum(counts_by_date.values()), new_rows.count())
    skipped = result.offered - result.appended
    log.info(
        "%s: %d rows offered, %d skipped, %d appended",
        table.name,
        result.offered,
        skipped,
        result.appended,
    )
    return result


def upsert_quotes(
    raw: DataFrame, target: VersionedFolder, quarantine_path: str
) -> DataFrame:
    """Upsert late and restated raw quotes into a table with one row per key; return its rows with an ``action`` column.

    Records with an incomplete key cannot be matched and are appended unmodified to ``quarantine_path``, only once.
    """
    typed = cast_quotes(
        raw.withColumn("record", F.struct("*")), ["record_id", "record"]
    )
    if invalid_count := append_new_rows(
        typed.filter(~has_full_key()).select("record.*"), quarantine_path
    ):
        log.warning(
            "%d records lack a date, hour or symbol; see %s",
            invalid_count,
            quarantine_path,
        )
    batch = latest_quotes(typed, "record_id")
    existing = target.read()
    dates = collect_distinct_dates(typed)
    merged = merge_rows(
        existing.filter(in_dates(dates)), batch, QUOTE_KEY, tell_unchanged=True
    )
    # The action column is not in the table schema, but storing it in the same files avoids a second write.
    return _union_other_dates(target.publish(merged, dates), existing, dates)


def merge_curated(history: DataFrame, collection: VersionedFolder) -> DataFrame:
    """Merge the latest traded version of each quote into a collection, preserving user-added fields.

    Returns the collection's documents with an ``action`` column.
    """
    batch = materialize(_get_latest_trades(history, "row_id"), "batch")
    existing = collection.read()
    dates = collect_distinct_dates(batch)
    merged = merge_rows(existing.filter(in_dates(dates)), batch, QUOTE_KEY)
    collection.publish(merged.drop("action"), dates)
    return _union_other_dates(merged, existing, dates)


def merge_late_quotes(raw: DataFrame, collection: Collection) -> None:
    """Merge the latest traded version of each raw quote into the collection that the curated job appends to."""
    collection.merge(
        _get_latest_trades(cast_quotes(raw, ["record_id"]), "record_id"), QUOTE_KEY
    )


def refresh_curated(history: DataFrame, layer: DatePartitionedFolder) -> list[str]:
    """Rebuild the curated partitions that have new data since the last refresh, and return their dates.

    The layer holds the latest version of each quote, provided that version is a trade. A high-water mark in its folder
    tracks the last processed load and advances only after the partitions are written. Loads must be atomic.
    """
    journal = storage.Journal(layer.spark, f"{layer.path}/_marks")
    watermark = journal.last()
    new_rows = (
        history.filter(
            F.col("loaded_at") > F.timestamp_micros(F.lit(watermark["loaded_at"]))
        )
        if watermark
        else history
    )
    last_loads = new_rows.groupBy("date").agg(
        F.unix_micros(F.max("loaded_at")).alias("loaded_at")
    )
    last_load_by_date = dict(
        last_loads.selectExpr("string(date)", "loaded_at").collect()
    )
    dates = sorted(filter(None, last_load_by_date))
    if dates:
        layer.rebuild(
            curate_quotes(latest_quotes(history.filter(in_dates(dates)), "row_id")),
            dates,
        )
    if last_load_by_date:
        journal.append({"loaded_at": max(last_load_by_date.values())})
    return dates


def _get_latest_trades(quotes: DataFrame, order_column: str) -> DataFrame:
    return latest_per_key(
        curate_quotes(quotes, keep=[order_column]), QUOTE_KEY, order_column
    ).drop(order_column)


def _union_other_dates(
    merged: DataFrame, existing: DataFrame, dates: Dates
) -> DataFrame:
    return merged.unionByName(
        existing.filter(not_in_dates(dates)).withColumn("action", F.lit("kept"))
    )
