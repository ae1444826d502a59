"""A clean-layer load that can be interrupted at any point and resumed."""

import datetime
import logging

from pyspark.sql import DataFrame

from quotelake import storage
from quotelake.functions.clock import in_dates, utc_date
from quotelake.operators.layers import cast_quotes
from quotelake.operators.merge import collect_distinct_dates
from quotelake.schemas import CLEAN_SCHEMA
from quotelake.sinks.files import overwrite_partitions
from quotelake.sources.files import partition_name, read_folder
from quotelake.stores.tables import Table

BATCH_COLUMN = "load_date"
FOLDER, TABLE = SINKS = ("folder", "table")
DAYS_PER_SCAN = 31

log = logging.getLogger(__name__)


def load_clean_by_day(
    raw_df: DataFrame,
    folder: str,
    table: Table,
    max_writes: int | None = None,
    days_per_scan: int = DAYS_PER_SCAN,
) -> int:
    """Clean ``raw_df`` by UTC landing day, oldest first, writing each day to the folder and then the table.

    Completed writes are checkpointed in a journal in the folder and skipped on later calls. An interrupted write is
    safe to retry because it overwrites its own day in either sink. A day's data must be complete before it is loaded,
    as checkpointed days are not reprocessed.

    Each scan of ``raw_df`` writes up to ``days_per_scan`` days to the folder, avoiding one scan per day of a backlog.
    ``max_writes`` stops the load early, e.g. to fit a maintenance window. Returns the number of writes still pending.
    """
    journal = _journal(raw_df, folder)
    pending = pending_writes(raw_df, folder)
    scheduled = pending[:max_writes]
    for start in range(0, len(scheduled), days_per_scan * len(SINKS)):
        writes = scheduled[start : start + days_per_scan * len(SINKS)]
        if days := [day for day, sink in writes if sink == FOLDER]:
            overwrite_partitions(_clean_batches(raw_df, days), folder, [BATCH_COLUMN])
            for day in days:
                _write_journal_entry(journal, day, FOLDER)
        for day in (day for day, sink in writes if sink == TABLE):
            batch_df = read_folder(
                raw_df.sparkSession,
                f"{folder}/{partition_name(BATCH_COLUMN, day)}",
                CLEAN_SCHEMA,
            )
            table.put_batch(batch_df, BATCH_COLUMN, datetime.date.fromisoformat(day))
            _write_journal_entry(journal, day, TABLE)
    return len(pending) - len(scheduled)


def pending_writes(raw_df: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Return the (day, sink) pairs not yet recorded in the journal, oldest day first."""
    completed = {
        (record["day"], record["sink"]) for record in _journal(raw_df, folder).records()
    }
    days = sorted(
        collect_distinct_dates(raw_df.select(utc_date("landed_at").alias("date")))
    )
    return [
        (day, sink) for day in days for sink in SINKS if (day, sink) not in completed
    ]


def _clean_batches(raw_df: DataFrame, days: list[str]) -> DataFrame:
    # Unlike the filter on the list of days, a range predicate is pushed down to the scan and can skip files.
    in_range_df = raw_df.filter(
        f"landed_at BETWEEN TIMESTAMP'{days[0]} 00:00:00Z' AND TIMESTAMP'{days[-1]} 23:59:59.999999Z'"
    )
    batches_df = in_range_df.withColumn(BATCH_COLUMN, utc_date("landed_at")).filter(
        in_dates(days, BATCH_COLUMN)
    )
    return cast_quotes(batches_df, [BATCH_COLUMN]).distinct()


def _write_journal_entry(journal: storage.Journal, day: str, sink: str) -> None:
    journal.append({"day": day, "sink": sink})
    log.info("The batch of %s has reached the %s", day, sink)


def _journal(raw_df: DataFrame, folder: str) -> storage.Journal:
    return storage.Journal(raw_df.sparkSession, f"{folder}/_journal")
