"""Compaction and archival for the clean table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import storage
from quotelake.errors import RowCountError
from quotelake.functions.clock import in_dates, utc_date
from quotelake.operators.latest import latest_per_key
from quotelake.operators.merge import collect_distinct_dates
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import (
    DATE,
    LONG,
    QUOTE_COLUMNS,
    QUOTE_HISTORY_SCHEMA,
    build_schema,
)
from quotelake.session import materialize, materialize_split
from quotelake.sinks.files import MAX_ROWS_PER_FILE, write_folder
from quotelake.sources.files import read_folder
from quotelake.stores.tables import Table
from quotelake.stores.versioned import VersionedFolder

COMPACTED_SCHEMA = build_schema(QUOTE_HISTORY_SCHEMA, copies=LONG)
ARCHIVE_SCHEMA = build_schema(QUOTE_HISTORY_SCHEMA, expiry_date=DATE)


def without_copies(history: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the earliest row of each and recording the original row count in ``copies``."""
    return (
        history.groupBy(*QUOTE_COLUMNS)
        .agg(
            F.min("row_id").alias("row_id"),
            F.min_by("load_id", "row_id").alias("load_id"),
            F.min_by("loaded_at", "row_id").alias("loaded_at"),
            _original_row_count(history).alias("copies"),
        )
        .select(*COMPACTED_SCHEMA.names)
    )


def compact(table: VersionedFolder, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Remove duplicates appended by reruns and compact the table into files sorted by hour and symbol.

    Only dates with new rows since the last compaction are rewritten. The new files are committed only if their
    ``copies`` add up to the original row count.
    """
    existing = table.read()
    dates = (
        collect_distinct_dates(existing.filter("copies IS NULL"))
        if "copies" in existing.columns
        else None
    )
    if dates == []:
        return
    history = table.read(dates)

    def validate_row_count(compacted: DataFrame) -> None:
        before, after = (
            df.agg(_original_row_count(df)).first()[0] for df in (history, compacted)
        )
        if before != after:
            raise RowCountError(
                f"The compacted files stand for {after} rows instead of {before}"
            )

    table.publish(
        without_copies(history),
        dates,
        validate_row_count,
        ["hour", "symbol"],
        max_rows_per_file,
    )


def archive_expired(
    live: VersionedFolder, listings: DataFrame, archive_path: str
) -> None:
    """Move the rows of contracts that had expired by the last load to an archive partitioned by expiry date.

    The live table is updated only after the archive is written. If a run fails in between, the next run skips rows
    that are already archived. A column-pruned scan finds the affected dates, and only those are joined and rewritten.
    """
    history = live.read()
    summary = history.groupBy("symbol", "date").agg(
        F.count("*").alias("count"), F.max("loaded_at").alias("loaded_at")
    )
    summary = materialize(summary, "contract-days")
    expired = _get_expired_contracts(
        listings, summary.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    )
    if dates := collect_distinct_dates(summary.join(expired, "symbol")):
        salted = SaltedFacts(live.read(dates), ["symbol"], "row_id", summary)
        rows = materialize(
            salted.join(expired, "left").select(*history.columns, "expiry_date"),
            "expiring",
        )
        _append_to_archive(rows.filter("expiry_date IS NOT NULL"), archive_path)
        live.publish(rows.filter("expiry_date IS NULL").drop("expiry_date"), dates)


def compact_and_archive(
    table: Table, listings: DataFrame, cutoff_micros: int | None, archive_path: str
) -> None:
    """Deduplicate the table and move quotes of contracts that had expired by the cutoff to the archive.

    Intended for the table that the clean job appends to, with or without ``row_id``; its schema is preserved. The
    table is updated only after the archive is written, so the job is idempotent and safe to interrupt at any point.
    """
    history = table.read(allow_empty=True)
    if "row_id" in history.columns:
        distinct = latest_per_key(history, QUOTE_COLUMNS, F.bitwise_not("row_id"))
    else:
        distinct = history.dropDuplicates(list(QUOTE_COLUMNS))
    counts = history.select("symbol", F.lit(1).alias("count"))
    salted = SaltedFacts(
        distinct.withColumn("_quote", F.xxhash64(*QUOTE_COLUMNS)),
        ["symbol"],
        "_quote",
        counts,
    )
    rows = salted.join(_get_expired_contracts(listings, cutoff_micros), "left").select(
        *history.columns, "expiry_date"
    )
    expired, active = materialize_split(
        rows.withColumn("_expired", F.isnotnull("expiry_date")), "_expired", "expiring"
    )
    _append_to_archive(expired, archive_path, QUOTE_COLUMNS)
    table.replace(active.drop("expiry_date"))


def expiry_dates(listings: DataFrame) -> DataFrame:
    """Return each listed symbol with its UTC ``expiry_date``."""
    return listings.select("symbol", utc_date("expires_at").alias("expiry_date"))


def _get_expired_contracts(listings: DataFrame, cutoff_micros: int | None) -> DataFrame:
    return expiry_dates(
        listings.filter(F.unix_micros("expires_at") <= F.lit(cutoff_micros))
    )


def _append_to_archive(
    expired: DataFrame, archive_path: str, key_columns: Sequence[str] = ("row_id",)
) -> None:
    """Append rows to the archive, partitioned by ``expiry_date``, skipping any that are already archived."""
    spark = expired.sparkSession
    if storage.list_names(spark, archive_path):
        partition_filter = in_dates(
            collect_distinct_dates(expired, "expiry_date"), "expiry_date"
        )
        archived = read_folder(spark, archive_path, expired.schema).filter(
            partition_filter
        )
        archived_keys = archived.select(F.struct(*key_columns).alias("_known"))
        expired = expired.join(
            archived_keys, F.struct(*key_columns) == F.col("_known"), "left_anti"
        )
    write_folder(expired, archive_path, "append", partition_by=["expiry_date"])


def _original_row_count(history: DataFrame) -> Column:
    return F.sum(
        F.coalesce("copies", F.lit(1)) if "copies" in history.columns else F.lit(1)
    )
