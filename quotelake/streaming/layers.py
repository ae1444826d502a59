"""Streaming versions of the raw, clean and curated jobs."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake import storage
from quotelake.operators.latest import has_full_key, latest_per_key
from quotelake.operators.layers import is_traded, cast_quotes, with_curated_values
from quotelake.operators.merge import find_new_rows, prune_to_batch_keys
from quotelake.schemas import (
    BOOLEAN,
    CURATED_DOCUMENT_SCHEMA,
    DELIVERY_ORDER_SCHEMA,
    DROP_PARTITION_COLUMNS,
    ORDERED_RAW_SCHEMA,
    QUOTE_KEY,
    USER_FIELDS_SCHEMA,
    build_schema,
)
from quotelake.session import materialize
from quotelake.sinks.files import write_folder
from quotelake.sources.deliveries import SOURCE_FILE
from quotelake.sources.files import NULL_PARTITION
from quotelake.sources.landing import ORIGIN, read_landing, with_delivery_order
from quotelake.stores.dated import BatchLog
from quotelake.stores.keyed import HOURS_PER_PARTITION, KeyedFolder, partition_by_hours
from quotelake.stores.tables import Table
from quotelake.streaming.runner import FILE_SOURCE_OPTIONS, start_foreach_batch

MAX_FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_VERSIONED_DOCUMENT_SCHEMA = build_schema(
    CURATED_DOCUMENT_SCHEMA, _version=DELIVERY_ORDER_SCHEMA, _deleted=BOOLEAN
)


def start_raw_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    rejected_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    add_order: Callable[[DataFrame], DataFrame] = with_delivery_order,
) -> StreamingQuery:
    """Ingest each new CSV file once into a per-batch subfolder, logging header mismatches to ``rejected_path``.

    The stream only discovers files; the raw job's reader parses them. ``add_order`` adds the delivery order columns.
    For many small files, apply ``listing_settings`` to the session for the lifetime of the stream.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
    )
    file_stream = reader.load(
        landing_path, pathGlobFilter="*.csv", maxFilesPerTrigger=MAX_FILES_PER_BATCH
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        output_dir, rejected_dir = (
            f"{path}/batch_id={batch_id}" for path in (output_path, rejected_path)
        )
        # MAX_FILES_PER_BATCH bounds the collect. Skip completed batches, as a downstream query may be reading them.
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in batch.collect()
        ]
        if escaped_paths and not storage.exists(spark, f"{output_dir}/_SUCCESS"):
            records = read_landing(
                spark, None, escaped_paths, rejected_path=rejected_dir, keep_origin=True
            )
            raw = add_order(records).withColumns(
                {name: _parse_partition_value(name) for name in DROP_PARTITION_COLUMNS}
            )
            write_folder(raw.select(*ORDERED_RAW_SCHEMA.names), output_dir)

    return start_foreach_batch(
        file_stream.select("path"), process_batch, checkpoint_path, interval
    )


def start_clean_stream(
    raw: DataFrame,
    batch_log: BatchLog,
    table: Table,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Cast and deduplicate rows with no lateness limit, then append them to the clean folder and the clean table.

    ``batch_log`` doubles as the deduplication state. Duplicates share a key, so only the batch's date partitions
    are read, and only the rows matching its hours and keys are shuffled and compared.
    """
    hour_hash = "xxhash64(date, pmod(hour, 24))"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        days = F.collect_set(F.struct(F.col("date").cast("string"))).alias("days")
        hours = F.expr(f"collect_set({hour_hash}) AS hours")
        typed = materialize(
            cast_quotes(batch).observe(observation, days, hours), "typed"
        )
        existing = batch_log.read([day for (day,) in observation.get["days"]]).filter(
            F.col("batch_id") < batch_id
        )
        same_hours = existing.filter(
            f"{hour_hash} IN ({', '.join(map(str, observation.get['hours'])) or 'NULL'})"
        )
        candidates = prune_to_batch_keys(same_hours, typed, QUOTE_KEY)
        dates = batch_log.put_batch(find_new_rows(typed, candidates), batch_id)
        table.put_batch(
            batch_log.read(dates)
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id"),
            "batch_id",
            batch_id,
        )

    return start_foreach_batch(raw, process_batch, checkpoint_path, interval)


def open_live_collection(
    spark: SparkSession, path: str, hours_per_part: int = HOURS_PER_PARTITION
) -> KeyedFolder:
    """Open the curated stream's JSON store, where each document carries the ``_version`` of its source record.

    A cancelled quote leaves a tombstone with its key and the ``_deleted`` flag set; see ``read_live_documents``.
    """
    epoch_hour = F.expr("unix_date(date) * 24L + pmod(hour, 24)")
    return KeyedFolder(
        spark,
        path,
        _VERSIONED_DOCUMENT_SCHEMA,
        partition_by_hours(epoch_hour, hours_per_part),
        "json",
    )


def read_live_documents(collection: KeyedFolder) -> DataFrame:
    """Read the documents of a live collection, excluding tombstones."""
    return collection.read().filter("_deleted IS NOT TRUE").drop("_deleted")


def start_curated_stream(
    raw: DataFrame,
    collection: KeyedFolder,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply upserts and deletes as records arrive, maintaining one document per key whose latest record is a trade.

    Records with a ``file_id`` (assigned by the raw job or stream) are versioned by their full delivery order, and
    others by ``record_id`` alone. A null ``record_id`` fails the stream. Older records cannot overwrite a tombstone.
    Documents with no matching record are preserved, as are user-added fields.
    """
    order_cols = (
        DELIVERY_ORDER_SCHEMA.names if "file_id" in raw.columns else ["record_id"]
    )
    version_cols = (
        (F.col(field.name) if field.name in order_cols else F.lit(None))
        for field in DELIVERY_ORDER_SCHEMA
    )
    null_id_error = F.raise_error(
        "A raw record has no record_id; land the files with their delivery order"
    )
    version = F.when(F.isnull("record_id"), null_id_error).otherwise(
        F.struct(*version_cols).cast(DELIVERY_ORDER_SCHEMA)
    )
    valid_df = cast_quotes(raw, order_cols).filter(has_full_key())
    versioned_df = valid_df.withColumns(
        {"_version": version, "_deleted": ~is_traded().eqNullSafe(True)}
    )
    changes = with_curated_values(versioned_df).drop(*order_cols)

    def process_batch(batch: DataFrame, _: int) -> None:
        collection.merge(batch, _get_latest_documents)

    return start_foreach_batch(changes, process_batch, checkpoint_path, interval)


def _get_latest_documents(rows: DataFrame) -> DataFrame:
    user_fields = {name: F.max(name) for name in USER_FIELDS_SCHEMA.names}
    # Externally written documents have a null version. Wrap it in a struct so it sorts first instead of being ignored.
    latest = latest_per_key(
        rows,
        QUOTE_KEY,
        F.struct("_version"),
        _added=F.struct(*user_fields.values()).cast(USER_FIELDS_SCHEMA),
    )
    values = {
        name: F.col(f"_added.{name}" if name in user_fields else name)
        for name in CURATED_DOCUMENT_SCHEMA.names
    }
    is_live = F.expr("_deleted IS NOT TRUE")
    return latest.withColumns(
        {
            name: F.when(is_live, value)
            for name, value in values.items()
            if name not in QUOTE_KEY
        }
    )


def _parse_partition_value(name: str) -> Column:
    # Landing partition folders may be at any depth or missing, so extract the value from the file URI. Decode it
    # twice, because it is escaped once as a folder name and again as part of the URI.
    value = F.regexp_extract(f"{ORIGIN}.{SOURCE_FILE}", f"/{name}=([^/]*)/", 1)
    for _ in range(2):
        value = F.coalesce(
            F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value
        )
    return F.when(~value.isin("", NULL_PARTITION), value)
