"""Maintenance jobs run on the exports in a data folder. Exports are not modified; results go to new folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.clock import in_dates
from quotelake.maintenance.backfill import SPREAD_COLUMNS, backfill_spreads
from quotelake.maintenance.housekeeping import (
    ARCHIVE_SCHEMA,
    COMPACTED_SCHEMA,
    archive_expired,
    compact,
    compact_and_archive,
    expiry_dates,
)
from quotelake.maintenance.loads import (
    append_unseen,
    merge_curated,
    merge_late_quotes,
    refresh_curated,
    upsert_quotes,
)
from quotelake.maintenance.rollback import take_back_loads
from quotelake.maintenance.terms import TERM_COLUMNS, with_listed_terms
from quotelake.maintenance.versions import version_history
from quotelake.operators.latest import latest_per_key, latest_quotes
from quotelake.operators.salting import SaltedFacts
from quotelake.plans.jobs import (
    CLEAN_TABLE,
    CURATED_COLLECTION,
    run_clean_job,
    run_curated_job,
)
from quotelake.quality.history import load_audit
from quotelake.schemas import (
    CLEAN_SCHEMA,
    CURATED_SCHEMA,
    CURATED_DOCUMENT_SCHEMA,
    FLOAT,
    QUOTE_COLUMNS,
    QUOTE_DOCS_SCHEMA,
    QUOTE_HISTORY_SCHEMA,
    QUOTE_KEY,
    TEXT,
    build_schema,
)
from quotelake.session import scratch_folder
from quotelake.sources.documents import parse_documents
from quotelake.sources.exports import export_path, read_export, read_exports
from quotelake.sources.files import read_folder
from quotelake.sources.queries import restore_collection
from quotelake.stores.collections import JsonCollection
from quotelake.stores.dated import DatePartitionedFolder
from quotelake.stores.scratch import create_scratch_table, create_table_view
from quotelake.stores.versioned import VersionedFolder


def append_new_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new raw quotes to a clean table seeded with the history, and return the appended rows."""
    raw, history = read_exports(spark, data_dir, "raw_quotes", "quote_history")
    table = create_scratch_table(spark, CLEAN_TABLE)
    table.append(history.select(*QUOTE_COLUMNS))
    return append_unseen(raw, table).rows


def upsert_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw quotes into the history and return the latest row per key with its merge ``action``."""
    raw, history = read_exports(spark, data_dir, "raw_quotes", "quote_history")
    folder = scratch_folder(spark, "upsert")
    target = VersionedFolder(
        spark, f"{folder}/current", CLEAN_SCHEMA, partition_by="date"
    )
    target.publish(latest_quotes(history, "row_id"))
    return upsert_quotes(raw, target, f"{folder}/keyless")


def merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the curated history into the stored documents and return each document with its merge ``action``."""
    documents, history = read_exports(spark, data_dir, "quote_docs", "quote_history")
    folder = scratch_folder(spark, "collection")
    collection = VersionedFolder(
        spark, folder, CURATED_DOCUMENT_SCHEMA, partition_by="date", file_format="json"
    )
    collection.publish(
        latest_per_key(parse_documents(documents), QUOTE_KEY, "doc_id").drop("doc_id")
    )
    return merge_curated(history, collection)


def merge_into_curated_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curated job on the history, merge in the raw quotes by key and return the stored documents."""
    raw, history = read_exports(spark, data_dir, "raw_quotes", "quote_history")
    collection = restore_collection(spark, data_dir)
    run_curated_job(
        create_table_view(history, CLEAN_TABLE),
        scratch_folder(spark, "curated"),
        collection,
    )
    merge_late_quotes(raw, collection)
    return parse_documents(
        collection.bodies(allow_empty=True),
        CURATED_DOCUMENT_SCHEMA,
        keep=(),
        far_years=True,
    )


def maintain_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean job on top of the history, compact and archive the table, and return the live and archived rows."""
    raw_path = export_path(data_dir, "raw_quotes")
    history = read_export(spark, data_dir, "quote_history")
    folder = scratch_folder(spark, "upkeep")
    table = create_scratch_table(spark, CLEAN_TABLE)
    table.append(history.select(*QUOTE_COLUMNS))
    run_clean_job(spark, None, raw_path, f"{folder}/clean", table)
    last_load = history.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    compact_and_archive(
        table,
        read_export(spark, data_dir, "option_listings"),
        last_load,
        f"{folder}/archive",
    )
    stores = {
        "live": table.read(allow_empty=True),
        "archive": read_folder(spark, f"{folder}/archive", CLEAN_SCHEMA),
    }
    live, archived = (
        df.select(F.lit(name).alias("store"), *QUOTE_COLUMNS)
        for name, df in stores.items()
    )
    return live.union(archived)


def roll_back_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last load and all reruns, and return the remaining curated documents."""
    history = read_export(spark, data_dir, "quote_history")
    folder = scratch_folder(spark, "rollback")
    table = create_scratch_table(spark, CLEAN_TABLE)
    collection = JsonCollection(spark, f"{folder}/{CURATED_COLLECTION}")
    table.append(history)
    run_curated_job(table, f"{folder}/curated", collection)
    reruns = load_audit(history).filter("is_rerun").select("load_id")
    load_ids = [
        load_id
        for (load_id,) in reruns.union(
            history.agg(F.max_by("load_id", "row_id"))
        ).collect()
    ]
    take_back_loads(table, f"{folder}/curated", collection, load_ids)
    return collection.read(CURATED_SCHEMA, allow_empty=True)


def refresh_curated_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated layer without the last load, then refresh and return it; ``refreshed`` flags rebuilt dates."""
    history = read_export(spark, data_dir, "quote_history")
    last_load = history.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    layer = DatePartitionedFolder(
        spark, scratch_folder(spark, "curated"), CURATED_SCHEMA
    )
    refresh_curated(
        history.filter(F.unix_micros("loaded_at") < F.lit(last_load)), layer
    )
    refreshed_dates = refresh_curated(history, layer)
    return layer.read().withColumn("refreshed", in_dates(refreshed_dates))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and return the result."""
    history = read_export(spark, data_dir, "quote_history")
    table = VersionedFolder(
        spark,
        scratch_folder(spark, "history"),
        COMPACTED_SCHEMA,
        partition_by="date",
        initial=history,
    )
    compact(table)
    return table.read()


def archive_expired_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive expired contracts and return the ``store`` (live or archive) that holds each history row."""
    history, listings = read_exports(
        spark, data_dir, "quote_history", "option_listings"
    )
    folder = scratch_folder(spark, "history")
    live = VersionedFolder(
        spark,
        f"{folder}/live",
        QUOTE_HISTORY_SCHEMA,
        partition_by="date",
        initial=history,
    )
    archive_expired(live, listings, f"{folder}/archive")
    archived = read_folder(spark, f"{folder}/archive", ARCHIVE_SCHEMA).withColumn(
        "store", F.lit("archive")
    )
    remaining = SaltedFacts(live.read(), ["symbol"], "row_id").join(
        expiry_dates(listings), "left"
    )
    combined = archived.unionByName(remaining.withColumn("store", F.lit("live")))
    return combined.select("row_id", "symbol", "store", "expiry_date")


def repair_quote_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history with contract terms from the listings and return the changed rows."""
    history, listings = read_exports(
        spark, data_dir, "quote_history", "option_listings"
    )
    table = VersionedFolder(
        spark, scratch_folder(spark, "history"), QUOTE_HISTORY_SCHEMA, initial=history
    )
    rewritten = table.publish(with_listed_terms(table.read(), listings))
    return rewritten.filter("size(repaired) > 0").select(
        "row_id", *TERM_COLUMNS, "repaired"
    )


def quote_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each quote in the history."""
    return version_history(read_export(spark, data_dir, "quote_history"))


def backfill_document_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return each document's spreads, other field names and desk note."""
    folder = scratch_folder(spark, "backfill")
    documents = read_export(spark, data_dir, "quote_docs")
    collection = VersionedFolder(
        spark, f"{folder}/documents", QUOTE_DOCS_SCHEMA, initial=documents
    )
    backfill_spreads(collection, f"{folder}/malformed")
    schema = build_schema(price_diff=FLOAT, iv_spread=FLOAT, desk_note=TEXT)
    other_fields = F.sort_array(
        F.array_except(F.json_object_keys("body"), F.lit(list(SPREAD_COLUMNS)))
    )
    parsed = parse_documents(collection.read(), schema, keep=["doc_id", "body"])
    return parsed.select(
        "doc_id", *SPREAD_COLUMNS, other_fields.alias("other_fields"), "desk_note"
    )
