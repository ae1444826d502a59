"""Run the layer jobs on the exports in a data folder. Each query writes to fresh sinks and reads the result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.casts import quoted
from quotelake.operators.audit import rows_per_date
from quotelake.operators.layers import is_traded
from quotelake.plans.jobs import (
    CLEAN_TABLE,
    CURATED_COLLECTION,
    run_clean_job,
    run_curated_job,
    run_raw_job,
    run_raw_job_by_header,
    run_raw_job_per_feed,
)
from quotelake.plans.resumable import BATCH_COLUMN, load_clean_by_day, pending_writes
from quotelake.schemas import (
    CLEAN_SCHEMA,
    CURATED_SCHEMA,
    DATE,
    DELIVERED_SCHEMA,
    DROP_PARTITION_COLUMNS,
    LONG,
    RAW_SCHEMA,
    TEXT,
    build_schema,
)
from quotelake.session import scratch_folder
from quotelake.sources.exports import export_path, read_export
from quotelake.sources.files import empty_dataframe, read_folder
from quotelake.stores.collections import JsonCollection
from quotelake.stores.scratch import create_scratch_table, create_table_view


def ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean job on the raw quotes and return the clean layer."""
    clean_path = scratch_folder(spark, "clean")
    run_clean_job(
        spark,
        None,
        export_path(data_dir, "raw_quotes"),
        clean_path,
        create_scratch_table(spark, CLEAN_TABLE),
    )
    return read_folder(spark, clean_path, CLEAN_SCHEMA)


def ingest_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curated job on the quote history and return the curated layer."""
    table = create_table_view(
        read_export(spark, data_dir, "quote_history"), CLEAN_TABLE
    )
    folder = scratch_folder(spark, "layers")
    run_curated_job(
        table,
        f"{folder}/curated",
        JsonCollection(spark, f"{folder}/{CURATED_COLLECTION}"),
    )
    return read_folder(spark, f"{folder}/curated", CURATED_SCHEMA)


def curate_fractional_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated layer including fractional trades; ``recovered`` flags rows that are dropped by default."""
    table = create_table_view(
        read_export(spark, data_dir, "quote_history"), CLEAN_TABLE
    )
    curated_path = scratch_folder(spark, "curated")
    run_curated_job(table, curated_path, None, fractional=True)
    return read_folder(spark, curated_path, CURATED_SCHEMA).withColumn(
        "recovered", ~is_traded().eqNullSafe(True)
    )


def rerun_clean_and_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean and curated jobs twice and count rows per sink and date to show the duplicates a rerun adds."""
    folder = scratch_folder(spark, "layers")
    table = create_scratch_table(spark, CLEAN_TABLE)
    collection = JsonCollection(spark, f"{folder}/{CURATED_COLLECTION}")
    for _ in range(2):
        run_clean_job(
            spark, None, export_path(data_dir, "raw_quotes"), f"{folder}/clean", table
        )
        run_curated_job(table, f"{folder}/curated", collection)
    dfs_by_sink = {
        "clean_folder": read_folder(spark, f"{folder}/clean", CLEAN_SCHEMA),
        "clean_table": table.read(allow_empty=True),
        "curated_folder": read_folder(spark, f"{folder}/curated", CURATED_SCHEMA),
        "collection": collection.read(CURATED_SCHEMA, allow_empty=True),
    }
    return rows_per_date(dfs_by_sink, "sink")


def resume_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a daily batch load just before its last table write, resume it, and return the clean table."""
    raw_df = read_export(spark, data_dir, "raw_quotes")
    folder = scratch_folder(spark, "clean")
    table = create_scratch_table(spark, CLEAN_TABLE)
    schema = build_schema(build_schema(**{BATCH_COLUMN: DATE}), CLEAN_SCHEMA)
    pending_count = len(pending_writes(raw_df, folder))
    if not pending_count:
        return empty_dataframe(spark, schema)
    load_clean_by_day(raw_df, folder, table, max_writes=pending_count - 1)
    load_clean_by_day(raw_df, folder, table)
    return table.read(allow_empty=True).select(*schema.names)
