"""Queries that write a data folder's exports to each sink type and read the results back."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.audit import rows_per_date
from quotelake.operators.layers import clean_quotes, curate_quotes
from quotelake.schemas import CLEAN_SCHEMA, CURATED_SCHEMA, QUOTE_COLUMNS
from quotelake.session import materialize, run_concurrently, scratch_folder
from quotelake.sinks.files import (
    write_to_sinks,
    overwrite_partitions,
    save_and_read,
    write_folder,
)
from quotelake.sources.exports import read_export, read_exports
from quotelake.sources.files import read_folder
from quotelake.stores.collections import JsonCollection
from quotelake.stores.scratch import stage_jdbc_table, create_scratch_table

SAVE_MODES = ("append", "overwrite", "ignore", "error")


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean batch to a Parquet folder and read it back."""
    return save_and_read(
        clean_quotes(read_export(spark, data_dir, "raw_quotes")),
        scratch_folder(spark, "clean"),
    )


def sink_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean batch to an existing history folder in each save mode and return row counts per date."""
    history_df, raw_df = read_exports(spark, data_dir, "quote_history", "raw_quotes")
    folder = scratch_folder(spark, "save-modes")
    batch_df = materialize(clean_quotes(raw_df), "batch")

    def is_write_rejected(mode: str) -> bool:
        write_folder(history_df.select(*QUOTE_COLUMNS), f"{folder}/{mode}", mode)
        try:
            write_folder(batch_df, f"{folder}/{mode}", mode)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            return True
        return False

    rejected_modes = [
        mode
        for mode, rejected in zip(
            SAVE_MODES, run_concurrently(spark, is_write_rejected, SAVE_MODES)
        )
        if rejected
    ]
    dfs_by_mode = {
        mode: read_folder(spark, f"{folder}/{mode}", CLEAN_SCHEMA)
        for mode in SAVE_MODES
    }
    return rows_per_date(dfs_by_mode, "save_mode").withColumn(
        "refused", F.col("save_mode").isin(rejected_modes)
    )


def sink_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after overwriting only the date partitions present in a clean batch."""
    history_df, raw_df = read_exports(spark, data_dir, "quote_history", "raw_quotes")
    folder = scratch_folder(spark, "clean")
    write_folder(history_df.select(*QUOTE_COLUMNS), folder, partition_by=["date"])
    overwrite_partitions(clean_quotes(raw_df), folder, ["date"])
    return read_folder(spark, folder, CLEAN_SCHEMA)


def sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the curated history to a collection as one flat document per row and read it back."""
    collection = JsonCollection(spark, scratch_folder(spark, "curated_output"))
    collection.append(curate_quotes(read_export(spark, data_dir, "quote_history")))
    return collection.read(CURATED_SCHEMA, allow_empty=True)


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one clean batch to a folder, a table and a collection, and return each sink's row counts per date."""
    folder = scratch_folder(spark, "fan-out")
    table = create_scratch_table(spark, "clean_output")
    collection = JsonCollection(spark, f"{folder}/documents")
    batch_df = clean_quotes(read_export(spark, data_dir, "raw_quotes"))
    write_to_sinks(batch_df, f"{folder}/clean", table.append, collection.append)
    dfs_by_sink = {
        "folder": read_folder(spark, f"{folder}/clean", CLEAN_SCHEMA),
        "table": table.read(allow_empty=True),
        "collection": collection.read(CLEAN_SCHEMA, allow_empty=True),
    }
    return rows_per_date(dfs_by_sink, "sink")
