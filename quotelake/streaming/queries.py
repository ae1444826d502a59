"""Run the streaming queries against the exports in a data folder.

Each export is replayed in batches. After each batch, the stream starts from its checkpoint, processes the available
data and stops. Every query returns the final contents of its sink.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.jobs import CLEAN_TABLE, CURATED_COLLECTION
from quotelake.schemas import (
    CLEAN_SCHEMA,
    CURATED_SCHEMA,
    ORDERED_RAW_SCHEMA,
    RAW_SCHEMA,
)
from quotelake.session import scoped_settings, scratch_folder
from quotelake.sources.exports import read_export
from quotelake.sources.files import listing_settings, read_folder
from quotelake.storage import make_folder
from quotelake.stores.dated import BatchLog
from quotelake.stores.scratch import create_scratch_table
from quotelake.streaming import activity, alerts, layers, outcomes
from quotelake.streaming.replay import split_into_batches, replay
from quotelake.streaming.runner import read_stream


def stream_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw quotes and return the clean table."""
    folder = scratch_folder(spark, "clean-stream")
    table = create_scratch_table(spark, CLEAN_TABLE)
    clean_log = BatchLog(spark, f"{folder}/clean", CLEAN_SCHEMA)
    for raw_stream in _replay_raw(spark, data_dir, folder):
        layers.start_clean_stream(
            raw_stream, clean_log, table, f"{folder}/checkpoint"
        ).awaitTermination()
    return table.read(allow_empty=True).drop("batch_id")


def stream_curated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw quotes and return the curated documents."""
    folder = scratch_folder(spark, "curated-stream")
    collection = layers.open_live_collection(spark, f"{folder}/{CURATED_COLLECTION}")
    for raw_stream in _replay_raw(spark, data_dir, folder):
        layers.start_curated_stream(
            raw_stream, collection, f"{folder}/checkpoint"
        ).awaitTermination()
    return layers.read_live_documents(collection).select(*CURATED_SCHEMA.names)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw quotes and return the hourly volume per underlying."""
    folder = scratch_folder(spark, "volume-stream")
    volume_store = activity.open_hourly_store(
        spark, f"{folder}/totals", activity.HOURLY_VOLUME_SCHEMA
    )
    for raw_stream in _replay_raw(spark, data_dir, folder):
        activity.start_hourly_volume(
            raw_stream, volume_store, f"{folder}/late", f"{folder}/checkpoint"
        ).awaitTermination()
    return volume_store.read()


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw quotes and return each contract's trading sessions."""
    folder = scratch_folder(spark, "session-stream")
    session_store = activity.open_session_store(spark, f"{folder}/sessions")
    for raw_stream in _replay_raw(spark, data_dir, folder):
        activity.start_trading_sessions(
            raw_stream, session_store, f"{folder}/checkpoint"
        ).awaitTermination()
    return activity.summarize_sessions(session_store.read())


def stream_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw quotes and return the volatility alerts raised."""
    folder = scratch_folder(spark, "alert-stream")
    for raw_stream in _replay_raw(spark, data_dir, folder):
        alerts.start_volatility_alerts(
            raw_stream, f"{folder}/alerts", f"{folder}/checkpoint"
        ).awaitTermination()
    return read_folder(spark, f"{folder}/alerts", alerts.ALERTS_SCHEMA)


def stream_quotes_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes and ticks, and return each raw record joined to its underlying's price range for that hour."""
    folder = scratch_folder(spark, "range-stream")
    range_store = activity.open_hourly_store(
        spark, f"{folder}/ranges", activity.QUOTE_RANGES_SCHEMA
    )
    tick_streams = replay(
        read_export(spark, data_dir, "index_ticks"), "tick_id", f"{folder}/ticks"
    )
    for raw_stream, tick_stream in zip(
        _replay_raw(spark, data_dir, folder), tick_streams, strict=True
    ):
        activity.start_quote_range_stream(
            raw_stream, tick_stream, range_store, f"{folder}/checkpoint"
        ).awaitTermination()
    return range_store.read().drop("underlying")


def stream_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status messages and return each job's outcome."""
    folder = scratch_folder(spark, "outcome-stream")
    status_table = outcomes.open_status_table(spark, f"{folder}/status")
    dead_letters = outcomes.open_dead_letter_store(spark, f"{folder}/dead-letters")
    for message_stream in replay(
        read_export(spark, data_dir, "job_reports"), "message_id", f"{folder}/messages"
    ):
        outcomes.start_job_outcomes(
            message_stream, status_table, dead_letters, f"{folder}/checkpoint"
        ).awaitTermination()
    return status_table.read().select(*outcomes.OUTCOMES_SCHEMA.names)


def _split_files_into_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_export(spark, data_dir, "quote_files"), F.unix_micros("landed_at")
    )


def _replay_raw(spark: SparkSession, data_dir: str, folder: str) -> Iterator[DataFrame]:
    return replay(
        read_export(spark, data_dir, "raw_quotes"), "record_id", f"{folder}/raw"
    )
