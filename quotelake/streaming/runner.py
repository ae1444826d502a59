"""Shared streaming helpers for file sources, triggers and batch handlers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

# By default Spark silently skips files over a week older than the newest one, which can affect copied files.
# Setting maxFileAge to a million years effectively disables that limit.
FILE_SOURCE_OPTIONS = {"maxFileAge": "365000000d", "recursiveFileLookup": "true"}


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, optionally limited to ``max_files`` per micro-batch."""
    rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(schema)
        .options(**FILE_SOURCE_OPTIONS, **rate_limit_options)
        .parquet(path)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: BatchHandler,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its id.

    An interrupted batch is reprocessed, so the handler may receive it more than once. The query triggers every
    ``interval``. If that is None, it processes the available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()
