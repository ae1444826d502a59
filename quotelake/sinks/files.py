"""Writers for Parquet and JSON folders."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from quotelake import storage
from quotelake.errors import EmptyOutputError
from quotelake.operators.audit import observe_row_count, log_preview
from quotelake.operators.merge import find_new_rows
from quotelake.sources.files import STORAGE_OPTIONS, read_folder, read_partitions

MAX_ROWS_PER_FILE = 5_000_000

log = logging.getLogger(__name__)


def write_folder(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    single_file: bool = False,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> int:
    """Write a DataFrame in append, overwrite, ignore or error mode and return the number of rows written.

    Overwrite replaces the whole folder, regardless of the session's partition overwrite mode. ``single_file`` sends
    every row through one task, so use it only for small extracts. ``options`` are passed to Spark's writer.
    """
    if single_file:
        df, max_rows_per_file = df.repartition(1), 0
    elif partition_by:
        df = _rebalance(df, partition_by)
    df, observation = observe_row_count(df)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = _build_writer(df, file_format, partition_by, max_rows_per_file).options(
        **(options or {})
    )
    writer.option("partitionOverwriteMode", "static").mode(mode).save(path)
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def append_new_rows(df: DataFrame, path: str) -> int:
    """Idempotently append the distinct rows not already in a Parquet folder and return the number added."""
    spark = df.sparkSession
    existing_df = read_partitions(
        spark, path, [path] if storage.exists(spark, path) else [], df.schema
    )
    return write_folder(find_new_rows(df, existing_df), path, "append")


def save_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder and read it back to avoid recomputing the DataFrame downstream."""
    write_folder(df, path)
    return read_folder(df.sparkSession, path, df.schema)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    gather: bool = True,
) -> list[str | None]:
    """Overwrite only the partitions present in a DataFrame (dynamic partition overwrite).

    Returns the distinct values written for the first partition column, as strings. ``gather`` adds a rebalance
    shuffle to reduce the file count and can be disabled when the data spans only a few partitions.
    """
    observation = Observation()
    partition_values = F.collect_set(F.struct(F.col(partition_by[0]).cast("string")))
    df = (_rebalance(df, partition_by) if gather else df).observe(
        observation, partition_values.alias("values")
    )
    writer = _build_writer(df, file_format, partition_by, MAX_ROWS_PER_FILE)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)
    return [value for (value,) in observation.get["values"]]


def write_to_sinks(
    df: DataFrame,
    path: str,
    *sinks: Callable[[DataFrame], None],
    single_file: bool = False,
    require_output: bool = False,
) -> int:
    """Overwrite a Parquet folder, write the same rows to each sink in order, and return the row count.

    The sinks read from the folder instead of a cache, so the rows are computed once, need not fit in executor
    memory and survive executor loss. If a sink fails, earlier writes are not rolled back. With ``require_output``,
    an empty DataFrame raises ``EmptyOutputError`` before anything is overwritten.
    """
    if require_output and df.isEmpty():
        raise EmptyOutputError(f"There are no rows to write to {path}")
    row_count = write_folder(df, path, single_file=single_file)
    stored_df = read_folder(df.sparkSession, path, df.schema)
    log_preview(stored_df, path)
    for sink in sinks:
        sink(stored_df)
    return row_count


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
    return df.hint("rebalance", *partition_by)


def _build_writer(
    df: DataFrame, file_format: str, partition_by: Sequence[str], max_rows: int
) -> DataFrameWriter:
    writer = df.write.format(file_format).options(
        maxRecordsPerFile=max_rows, **STORAGE_OPTIONS[file_format]
    )
    return writer.partitionBy(*partition_by) if partition_by else writer
