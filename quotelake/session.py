"""SparkSession helpers: scoped configuration and scratch storage shared by all executors."""

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps (session, config key) to the original value, followed by the overrides from open scopes.
_open_scopes: dict[tuple[SparkSession, str], list[str | None]] = {}
_scope_lock = threading.Lock()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings that have no per-read option, restoring them on exit.

    Streaming queries run in separate threads, so scopes may overlap and exit in any order.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            _apply_setting(spark, key, value)
            stack.callback(_restore_setting, spark, key, value)
        yield


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under ``spark.checkpoint.dir``.

    The setting is optional only for single-machine sessions, which fall back to a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{Path(_temporary_root().name).as_posix()}"
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, **write_options: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. ``write_options`` are passed to the Parquet writer.

    Unlike a cache, the result survives executor loss, and Spark can use its file sizes to plan broadcast joins.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path, **write_options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_split(
    df: DataFrame, flag_column: str, prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize a DataFrame and split it into the rows where ``flag_column`` is true and all other rows.

    The files are partitioned by the flag, so reading one side does not scan the other. Both results omit the flag.
    """
    # Concurrent output writers avoid sorting each task's rows by the partition column.
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
    ):
        stored_df = materialize(df, prefix, partitionBy=flag_column, compression="zstd")
    is_flagged = stored_df[flag_column].eqNullSafe(True)
    return stored_df.where(is_flagged).drop(flag_column), stored_df.where(
        ~is_flagged
    ).drop(flag_column)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable, arguments: Sequence
) -> list:
    """Run independent Spark jobs concurrently in the caller's job group and return the results in input order."""
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]


def _apply_setting(spark: SparkSession, key: str, value: str) -> None:
    with _scope_lock:
        previous_values = _open_scopes.get((spark, key)) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _open_scopes[spark, key] = [*previous_values, value]


def _restore_setting(spark: SparkSession, key: str, value: str) -> None:
    with _scope_lock:
        original_value, *overrides = _open_scopes.pop((spark, key))
        overrides.remove(value)
        if overrides:
            _open_scopes[spark, key] = [original_value, *overrides]
            spark.conf.set(key, overrides[-1])
        elif original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


@functools.cache
def _temporary_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quotelake-")
