"""Versioned folders with atomic overwrites, for data that cannot be recovered from another source."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake import storage
from quotelake.functions.clock import Dates, not_in_dates, in_dates
from quotelake.sinks.files import MAX_ROWS_PER_FILE, write_folder
from quotelake.sources.files import partition_value, read_partitions


class VersionedFolder:
    """A table that writes each version to a new subfolder and commits it with a single journal entry.

    Readers see the previous version until the commit, so a failed write leaves the table unchanged. With a
    ``partition_by`` column, selected partitions can be overwritten while the others reuse their files. ``initial``
    provides the data until the first commit, so an existing table can be migrated without copying it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.initial = initial
        self._journal = storage.Journal(spark, f"{path}/_journal")

    def read(self, partitions: Dates | None = None) -> DataFrame:
        """Read the current version of the given partitions (all by default)."""
        paths = self._current_parts()
        if paths is not None and partitions is not None and self.partition_by:
            return self._read(
                [path for path in paths if partition_value(path) in partitions],
                self.schema,
            )
        df = (
            self.initial
            if paths is None and self.initial is not None
            else self._read(paths or [], self.schema)
        )
        return (
            df
            if partitions is None or not self._is_mixed(paths)
            else df.filter(in_dates(partitions))
        )

    def partitions(self) -> list[str | None]:
        """Return the values of the non-empty partitions in the current version."""
        return [partition_value(path) for path in self._current_parts() or []]

    def publish(
        self,
        df: DataFrame,
        partitions: Dates | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        sort_by: Sequence[str] = (),
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> DataFrame:
        """Overwrite ``partitions`` (all by default) with ``df`` and return the rows read back from storage.

        ``validate`` is called on those rows before the commit and can raise to abort it.
        """
        retained_paths = [] if partitions is None else self._parts_without(partitions)
        written_paths = self._write(df, sort_by, max_rows_per_file)
        written_df = self._read(written_paths, df.schema)
        if validate:
            validate(written_df)
        self._journal.append({"parts": retained_paths + written_paths})
        return written_df

    def superseded(self) -> list[str]:
        """Return the version folders that are no longer referenced. Delete them only while no job is running."""
        referenced = {path.partition("/")[0] for path in self._current_parts() or []}
        return [
            f"{self.path}/{name}"
            for name in storage.list_names(self.spark, self.path)
            if name not in referenced
        ]

    def _current_parts(self) -> list[str] | None:
        entry = self._journal.last()
        return entry and entry["parts"]

    def _is_mixed(self, paths: list[str] | None) -> bool:
        """Return whether the data is unpartitioned, in which case partition filters apply to the ``date`` column."""
        return not self.partition_by or (paths is None and self.initial is not None)

    def _parts_without(self, partitions: Dates) -> list[str]:
        paths = self._current_parts()
        if self._is_mixed(paths):
            return self._write(
                self.read().filter(not_in_dates(partitions)), (), MAX_ROWS_PER_FILE
            )
        return [path for path in paths or [] if partition_value(path) not in partitions]

    def _write(
        self, df: DataFrame, sort_by: Sequence[str], max_rows_per_file: int
    ) -> list[str]:
        version = f"version=v{uuid.uuid4().hex}"
        write_folder(
            df,
            f"{self.path}/{version}",
            "error",
            partition_by=[self.partition_by] if self.partition_by else [],
            sort_by=sort_by,
            max_rows_per_file=max_rows_per_file,
            file_format=self.file_format,
        )
        if not self.partition_by:
            return [version]
        return [
            f"{version}/{name}"
            for name in storage.list_names(self.spark, f"{self.path}/{version}")
        ]

    def _read(self, relative_paths: Sequence[str], schema: StructType) -> DataFrame:
        folders = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        return read_partitions(self.spark, self.path, folders, schema, self.file_format)
