"""Relational tables, with a common interface for the Spark catalog and the backends in ``stores.databases``."""

import datetime
import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import storage
from quotelake.errors import EmptyInputError
from quotelake.functions.casts import quoted
from quotelake.operators.audit import require_rows
from quotelake.sinks.files import write_folder

BatchKey = int | datetime.date


class Table(ABC):
    """A named table that is created on first write."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def read(self, subquery: str | None = None, allow_empty: bool = False) -> DataFrame:
        """Read the table or push down an aliased subquery. Raise if empty, unless ``allow_empty`` is set."""
        if not self.exists():
            raise EmptyInputError(f"Table {self.name} does not exist")
        df = self._load(subquery or self.name)
        return df if allow_empty else require_rows(df, subquery or f"Table {self.name}")

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def quote(self, column: str) -> str:
        """Quote a column name for use in a subquery."""

    @abstractmethod
    def instant(self, epoch_seconds: int) -> str:
        """Format epoch seconds as a SQL timestamp expression for use in a subquery."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from its current rows."""

    @abstractmethod
    def put_batch(self, df: DataFrame, batch_column: str, batch_key: BatchKey) -> None:
        """Write ``df`` with an added ``batch_column`` set to ``batch_key``, replacing rows from earlier attempts."""

    @abstractmethod
    def _load(self, source: str) -> DataFrame: ...


class CatalogTable(Table):
    """A Parquet table in the Spark catalog. Reads and writes are distributed, so it scales with the cluster.

    Without a metastore the catalog is session-scoped, so later sessions re-register the table from its ``location``.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        super().__init__(spark, name)
        self._location = location and storage.TableLocation(
            spark, storage.qualify_path(spark, location)
        )

    def exists(self) -> bool:
        if self.spark.catalog.tableExists(self.name):
            return True
        entries = (
            storage.list_names(self.spark, self._location.current())
            if self._location
            else []
        )
        if entries:
            self.spark.catalog.createTable(
                self.name, self._location.current(), "parquet"
            )
            if "=" in entries[0]:
                self.spark.catalog.recoverPartitions(self.name)
        return bool(entries)

    def quote(self, column: str) -> str:
        return quoted(column)

    def instant(self, epoch_seconds: int) -> str:
        return f"timestamp_seconds({epoch_seconds})"

    def append(self, df: DataFrame) -> None:
        self._create(df.schema)
        df.sparkSession.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def replace(self, df: DataFrame) -> None:
        if not self._location:
            raise ValueError(
                f"Table {self.name} needs a location to be replaced safely"
            )
        partition_by = self._partition_columns() if self.exists() else []
        folder = self._location.fresh()
        write_folder(df, folder, "error", partition_by=partition_by)
        # Dropping an external table removes only its metadata, so it can be re-registered from its current location.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._location.move_to(folder)
        self._create(df.schema, *partition_by)

    def put_batch(self, df: DataFrame, batch_column: str, batch_key: BatchKey) -> None:
        self._create(df.withColumn(batch_column, F.lit(batch_key)).schema, batch_column)
        partition_spec = (
            f"PARTITION ({quoted(batch_column)} = {batch_literal(batch_key)})"
        )
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )

    def _load(self, source: str) -> DataFrame:
        # Streaming queries write through their own session, so this session's cached file listing may be stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.sql(f"SELECT * FROM {source}")

    def _partition_columns(self) -> list[str]:
        # Listing columns through the catalog API would trigger up to one Spark job per column.
        [(description,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        return json.loads(description).get("partition_columns", [])

    def _create(self, schema: StructType, *partition_by: str) -> None:
        if self.exists():
            return
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        location = ""
        if self._location:
            folder = self._location.current()
            storage.make_folder(self.spark, folder)
            location = f"LOCATION {folder!r}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {partitioning} {location}"
        )


def batch_literal(batch_key: BatchKey) -> str:
    """Format a batch key as a SQL literal."""
    return (
        f"'{batch_key.isoformat()}'"
        if isinstance(batch_key, datetime.date)
        else str(int(batch_key))
    )
