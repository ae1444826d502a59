"""Scratch stores for the built-in queries, which never write to a production target."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotelake import storage
from quotelake.session import is_local_mode, scratch_folder
from quotelake.sources.jdbc import Split
from quotelake.stores.databases import EmbeddedTable, JdbcTable
from quotelake.stores.tables import CatalogTable, Table

SCRATCH_DATABASE_SETTING = "spark.quotelake.scratch.jdbcUrl"


def create_scratch_table(
    spark: SparkSession, name: str, split: Split | None = None
) -> Table:
    """Return a new table in the configured scratch database, falling back to the Spark catalog."""
    if url := spark.conf.get(SCRATCH_DATABASE_SETTING, None):
        return JdbcTable(spark, url, _make_unique_name(name), split=split)
    return CatalogTable(spark, _make_unique_name(name), scratch_folder(spark, name))


def stage_jdbc_table(df: DataFrame, name: str, split: Split) -> Table:
    """Write ``df`` to a new table in the configured scratch database and return the table.

    In local mode, fall back to an embedded database if none is configured. It is not accessible to other processes.
    """
    spark = df.sparkSession
    if spark.conf.get(SCRATCH_DATABASE_SETTING, None):
        table = create_scratch_table(spark, name, split)
    else:
        folder = storage.qualify_path(spark, scratch_folder(spark, "database"))
        if not (is_local_mode(spark) and folder.startswith("file:")):
            raise RuntimeError(
                f"Set {SCRATCH_DATABASE_SETTING} to a database that all executors can reach"
            )
        table = EmbeddedTable(
            spark, folder.removeprefix("file:"), name, df.schema, split
        )
    table.append(df)
    return table


def create_table_view(df: DataFrame, name: str) -> Table:
    """Expose a DataFrame as a table through a temporary view, without copying the data."""
    name = _make_unique_name(name)
    df.createTempView(name)
    return CatalogTable(df.sparkSession, name)


def _make_unique_name(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"
