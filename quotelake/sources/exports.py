"""Readers for the data folder used by each package's built-in queries, which holds one Parquet export per table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas

EXPORT_SCHEMAS = {
    "quote_files": schemas.QUOTE_FILES_SCHEMA,
    "raw_quotes": schemas.RAW_QUOTES_SCHEMA,
    "quote_history": schemas.QUOTE_HISTORY_SCHEMA,
    "quote_docs": schemas.QUOTE_DOCS_SCHEMA,
    "option_listings": schemas.OPTION_LISTINGS_SCHEMA,
    "index_ticks": schemas.INDEX_TICKS_SCHEMA,
    "job_requests": schemas.JOB_REQUESTS_SCHEMA,
    "job_reports": schemas.JOB_REPORTS_SCHEMA,
}

_LARGE_TEXT_TABLES = ("quote_files", "quote_docs", "job_reports")


def export_path(data_dir: str, table: str) -> str:
    """Return the path of a table's export, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's export with its declared schema.

    Large text columns cost far more to parse than to shuffle, so tables that contain them are repartitioned when
    there are fewer input splits than cores.
    """
    df = spark.read.schema(EXPORT_SCHEMAS[table]).parquet(export_path(data_dir, table))
    parallelism = spark.sparkContext.defaultParallelism
    if table in _LARGE_TEXT_TABLES and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df


def read_exports(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several exports, in the order given."""
    return [read_export(spark, data_dir, table) for table in tables]
