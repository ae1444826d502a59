"""Read CSV, TSV and Parquet files by base path and glob pattern."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.functions.casts import quoted
from quotelake.session import scoped_settings

SEPARATORS = {"CSV": ",", "TSV": "\t"}
FILE_FORMATS = (*SEPARATORS, "Parquet")

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Read and write options for this library's own folders. By default, JSON timestamps are truncated to milliseconds.
STORAGE_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}


def read_files(
    spark: SparkSession,
    base_path: str | None,
    input_path: str,
    file_format: str,
    pattern: str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read the ``CSV``, ``TSV`` or ``Parquet`` files at a path or glob whose names match ``pattern``.

    ``key=value`` folders below ``base_path`` become string columns, so ``hour=07`` stays ``07``. Delimited files must
    share the same header, and all their columns are read as strings. ``options`` are passed to Spark's reader; for
    example, ``multiLine=False`` makes a large file splittable if its fields contain no line breaks.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {', '.join(FILE_FORMATS)}"
        )
    if file_format == "Parquet":
        return load_partitioned_files(
            spark, "parquet", base_path, input_path, pattern, **options
        )
    options = delimited_options(file_format) | {"enforceSchema": False} | options
    return load_partitioned_files(
        spark, "csv", base_path, input_path, pattern, **options
    )


def read_folder(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a folder with a known schema, returning all columns, including partition columns, in schema order."""
    return read_partitions(spark, path, [path], schema, file_format)


def read_partitions(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given partition folders without listing the rest of the dataset."""
    if not paths:
        return empty_dataframe(spark, schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(basePath=base_path, **STORAGE_OPTIONS[file_format])
    )
    with scoped_settings(spark, listing_settings(spark)):
        return reader.load(list(paths)).selectExpr(*map(quoted, schema.names))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def load_partitioned_files(
    spark: SparkSession,
    source_format: str,
    base_path: str | None,
    input_path: str | list[str],
    pattern: str | None,
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Load files with a Spark data source, keeping ``key=value`` partition values as strings."""
    path_options = {"basePath": base_path, "pathGlobFilter": pattern}
    options |= {name: value for name, value in path_options.items() if value}
    settings = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        **listing_settings(spark),
    }
    with scoped_settings(spark, settings):
        return spark.read.load(input_path, source_format, schema, **options)


def partition_name(column: str, value: str | None) -> str:
    """Return the ``column=value`` folder name for a partition."""
    return f"{column}={value or NULL_PARTITION}"


def partition_value(folder: str) -> str | None:
    """Parse the partition value from a folder name."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value


def delimited_options(file_format: str) -> dict[str, str | bool]:
    """Return reader options for a header row and quoted fields that may contain delimiters, newlines and ``\\"``."""
    if file_format not in SEPARATORS:
        raise ValueError(
            f"Unknown delimited format {file_format!r}; use one of {', '.join(SEPARATORS)}"
        )
    # The parser's default buffer of a million characters per file is far larger than most input files.
    return {
        "sep": SEPARATORS[file_format],
        "header": True,
        "multiLine": True,
        "inputBufferSize": "65536",
    }


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that default parallel file listing to one task per core instead of Spark's one per path."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return {
        key: spark.conf.get(key, None) or str(spark.sparkContext.defaultParallelism)
    }
