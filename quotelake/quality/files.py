"""Data quality checks for source files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.delimited import record_fields
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import STANDARD_HEADER
from quotelake.session import materialize
from quotelake.sources.deliveries import SOURCE_FILE, content_digest
from quotelake.sources.files import SEPARATORS
from quotelake.sources.headers import SUFFIXES, file_layouts
from quotelake.sources.landing import ORIGIN, scan_records


def audit_files(
    spark: SparkSession, input_path: str, file_id: Column | str = SOURCE_FILE
) -> DataFrame:
    """Report each CSV or TSV file's header state, total and ragged record counts, and the file it duplicates, if any.

    ``file_id`` derives a file's ID from its ``source_file``. Contents are streamed and never shuffled. Duplicates are
    detected by SHA-256 digest, and the file with the lowest ID is treated as the original.
    """
    layouts_df = file_layouts(spark, input_path)
    max_header_width = layouts_df.agg(F.max(F.size("names"))).first()[0] or 0
    csv_df, tsv_df = (
        _record_widths(input_path, layouts_df, file_format, max_header_width + 1)
        for file_format in SUFFIXES
    )
    widths_df = csv_df.union(tsv_df).groupBy(SOURCE_FILE, "width").count()

    header = F.col("names")
    standard_header = F.lit(list(STANDARD_HEADER))
    header_state = (
        F.when(F.isnull("lead_in"), "empty")
        .when(header == standard_header, "standard")
        .when(F.sort_array(header) == F.sort_array(standard_header), "reordered")
        .otherwise("different")
    )
    conditions = {
        "records": "true",
        "short_records": "width < size(names)",
        "long_records": "width > size(names)",
    }
    totals = (
        F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in conditions.items()
    )
    counts_df = (
        layouts_df.join(widths_df, SOURCE_FILE, "left")
        .groupBy(*layouts_df.columns)
        .agg(*totals)
    )
    summaries_df = counts_df.repartition(spark.sparkContext.defaultParallelism).select(
        (F.col(file_id) if isinstance(file_id, str) else file_id).alias("file_id"),
        header_state.alias("header_state"),
        F.array_except(standard_header, header).alias("missing_columns"),
        *conditions,
        content_digest(F.col(SOURCE_FILE)).alias("digest"),
    )
    summaries_df = materialize(summaries_df, "file-summaries")
    originals_df = summaries_df.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    matched_df = SaltedFacts(summaries_df, ["digest"], "file_id").join(originals_df)
    return matched_df.withColumn("copy_of", F.nullif("copy_of", "file_id")).drop(
        "digest"
    )


def _record_widths(
    input_path: str, layouts_df: DataFrame, file_format: str, max_fields: int
) -> DataFrame:
    """Return each record's field count, which may be capped at ``max_fields``. Unquoted records use a plain split."""
    spark = layouts_df.sparkSession
    separator = SEPARATORS[file_format]
    suffix = SUFFIXES[file_format]
    text = F.col("text")
    # Request one field fewer than the standard header so that only ragged records retain their raw text.
    column_names = STANDARD_HEADER[:-1]
    scanned_df = scan_records(
        spark,
        None,
        [input_path],
        file_format,
        f"*{suffix}",
        column_names,
        recursiveFileLookup=True,
    )
    # If the first line is empty, the line that the parser skips as the header is actually a record.
    skipped_df = layouts_df.filter(
        F.col(SOURCE_FILE).endswith(suffix) & (F.col("lead_in") == "\n")
    ).dropna(subset="header")
    records_df = scanned_df.select(f"{ORIGIN}.{SOURCE_FILE}", f"{ORIGIN}.text").union(
        skipped_df.select(SOURCE_FILE, "header")
    )
    fields = F.when(
        text.contains('"'), record_fields(text, separator, max_fields)
    ).otherwise(F.split(text, separator))
    width = F.when(text.isNull(), len(STANDARD_HEADER)).otherwise(F.size(fields))
    return records_df.select(SOURCE_FILE, width.alias("width"))
