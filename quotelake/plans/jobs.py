"""The raw, clean and curated jobs. Each passes ``write_options`` to ``write_to_sinks`` and returns the row count.

Output directories are overwritten, but the table and the collection are appended to, so rerunning a job duplicates
rows there. See ``plans.resumable`` and the ``maintenance`` package for idempotent loads.
"""

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.labels import deduplicate_column_names
from quotelake.operators.audit import require_rows
from quotelake.operators.layers import clean_quotes, curate_quotes
from quotelake.schemas import DROP_PARTITION_COLUMNS, STANDARD_HEADER
from quotelake.session import materialize, scratch_folder
from quotelake.sinks.files import write_to_sinks, write_folder
from quotelake.sources.deliveries import header_lines
from quotelake.sources.files import SEPARATORS, read_files, read_folder
from quotelake.sources.headers import (
    file_layouts,
    files_without_keys,
    records_by_feed,
    records_by_header,
)
from quotelake.sources.landing import (
    ORIGIN,
    header_names,
    read_landing,
    with_delivery_order,
)
from quotelake.stores.collections import Collection
from quotelake.stores.history import append_load
from quotelake.stores.tables import Table

CLEAN_TABLE = "clean_output"
CURATED_COLLECTION = "curated_output"

log = logging.getLogger(__name__)


def run_raw_job(
    spark: SparkSession,
    base_path: str | None,
    input_path: str,
    output_path: str,
    *,
    file_format: str = "CSV",
    pattern: str | None = None,
    header: Sequence[str] | None = STANDARD_HEADER,
    rejected_path: str | None = None,
    multi_line: bool = True,
    number_rows: bool = False,
    require_files: bool = False,
    **write_options: bool,
) -> int:
    """Ingest source files into Parquet with all values as strings, so downstream jobs can be rerun from the raw layer.

    Files that do not match ``header`` are rejected and reported to avoid misparsing them. With ``require_files``, the
    job fails without overwriting the existing layer if no files remain. ``number_rows`` adds the delivery order
    required by the curated stream.
    """
    read_args = (
        base_path,
        input_path,
        file_format,
        pattern,
        header,
        rejected_path,
        multi_line,
    )
    records_df = read_landing(
        spark, *read_args, require_files=require_files, keep_origin=number_rows
    )
    return write_to_sinks(
        with_delivery_order(records_df).drop(ORIGIN) if number_rows else records_df,
        output_path,
        **write_options,
    )


def run_raw_job_by_header(
    spark: SparkSession, input_path: str, output_path: str, rejected_path: str
) -> int:
    """Ingest CSV and TSV files with any layout into one raw directory, matching columns by name.

    This recovers files that ``run_raw_job`` rejects. Only files missing a key column are listed in ``rejected_path``.
    """
    layouts = file_layouts(spark, input_path)
    if rejected_count := write_folder(files_without_keys(layouts), rejected_path):
        log.warning(
            "%d files lack a key column and were left out; see %s",
            rejected_count,
            rejected_path,
        )
    return write_to_sinks(records_by_header(input_path, layouts), output_path)


def run_raw_job_per_feed(
    spark: SparkSession,
    base_path: str | None,
    input_path: str,
    output_path: str,
    pattern: str = "*.csv",
    file_id: Column | None = None,
) -> dict[int, str]:
    """Ingest each distinct header layout as a separate feed and return the output paths by feed id.

    Each feed has its own columns followed by the partition columns. Its id is the hash of its header, or the minimum
    ``file_id`` if given, an expression that derives a number from ``source_file``. Files are parsed once, regardless
    of the number of feeds. Nothing is written if no file matches the pattern.
    """
    files_df = materialize(
        header_lines(spark, [input_path], pattern, with_empty=True), "headers"
    )
    headers_df = require_rows(
        files_df, f"The list of {pattern} files at {input_path}"
    ).dropna(subset="header")
    feed_id_expr = F.min(F.xxhash64("header") if file_id is None else file_id).alias(
        "feed_id"
    )
    feeds_df = materialize(headers_df.groupBy("header").agg(feed_id_expr), "feeds")
    records_df = records_by_feed(
        base_path, input_path, pattern, headers_df.join(feeds_df, "header")
    )
    staging_path = scratch_folder(spark, "records")
    feed_paths = {}
    write_folder(records_df, staging_path, partition_by=["feed_id"])
    staged_df = read_folder(spark, staging_path, records_df.schema)
    for header, feed_id in feeds_df.toLocalIterator():
        column_names = header_names(spark, header, SEPARATORS["CSV"])
        field_exprs = (f"get(fields, {index})" for index in range(len(column_names)))
        feed_records_df = staged_df.filter(F.col("feed_id") == feed_id).selectExpr(
            *field_exprs, *DROP_PARTITION_COLUMNS
        )
        feed_paths[feed_id] = f"{output_path}/feed-{feed_id}"
        write_to_sinks(
            feed_records_df.toDF(
                *deduplicate_column_names([*column_names, *DROP_PARTITION_COLUMNS])
            ),
            feed_paths[feed_id],
        )
    return feed_paths


def run_clean_job(
    spark: SparkSession,
    base_path: str | None,
    input_path: str,
    output_path: str,
    table: Table,
    *,
    number_rows: bool = False,
    **write_options: bool,
) -> int:
    """Cast and deduplicate the raw layer, overwrite the clean directory, then append to the clean table.

    ``number_rows`` also stores the row and load numbers that reports use to distinguish restatements.
    """
    raw_df = read_files(spark, base_path, input_path, "Parquet")
    table_sink = functools.partial(append_load, table) if number_rows else table.append
    return write_to_sinks(
        clean_quotes(raw_df), output_path, table_sink, **write_options
    )


def run_curated_job(
    table: Table,
    output_path: str,
    collection: Collection | None,
    *,
    fractional: bool = False,
    **write_options: bool,
) -> int:
    """Curate the full clean table, overwrite the curated directory, then append to ``collection`` if given.

    An empty table fails the job before anything is written. ``fractional`` also keeps trades of less than a contract.
    """
    sinks = [collection.append] if collection else []
    return write_to_sinks(
        curate_quotes(table.read(), fractional), output_path, *sinks, **write_options
    )
