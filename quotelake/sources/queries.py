"""Queries that run each source type against the exports in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.clock import SECONDS_PER_DAY
from quotelake.functions.json_text import is_object, with_fields
from quotelake.schemas import (
    LONG,
    QUOTE_COLUMNS,
    QUOTE_DOCUMENT_SCHEMA,
    RAW_SCHEMA,
    STANDARD_HEADER,
    build_schema,
)
from quotelake.session import scratch_folder
from quotelake.sinks.files import save_and_read
from quotelake.sources.documents import (
    unpivot_document_fields,
    parse_documents,
    quarantine_malformed,
)
from quotelake.sources.exports import export_path, read_export
from quotelake.sources.files import empty_dataframe, read_files
from quotelake.stores.collections import JsonCollection
from quotelake.stores.scratch import stage_jdbc_table

DOCUMENT_ID = "_doc_id"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer using the schema stored in its Parquet files."""
    return read_files(spark, None, export_path(data_dir, "raw_quotes"), "Parquet")


def restore_collection(spark: SparkSession, data_dir: str) -> JsonCollection:
    """Load the exported documents and their IDs into a new collection, quarantining malformed ones."""
    folder = scratch_folder(spark, "documents")
    documents_df = read_export(spark, data_dir, "quote_docs")
    collection = JsonCollection(spark, f"{folder}/quotes")
    quarantine_malformed(documents_df, f"{folder}/malformed")
    body_with_id = with_fields(
        "body", F.struct(F.col("doc_id").alias(DOCUMENT_ID))
    ).alias("body")
    collection.append_bodies(
        documents_df.filter(is_object("body")).select(body_with_id)
    )
    return collection


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored quote documents as typed rows, quarantining malformed ones."""
    bodies_df = restore_collection(spark, data_dir).bodies()
    parsed_df = parse_documents(
        bodies_df,
        build_schema(build_schema(**{DOCUMENT_ID: LONG}), QUOTE_DOCUMENT_SCHEMA),
        keep=(),
    )
    return parsed_df.withColumnRenamed(DOCUMENT_ID, "doc_id")


def export_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection to Parquet with a schema inferred from all documents and return the unpivoted values."""
    exported_df = save_and_read(
        restore_collection(spark, data_dir).read(), scratch_folder(spark, "export")
    )
    return unpivot_document_fields(exported_df, DOCUMENT_ID).withColumnRenamed(
        DOCUMENT_ID, "doc_id"
    )


def _busiest_drop_date(files_df: DataFrame) -> str | None:
    has_standard_header = F.col("content").rlike(
        rf"^{','.join(STANDARD_HEADER)}(\r?\n|\z)"
    )
    valid_df = files_df.filter(
        F.col("path").rlike(r"(^|/)drop_hour=[^/]+/.*\.csv\z") & has_standard_header
    )
    counts_df = valid_df.groupBy(
        F.regexp_extract("path", "(?:^|/)drop_date=([^/]+)/", 1).alias("day")
    ).count()
    busiest_row = (
        counts_df.filter("day != ''").orderBy(F.desc("count"), F.desc("day")).first()
    )
    return busiest_row and busiest_row["day"]
