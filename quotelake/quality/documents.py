"""Data quality checks for the document collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.json_text import infer_field_types
from quotelake.functions.labels import differing_fields
from quotelake.operators.latest import has_full_key, latest_per_key, latest_quotes
from quotelake.operators.layers import curate_quotes
from quotelake.operators.merge import outer_join_by_key
from quotelake.schemas import QUOTE_COLUMNS, QUOTE_KEY, VALUE_COLUMNS
from quotelake.session import materialize
from quotelake.sources.documents import parse_documents, select_non_null


def detect_document_drift(history: DataFrame, documents: DataFrame) -> DataFrame:
    """Reconcile documents with the clean table, returning ``missing``, ``orphan``, ``different`` or ``doubled`` keys.

    A key should have exactly one document if the latest version of its quote is a trade, and none otherwise.
    """
    expected_df = curate_quotes(latest_quotes(history, "row_id")).select(*QUOTE_COLUMNS)
    keyed_df = (
        parse_documents(documents)
        .filter(has_full_key())
        .select("doc_id", *QUOTE_COLUMNS)
    )
    stored_df = latest_per_key(keyed_df, QUOTE_KEY, "doc_id", documents=F.count("*"))
    is_matched = F.expr("stored IS NOT NULL AND batch IS NOT NULL")
    differing_columns = F.when(
        is_matched, differing_fields("stored", "batch", VALUE_COLUMNS)
    ).otherwise(F.array())
    return (
        outer_join_by_key(stored_df, expected_df, QUOTE_KEY)
        .withColumn("differing_columns", differing_columns)
        .selectExpr(
            *QUOTE_KEY,
            """CASE WHEN stored IS NULL THEN 'missing' WHEN batch IS NULL THEN 'orphan'
                    WHEN size(differing_columns) > 0 THEN 'different'
                    WHEN stored.documents > 1 THEN 'doubled' END AS problem""",
            "coalesce(stored.documents, 0) AS documents",
            "differing_columns",
        )
        .filter("problem IS NOT NULL")
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return the count and share of documents for each top-level field and JSON type in the collection.

    All documents are scanned, so even a field that appears in only one document is reported.
    """
    deduplicated_fields_sql = """CASE WHEN size(array_distinct(fields.field_name)) = size(fields) THEN fields
        ELSE filter(fields, (field, place) -> array_position(fields.field_name, field.field_name) = place + 1) END"""
    objects_df = documents.select(
        "doc_id", select_non_null(infer_field_types("body")).alias("fields")
    )
    # Append a null sentinel entry to each object to count the objects in the same pass.
    fields_df = objects_df.selectExpr(
        "doc_id", f"inline(array_append({deduplicated_fields_sql}, NULL))"
    )
    field_counts_df = fields_df.groupBy("field_name", "json_kind").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id")
    )
    field_counts_df = materialize(field_counts_df, "field-census")
    object_count = (
        field_counts_df.filter("field_name IS NULL").agg(F.sum("documents")).scalar()
    )
    return field_counts_df.filter("field_name IS NOT NULL").withColumn(
        "share", F.col("documents") / object_count
    )
