"""Parse stored documents, each a ``doc_id`` and a JSON ``body``, into typed rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from quotelake.functions.casts import quoted, cast_column
from quotelake.functions.json_text import (
    is_json_number,
    is_object,
    quote_numbers,
    extract_fields,
)
from quotelake.operators.conform import conform_to_schema
from quotelake.schemas import DATE, DOUBLE, QUOTE_DOCUMENT_SCHEMA, TEXT, build_schema
from quotelake.sinks.files import append_new_rows

_JSON_KINDS = {
    StringType: "string",
    BooleanType: "boolean",
    ArrayType: "array",
    StructType: "object",
}
_VALUE_SCHEMA = build_schema(
    field_name=TEXT,
    column_kind=TEXT,
    number_value=DOUBLE,
    text_value=TEXT,
    list_value=ArrayType(TEXT),
)

log = logging.getLogger(__name__)


def parse_documents(
    documents_df: DataFrame,
    schema: StructType = QUOTE_DOCUMENT_SCHEMA,
    keep: Sequence[str] = ("doc_id",),
    far_years: bool = False,
) -> DataFrame:
    """Parse each body that is a JSON object into a row of the ``keep`` columns followed by the ``schema`` fields.

    Numbers may be stored as JSON numbers or strings. Missing and unparseable fields become null. ``far_years`` also
    accepts the signed-year format that this library writes for dates outside the four-digit year range.
    """
    fields = select_non_null(extract_fields(quote_numbers("body"), schema.names))
    fields_df = documents_df.select(*keep, fields.alias("_fields")).select(
        *keep, "_fields.*"
    )
    for name in (
        field.name for field in schema if far_years and field.dataType == DATE
    ):
        has_signed_year = F.col(name).rlike(r"^(-\d{4}|\+[1-9]\d{4})\d*-\d\d-\d\d\z")
        fields_df = fields_df.withColumn(
            name,
            F.when(has_signed_year, F.col(name).try_cast(DATE)).otherwise(
                cast_column(name, DATE)
            ),
        )
    return conform_to_schema(fields_df, schema, keep)


def quarantine_malformed(documents_df: DataFrame, path: str) -> int:
    """Idempotently quarantine documents whose body is not a JSON object and return the number added."""
    count = append_new_rows(documents_df.filter(~is_object("body")), path)
    if count:
        log.warning(
            "%d documents are not JSON objects and were set aside in %s", count, path
        )
    return count


def unpivot_document_fields(df: DataFrame, id_column: str) -> DataFrame:
    """Unpivot document columns into one row per non-null value, so fields of any type can be inspected together.

    Numbers, including numeric strings, go in ``number_value``, string arrays in ``list_value``, and everything else
    in ``text_value``.
    """

    def build_value_struct(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        json_type = _JSON_KINDS.get(type(field.dataType), "number")
        if json_type == "string":
            is_number = is_json_number(value)
            columns = {
                "number_value": F.when(is_number, value),
                "text_value": F.when(~is_number, value),
            }
        elif json_type == "array" and field.dataType.elementType == TEXT:
            columns = {"list_value": value}
        elif json_type in ("array", "object"):
            columns = {"text_value": F.to_json(value)}
        else:
            columns = {"number_value" if json_type == "number" else "text_value": value}
        columns |= {"field_name": F.lit(field.name), "column_kind": F.lit(json_type)}
        row = F.struct(
            *(columns.get(name, F.lit(None)) for name in _VALUE_SCHEMA.names)
        )
        return F.when(value.isNotNull(), row.cast(_VALUE_SCHEMA))

    values = F.array(
        *(build_value_struct(field) for field in df.schema if field.name != id_column)
    )
    return df.select(
        id_column, F.inline(F.array_compact(values.cast(ArrayType(_VALUE_SCHEMA))))
    )


def select_non_null(column: Column) -> Column:
    """Select a column and drop the rows where it is null. A filter would make Spark parse every body twice."""
    return F.explode(F.array_compact(F.array(column)))
