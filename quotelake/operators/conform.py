"""Conform a DataFrame to a target schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from quotelake.errors import MissingColumnsError
from quotelake.functions.casts import quoted, build_cast_expression
from quotelake.schemas import TEXT


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, or raise a single error listing all missing columns."""
    _require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    passthrough_cols: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the columns of ``schema``, cast to their declared types.

    Values that cannot be cast become null and their rows are kept. A missing column raises ``MissingColumnsError``.
    """
    _require_columns(df, [*passthrough_cols, *schema.names])
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    cast_exprs = (
        f"{_build_cast_expr(field, source_types[field.name.lower()], lenient)} AS {quoted(field.name)}"
        for field in schema
    )
    return df.selectExpr(*map(quoted, passthrough_cols), *cast_exprs)


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op that blocks predicate pushdown, so Spark does not inline expensive expressions into later filters."""
    return df.selectExpr("inline(array(struct(*)))")


def _build_cast_expr(field: StructField, source_type: DataType, lenient: bool) -> str:
    if source_type == field.dataType:
        return quoted(field.name)
    if source_type == TEXT:
        return build_cast_expression(field.name, field.dataType, lenient)
    return f"try_cast({quoted(field.name)} AS {field.dataType.simpleString()})"


def _require_columns(df: DataFrame, required_cols: Sequence[str]) -> None:
    existing_cols = {name.lower() for name in df.columns}
    if missing_cols := [
        name for name in required_cols if name.lower() not in existing_cols
    ]:
        raise MissingColumnsError(
            f"The input lacks the columns {', '.join(missing_cols)}"
        )
