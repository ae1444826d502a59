"""Individual steps of the clean and curated jobs, run against the exports in a data directory.

Each query shows one step's output alongside its input, which helps when debugging unexpected values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quotelake.functions.casts import cast_column
from quotelake.operators.audit import null_counts, require_rows
from quotelake.operators.conform import project
from quotelake.operators.layers import (
    clean_quotes,
    is_traded,
    price_range,
    cast_quotes,
    volatility_spread,
)
from quotelake.schemas import AMOUNT, DATE, INT, MEASURES, QUOTE_COLUMNS
from quotelake.sources.exports import read_export


def project_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw layer's quote columns in schema order, still as strings."""
    return project(read_export(spark, data_dir, "raw_quotes"), QUOTE_COLUMNS)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's original and parsed date."""
    return _select_raw_and_parsed(
        read_export(spark, data_dir, "raw_quotes"), "record_id", "date", DATE
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's original and parsed hour."""
    return _select_raw_and_parsed(
        read_export(spark, data_dir, "raw_quotes"), "record_id", "hour", INT
    )


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's measures cast to single-precision floats."""
    return cast_quotes(
        read_export(spark, data_dir, "raw_quotes"), ["record_id"]
    ).select("record_id", *MEASURES)


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean row's strike, both as stored and as a decimal with scale 2."""
    return _select_raw_and_parsed(
        read_export(spark, data_dir, "quote_history"), "row_id", "strike", AMOUNT
    )


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean row's high, low and price range."""
    history_df = read_export(spark, data_dir, "quote_history")
    return history_df.select("row_id", "high", "low", price_range().alias("price_diff"))


def iv_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean row's bid and ask implied volatility and their spread."""
    history_df = read_export(spark, data_dir, "quote_history")
    return history_df.select(
        "row_id", "best_buy_iv", "best_sell_iv", volatility_spread().alias("iv_spread")
    )


def filter_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows in which at least one whole contract was traded."""
    return read_export(spark, data_dir, "quote_history").filter(is_traded())


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw layer to the clean schema and deduplicate it."""
    return clean_quotes(read_export(spark, data_dir, "raw_quotes"))


def audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and per-column null counts of the next clean load. Raises if the raw layer is empty."""
    return null_counts(
        clean_quotes(
            require_rows(read_export(spark, data_dir, "raw_quotes"), "The raw layer")
        )
    )


def _select_raw_and_parsed(
    df: DataFrame, id_col: str, value_col: str, data_type: DataType
) -> DataFrame:
    return df.select(
        id_col,
        F.col(value_col).alias(f"{value_col}_text"),
        cast_column(value_col, data_type),
    )
