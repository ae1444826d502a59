"""Build small test tables from dictionaries. Omitted columns get a default value or null."""

import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import schemas

DAY = datetime.date(2025, 3, 3)
NEXT_DAY = datetime.date(2025, 3, 4)
HEADER = ",".join(schemas.STANDARD_HEADER)
NAN, INF = float("nan"), float("inf")


def timestamp_at(hours: float) -> datetime.datetime:
    """Return the UTC timestamp at the given hour offset from the start of ``DAY``."""
    return datetime.datetime.combine(
        DAY, datetime.time(), datetime.UTC
    ) + datetime.timedelta(hours=hours)


def date_hour_at(hours: int) -> dict:
    """Return the date and hour at the given hour offset from the start of ``DAY``."""
    return {"date": timestamp_at(hours).date(), "hour": timestamp_at(hours).hour}


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: list[dict], **defaults
) -> DataFrame:
    """Build a DataFrame with the given schema. The first column defaults to the 1-based row number."""
    numbered_rows = [
        {schema.names[0]: row_number, **defaults, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(make_arrow_table(schema, numbered_rows), schema)


def raw_quotes(spark: SparkSession, *rows: dict) -> DataFrame:
    key = {"date": DAY.isoformat(), "hour": "7", "symbol": "A"}
    return make_df(
        spark,
        schemas.RAW_QUOTES_SCHEMA,
        rows,
        **key,
        volume_contracts="1",
        landed_at=timestamp_at(9)
    )


def make_history(spark: SparkSession, *rows: dict) -> DataFrame:
    key = {"date": DAY, "hour": 7, "symbol": "A"}
    return make_df(
        spark,
        schemas.QUOTE_HISTORY_SCHEMA,
        rows,
        **key,
        volume_contracts="1",
        load_id=1,
        loaded_at=timestamp_at(12)
    )


def make_listings(spark: SparkSession, *rows: dict) -> DataFrame:
    contract_terms = {
        "underlying": "U",
        "type": "C",
        "strike": Decimal(100),
        "listed_at": timestamp_at(-240),
        "expires_at": timestamp_at(248),
    }
    return make_df(
        spark, schemas.OPTION_LISTINGS_SCHEMA, rows, symbol="A", **contract_terms
    )


def make_ticks(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark,
        schemas.INDEX_TICKS_SCHEMA,
        rows,
        underlying="U",
        ticked_at=timestamp_at(0),
        price=100.0,
    )


def documents(spark: SparkSession, *bodies: str) -> DataFrame:
    return make_df(
        spark, schemas.QUOTE_DOCS_SCHEMA, [{"body": body} for body in bodies]
    )


def make_quote_files(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark,
        schemas.QUOTE_FILES_SCHEMA,
        rows,
        path="in/drop_date=2025-03-03/drop_hour=07/a.csv",
        landed_at=timestamp_at(8),
    )
