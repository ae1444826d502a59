"""Column names and schemas for the quote layers and related tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT, BOOLEAN = StringType(), BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()
AMOUNT = DecimalType(18, 2)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Merge schemas and extra columns. A duplicate column keeps its first position and takes its last type."""
    types = {field.name: field.dataType for part in parts for field in part} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Quote columns in the order used by the exchange's files, with their clean-layer types.
CLEAN_SCHEMA = build_schema(
    date=DATE,
    hour=INT,
    symbol=TEXT,
    underlying=TEXT,
    type=TEXT,
    strike=TEXT,
    open=FLOAT,
    high=FLOAT,
    low=FLOAT,
    close=FLOAT,
    volume_contracts=TEXT,
    volume_usdt=TEXT,
    best_bid_price=FLOAT,
    best_ask_price=FLOAT,
    best_bid_qty=FLOAT,
    best_ask_qty=FLOAT,
    best_buy_iv=FLOAT,
    best_sell_iv=FLOAT,
    mark_price=FLOAT,
    mark_iv=FLOAT,
    delta=FLOAT,
    vega=FLOAT,
    gamma=FLOAT,
    theta=FLOAT,
    openinterest_contracts=FLOAT,
    openinterest_usdt=FLOAT,
)

QUOTE_KEY = ("date", "hour", "symbol")
QUOTE_COLUMNS = tuple(CLEAN_SCHEMA.names)
VALUE_COLUMNS = tuple(name for name in QUOTE_COLUMNS if name not in QUOTE_KEY)
MEASURES = tuple(field.name for field in CLEAN_SCHEMA if field.dataType == FLOAT)

STANDARD_HEADER = (*QUOTE_COLUMNS, "note")
DROP_PARTITION_COLUMNS = ("drop_date", "drop_hour")

DELIVERED_SCHEMA = build_schema(**dict.fromkeys(STANDARD_HEADER, TEXT))
RAW_SCHEMA = build_schema(
    DELIVERED_SCHEMA, **dict.fromkeys(DROP_PARTITION_COLUMNS, TEXT)
)
# Sort keys for delivered records, in order of precedence; higher values are newer.
DELIVERY_ORDER_SCHEMA = build_schema(landed_at=TIMESTAMP, file_id=LONG, record_id=LONG)
ORDERED_RAW_SCHEMA = build_schema(RAW_SCHEMA, DELIVERY_ORDER_SCHEMA)
CURATED_SCHEMA = build_schema(
    CLEAN_SCHEMA, strike=AMOUNT, price_diff=FLOAT, iv_spread=FLOAT
)

# Fields that users add to stored documents manually.
USER_FIELDS_SCHEMA = build_schema(
    desk_note=TEXT, reviewed=BOOLEAN, tags=ArrayType(TEXT)
)
QUOTE_DOCUMENT_SCHEMA = build_schema(CLEAN_SCHEMA, USER_FIELDS_SCHEMA, strike=AMOUNT)
CURATED_DOCUMENT_SCHEMA = build_schema(CURATED_SCHEMA, USER_FIELDS_SCHEMA)

QUOTE_FILES_SCHEMA = build_schema(
    file_id=LONG, path=TEXT, landed_at=TIMESTAMP, content=TEXT
)
RAW_QUOTES_SCHEMA = build_schema(
    build_schema(record_id=LONG), DELIVERED_SCHEMA, landed_at=TIMESTAMP
)
QUOTE_HISTORY_SCHEMA = build_schema(
    build_schema(row_id=LONG), CLEAN_SCHEMA, load_id=LONG, loaded_at=TIMESTAMP
)
QUOTE_DOCS_SCHEMA = build_schema(doc_id=LONG, body=TEXT)
OPTION_LISTINGS_SCHEMA = build_schema(
    symbol=TEXT,
    underlying=TEXT,
    type=TEXT,
    strike=DecimalType(18, 4),
    listed_at=TIMESTAMP,
    expires_at=TIMESTAMP,
)
INDEX_TICKS_SCHEMA = build_schema(
    tick_id=LONG, underlying=TEXT, ticked_at=TIMESTAMP, price=DOUBLE
)
JOB_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    job_id=TEXT,
    job_type=TEXT,
    task_definition=TEXT,
    base_path=TEXT,
    input_path=TEXT,
    output_path=TEXT,
    spark_cpu=TEXT,
    spark_ram=TEXT,
    reply_queue=TEXT,
    submitted_at=TIMESTAMP,
)
JOB_REPORTS_SCHEMA = build_schema(message_id=LONG, received_at=TIMESTAMP, body=TEXT)
