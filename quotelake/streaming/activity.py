"""Streaming views of trading activity: hourly volume, trading sessions and the underlying's price range per quote."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.casts import parse_amount
from quotelake.functions.clock import (
    MAX_EPOCH_HOUR,
    has_valid_hour,
    to_epoch_hour,
    hour_start,
    quote_epoch_hour,
)
from quotelake.functions.numbers import is_positive_finite, sum_amounts
from quotelake.operators.latest import latest_per_key
from quotelake.operators.layers import cast_quotes
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import AMOUNT, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from quotelake.session import materialize
from quotelake.sinks.files import write_folder
from quotelake.stores.keyed import HOURS_PER_PARTITION, KeyedFolder, partition_by_hours
from quotelake.streaming.runner import start_foreach_batch

ALLOWED_LATENESS_HOURS = 24
MAX_SESSION_GAP_HOURS = 2

_TOTAL_TYPE = DecimalType(28, 2)

HOURLY_VOLUME_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    underlying=TEXT,
    quotes=LONG,
    traded_quotes=LONG,
    volume_contracts=_TOTAL_TYPE,
    volume_usdt=_TOTAL_TYPE,
)
SESSIONS_SCHEMA = build_schema(symbol=TEXT, hours=ArrayType(LONG), peak_volume=AMOUNT)
QUOTE_RANGES_SCHEMA = build_schema(
    record_id=LONG,
    symbol=TEXT,
    hour_start=TIMESTAMP,
    ticks=LONG,
    index_low=DOUBLE,
    index_high=DOUBLE,
    underlying=TEXT,
)

_VOLUMES_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    symbol=TEXT,
    record_id=LONG,
    underlying=TEXT,
    volume_contracts=AMOUNT,
    volume_usdt=AMOUNT,
)
_PRICES_SCHEMA = build_schema(
    hour_start=TIMESTAMP, underlying=TEXT, tick_id=LONG, price=DOUBLE
)


def open_hourly_store(
    spark: SparkSession,
    path: str,
    schema: StructType,
    hours_per_part: int = HOURS_PER_PARTITION,
) -> KeyedFolder:
    """Open a store for ``HOURLY_VOLUME_SCHEMA`` or ``QUOTE_RANGES_SCHEMA`` rows, partitioned by ``hour_start``."""
    return KeyedFolder(
        spark,
        path,
        schema,
        partition_by_hours(to_epoch_hour("hour_start"), hours_per_part),
    )


def open_session_store(spark: SparkSession, path: str) -> KeyedFolder:
    """Open a store for ``SESSIONS_SCHEMA`` rows, partitioned by session end date."""
    return KeyedFolder(
        spark, path, SESSIONS_SCHEMA, _partition_by_day(F.array_max("hours"))
    )


def parse_hourly_records(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast raw records that have a valid hour, adding ``hour_no`` and ``hour_start`` and retaining ``extra_cols``."""
    records = (
        cast_quotes(raw, ["record_id", *extra_cols])
        .filter(has_valid_hour())
        .withColumn("hour_no", quote_epoch_hour())
    )
    return records.filter(F.abs("hour_no") < MAX_EPOCH_HOUR).withColumn(
        "hour_start", hour_start(F.col("hour_no"))
    )


def start_hourly_volume(
    raw: DataFrame,
    totals: KeyedFolder,
    late_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain volume totals per hour and underlying. A restatement replaces the original quote's contribution.

    Records that land more than a day after their hour ends are written unchanged to ``late_path``. Lateness depends
    on the record's landing time rather than on stream progress, so replays are deterministic. The latest volumes
    per quote are stored under the checkpoint path, and each batch recomputes the totals for the affected hours.
    """
    is_late = F.col("record.landed_at") > hour_start(
        F.col("hour_no") + 1 + ALLOWED_LATENESS_HOURS
    )
    volumes = parse_amount("volume_contracts"), parse_amount("volume_usdt")
    quote_store = totals.companion(f"{checkpoint_path}/quotes", _VOLUMES_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = parse_hourly_records(
            batch.withColumn("record", F.struct("*")), "record"
        ).filter("symbol IS NOT NULL")
        write_folder(
            records.filter(is_late).select("record.*"),
            f"{late_path}/batch_id={batch_id}",
        )
        on_time = records.filter(~is_late).select(
            "hour_start", "symbol", "record_id", "underlying", *volumes
        )
        latest_quotes = quote_store.merge(
            on_time,
            lambda df: latest_per_key(df, ["hour_start", "symbol"], "record_id"),
        )
        totals.replace(
            totals.parts_of(latest_quotes), _aggregate_hourly_volume(latest_quotes)
        )

    return start_foreach_batch(raw, process_batch, checkpoint_path, interval)


def start_trading_sessions(
    raw: DataFrame,
    sessions: KeyedFolder,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each contract's traded hours. A late trade can extend a session or merge two sessions.

    Sessions are stored with their hours. Each batch recomputes only the sessions within the maximum gap of its
    trades, and reprocessing an hour is idempotent.
    """
    records = parse_hourly_records(raw).select(
        "symbol", "hour_no", parse_amount("volume_contracts").alias("peak_volume")
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        trades = materialize(_aggregate_hourly_peaks(batch), "trades")
        min_day = trades.agg(
            _partition_by_day(F.min("hour_no") - MAX_SESSION_GAP_HOURS)
        ).first()[0]
        if min_day is None:
            return
        trade_keys = trades.selectExpr("symbol AS traded", "hour_no")
        min_hour = F.array_min("hours") - MAX_SESSION_GAP_HOURS
        max_hour = F.array_max("hours") + MAX_SESSION_GAP_HOURS
        within_gap = (F.col("symbol") == F.col("traded")) & F.col("hour_no").between(
            min_hour, max_hour
        )
        affected = sessions.read(
            [day for day in sessions.parts() if day >= min_day]
        ).join(trade_keys, within_gap, "left_semi")
        existing_hours = affected.select(
            "symbol", F.explode("hours").alias("hour_no"), "peak_volume"
        )
        recomputed = materialize(
            _sessionize_trades(existing_hours.union(trades)), "sessions"
        )
        days = sessions.parts_of(recomputed.union(affected))
        sessions.replace(
            days,
            sessions.read(days)
            .join(trade_keys, within_gap, "left_anti")
            .union(recomputed),
        )

    return start_foreach_batch(
        records.filter("symbol IS NOT NULL AND peak_volume > 0"),
        process_batch,
        checkpoint_path,
        interval,
    )


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Return each session's start, end, number of active hours and peak volume."""
    return sessions.select(
        "symbol",
        hour_start(F.array_min("hours")).alias("session_start"),
        hour_start(F.array_max("hours") + 1).alias("session_end"),
        F.size("hours").cast("long").alias("active_hours"),
        "peak_volume",
    )


def start_quote_range_stream(
    raw: DataFrame,
    ticks: DataFrame,
    range_store: KeyedFolder,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich each record with its underlying's tick count and price range for the same hour.

    Either stream may lag by any amount. A stream-stream outer join would require a watermark and drop late rows,
    so deduplicated ticks are stored under the checkpoint path and each batch reruns the join for the affected hours.
    """
    price_store = range_store.companion(f"{checkpoint_path}/prices", _PRICES_SCHEMA)
    quotes = parse_hourly_records(raw).select(
        "hour_start", "underlying", "record_id", "symbol"
    )
    valid_ticks = ticks.filter(is_positive_finite("price")).withColumn(
        "hour_start", hour_start(to_epoch_hour("ticked_at"))
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        price_store.merge(
            batch.filter("tick_id IS NOT NULL").select(*_PRICES_SCHEMA.names),
            DataFrame.distinct,
        )
        partitions = range_store.parts_of(batch)
        existing, new = (
            df.select(quotes.columns)
            for df in (range_store.read(partitions), batch.filter("tick_id IS NULL"))
        )
        range_store.replace(
            partitions,
            _join_tick_ranges(
                existing.union(new).distinct(), price_store.read(partitions)
            ),
        )

    quotes_and_ticks = quotes.unionByName(
        valid_ticks.select(*_PRICES_SCHEMA.names), allowMissingColumns=True
    )
    return start_foreach_batch(
        quotes_and_ticks, process_batch, checkpoint_path, interval
    )


def _partition_by_day(epoch_hour: Column) -> Column:
    return partition_by_hours(epoch_hour, 24)


def _aggregate_hourly_volume(quotes: DataFrame) -> DataFrame:
    is_traded = F.col("volume_contracts") > 0
    return quotes.groupBy("hour_start", "underlying").agg(
        F.count("*").alias("quotes"),
        F.count_if(is_traded).alias("traded_quotes"),
        *(
            sum_amounts(F.when(is_traded, F.col(name))).alias(name)
            for name in ("volume_contracts", "volume_usdt")
        ),
    )


def _aggregate_hourly_peaks(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol", "hour_no").agg(
        F.max("peak_volume").alias("peak_volume")
    )


def _sessionize_trades(trades: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy("hour_no")
    return (
        _aggregate_hourly_peaks(trades)
        .withColumn(
            "after_pause",
            F.col("hour_no") - F.lag("hour_no").over(symbol_window)
            > MAX_SESSION_GAP_HOURS,
        )
        .withColumn("session_no", F.count_if("after_pause").over(symbol_window))
        .groupBy("symbol", "session_no")
        .agg(
            F.sort_array(F.collect_list("hour_no")).alias("hours"),
            F.max("peak_volume").alias("peak_volume"),
        )
        .drop("session_no")
    )


def _join_tick_ranges(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    join_keys = ["underlying", "hour_start"]
    ranges = prices.groupBy(*join_keys).agg(
        F.count("*").alias("ticks"),
        F.min("price").alias("index_low"),
        F.max("price").alias("index_high"),
    )
    return (
        SaltedFacts(quotes, join_keys, "record_id")
        .join(ranges, "left")
        .fillna({"ticks": 0})
    )
