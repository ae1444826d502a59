"""Alerts on sudden jumps in a contract's mark implied volatility (IV)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import hour_start
from quotelake.functions.numbers import is_positive_finite
from quotelake.schemas import FLOAT, LONG, TEXT, TIMESTAMP, build_schema
from quotelake.sinks.files import write_folder
from quotelake.sources.files import empty_dataframe, read_folder
from quotelake.streaming.activity import parse_hourly_records
from quotelake.streaming.runner import start_foreach_batch

IV_JUMP_FACTOR = 1.5

ALERTS_SCHEMA = build_schema(
    record_id=LONG, symbol=TEXT, hour_start=TIMESTAMP, previous_iv=FLOAT, mark_iv=FLOAT
)

_LAST_MARKS_SCHEMA = build_schema(symbol=TEXT, hour_no=LONG, mark_iv=FLOAT)


def start_volatility_alerts(
    raw: DataFrame, alerts_path: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Emit an alert exactly once when a contract's IV moves by at least ``IV_JUMP_FACTOR`` between consecutive marks.

    Records are processed in ID order and accepted only if their hour is later than all previous ones, so duplicates,
    restatements and late records never trigger alerts. Batches must arrive in ID order. Each batch snapshots the
    latest marks to its own folder and reads the previous batch's snapshot, so replays are idempotent.
    """
    spark = raw.sparkSession
    marks_path = f"{checkpoint_path}/marks"
    valid_df = parse_hourly_records(raw).filter(
        F.col("symbol").isNotNull() & is_positive_finite("mark_iv")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_path = f"{marks_path}/batch_id={batch_id - 1}"
        prev_marks = (
            read_folder(spark, prev_path, _LAST_MARKS_SCHEMA)
            if batch_id
            else empty_dataframe(spark, _LAST_MARKS_SCHEMA)
        )
        first_per_hour = batch.groupBy("symbol", "hour_no").agg(
            F.min("record_id").alias("record_id"),
            F.min_by("mark_iv", "record_id").alias("mark_iv"),
        )
        in_order_marks = _filter_in_order_marks(
            first_per_hour.unionByName(prev_marks, allowMissingColumns=True)
        )
        write_folder(
            _detect_iv_jumps(in_order_marks), f"{alerts_path}/batch_id={batch_id}"
        )
        latest_mark_aggs = F.max("hour_no").alias("hour_no"), F.max_by(
            "mark_iv", "hour_no"
        ).alias("mark_iv")
        write_folder(
            in_order_marks.groupBy("symbol").agg(*latest_mark_aggs),
            f"{marks_path}/batch_id={batch_id}",
        )

    return start_foreach_batch(
        valid_df.select("record_id", *_LAST_MARKS_SCHEMA.names),
        process_batch,
        checkpoint_path,
        interval,
    )


def _filter_in_order_marks(marks: DataFrame) -> DataFrame:
    """Keep marks with strictly increasing hours and add ``previous_iv``. The stored mark has no ID and sorts first."""
    symbol_window = Window.partitionBy("symbol").orderBy(F.asc_nulls_first("record_id"))
    max_prev_hour = F.max("hour_no").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_order_marks = marks.withColumn("reached", max_prev_hour).filter(
        "reached IS NULL OR hour_no > reached"
    )
    return in_order_marks.withColumn(
        "previous_iv", F.lag("mark_iv").over(symbol_window)
    )


def _detect_iv_jumps(marks: DataFrame) -> DataFrame:
    """Return an alert for each IV jump among the in-order marks, at most one per contract and hour."""
    is_jump = f"mark_iv >= {IV_JUMP_FACTOR}D * previous_iv OR previous_iv >= {IV_JUMP_FACTOR}D * mark_iv"
    return (
        marks.filter(is_jump)
        .withColumn("hour_start", hour_start(F.col("hour_no")))
        .select(*ALERTS_SCHEMA.names)
    )
