"""Maintain a table of job outcomes from the stream of status messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import to_epoch_hour
from quotelake.monitoring.outcomes import latest_reports, parse_reports, with_outcome
from quotelake.plans.status import Status
from quotelake.schemas import JOB_REPORTS_SCHEMA, LONG, TEXT, TIMESTAMP, build_schema
from quotelake.session import materialize
from quotelake.stores.keyed import (
    NUM_HASH_PARTITIONS,
    KeyedFolder,
    partition_by_hash,
    partition_by_hours,
)
from quotelake.streaming.runner import start_foreach_batch

OUTCOMES_SCHEMA = build_schema(
    task_id=TEXT,
    outcome=TEXT,
    attempts=LONG,
    started_at=TIMESTAMP,
    last_report_at=TIMESTAMP,
    fail_reason=TEXT,
)

_HOURS_PER_WEEK = 7 * 24
_LATEST_REPORT_SCHEMAS = {
    status.value: build_schema(end_time=TIMESTAMP, message_id=LONG, fail_reason=TEXT)
    for status in Status
}


def open_status_table(
    spark: SparkSession, path: str, num_partitions: int = NUM_HASH_PARTITIONS
) -> KeyedFolder:
    """Open the status table, which has one row per job.

    Each row holds the ``OUTCOMES_SCHEMA`` columns, the latest report per status and the ids of the RUNNING reports.
    """
    return KeyedFolder(
        spark,
        path,
        build_schema(OUTCOMES_SCHEMA, starts=ArrayType(LONG), **_LATEST_REPORT_SCHEMAS),
        partition_by_hash("task_id", num_partitions),
    )


def open_dead_letter_store(spark: SparkSession, path: str) -> KeyedFolder:
    """Open the dead-letter store, which keeps deduplicated messages that are not valid reports for manual review."""
    return KeyedFolder(
        spark,
        path,
        JOB_REPORTS_SCHEMA,
        partition_by_hours(to_epoch_hour("received_at"), _HOURS_PER_WEEK),
    )


def start_job_outcomes(
    messages: DataFrame,
    status: KeyedFolder,
    dead_letters: KeyedFolder,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse each message once, upserting valid reports into the status table and dead-lettering the rest."""
    running_ids = F.collect_set(
        F.when(F.col("status") == Status.RUNNING.value, F.col("message_id"))
    ).alias("starts")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = materialize(
            parse_reports(batch_df).withColumn(
                "body", F.expr("if(is_report, NULL, body)")
            ),
            "reports",
        )
        dead_letters.merge(
            parsed_df.filter("NOT is_report").select(*JOB_REPORTS_SCHEMA.names),
            DataFrame.distinct,
        )
        status.merge(latest_reports(parsed_df, running_ids), _aggregate_job_status)

    return start_foreach_batch(messages, process_batch, checkpoint_path, interval)


def _aggregate_job_status(rows: DataFrame) -> DataFrame:
    running_ids = F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")
    jobs_df = rows.groupBy("task_id").agg(
        running_ids,
        *(
            F.max(name).alias(name)
            for name in ("last_report_at", *_LATEST_REPORT_SCHEMAS)
        )
    )
    return with_outcome(jobs_df).withColumn("attempts", F.size("starts").cast(LONG))
