"""Derive each job's outcome from its status messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.json_text import extract_fields
from quotelake.operators.conform import add_pushdown_barrier
from quotelake.plans.status import Status

# Jobs report COMPLETED even after a failure, so the most severe status within an attempt takes precedence.
STATUSES_BY_SEVERITY = (
    Status.FAILED,
    Status.FAILED_OUTPUT_EMPTY,
    Status.COMPLETED,
    Status.RUNNING,
)
FAILURE_STATUSES = (Status.FAILED, Status.FAILED_OUTPUT_EMPTY)

_MESSAGE_FIELDS = ("taskId", "status", "endTime", "taskFailReason")
_END_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_reports(messages: DataFrame) -> DataFrame:
    """Add ``task_id``, ``status``, ``end_time`` and ``fail_reason`` from each message's JSON ``body``.

    ``is_report`` is false unless the message has a task ID, a known status and a valid timestamp.
    """
    parsed = add_pushdown_barrier(
        messages.withColumn("_fields", extract_fields("body", _MESSAGE_FIELDS))
    )
    raw_end_time = F.col("_fields.endTime")
    reports = parsed.select(
        *messages.columns,
        F.col("_fields.taskId").alias("task_id"),
        F.col("_fields.status").alias("status"),
        F.when(
            raw_end_time.rlike(_END_TIME_PATTERN), F.concat(raw_end_time, F.lit("Z"))
        )
        .try_cast("timestamp")
        .alias("end_time"),
        F.col("_fields.taskFailReason").alias("fail_reason"),
    )
    is_known_status = (
        F.col("status").isin([status.value for status in Status]).eqNullSafe(True)
    )
    return reports.withColumn(
        "is_report",
        is_known_status & F.expr("task_id IS NOT NULL AND end_time IS NOT NULL"),
    )


def job_outcomes(reports: DataFrame) -> DataFrame:
    """Aggregate parsed reports into one row per ``task_id`` with the ``outcome`` of its latest attempt.

    Only the latest report per status is used, so the result is independent of arrival order and the state per job
    is bounded regardless of message count. ``attempts`` counts every RUNNING message, including duplicates.
    """
    jobs = with_outcome(
        latest_reports(
            reports, F.expr(f"count_if(status = '{Status.RUNNING}') AS attempts")
        )
    )
    return jobs.select(
        "task_id",
        "outcome",
        "attempts",
        "started_at",
        "completed_at",
        "last_report_at",
        "fail_reason",
    )


def latest_reports(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each job's ``extra_aggs``, ``last_report_at`` and latest report per status, in columns named by status."""
    latest_per_status = (
        F.expr(
            f"max(if(status = '{status}', struct(end_time, message_id, fail_reason), NULL)) AS {status}"
        )
        for status in Status
    )
    last_report_at = F.max("end_time").alias("last_report_at")
    return (
        reports.filter("is_report")
        .groupBy("task_id")
        .agg(*extra_aggs, last_report_at, *latest_per_status)
    )


def with_outcome(jobs: DataFrame) -> DataFrame:
    """Add ``outcome``, ``started_at``, ``completed_at`` and ``fail_reason`` to the output of ``latest_reports``."""
    outcome_cases = (
        f"WHEN {status}.end_time >= coalesce({Status.RUNNING}.end_time, {status}.end_time) THEN '{status}'"
        for status in STATUSES_BY_SEVERITY
    )
    reason_cases = (
        f"WHEN '{status}' THEN {status}.fail_reason" for status in FAILURE_STATUSES
    )
    return jobs.withColumn(
        "outcome", F.expr(f"CASE {' '.join(outcome_cases)} END")
    ).selectExpr(
        "*",
        f"{Status.RUNNING}.end_time AS started_at",
        f"{Status.COMPLETED}.end_time AS completed_at",
        f"CASE outcome {' '.join(reason_cases)} END AS fail_reason",
    )


def reported_statuses(reports: DataFrame) -> DataFrame:
    """Return each job's reported ``statuses`` in chronological order, for inspecting individual launches."""
    status_history = F.sort_array(F.collect_set(F.struct("end_time", "status")))
    return (
        reports.filter("is_report")
        .groupBy("task_id")
        .agg(status_history["status"].alias("statuses"))
    )
