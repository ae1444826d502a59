"""Join launch requests with their job outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import parse_int
from quotelake.functions.clock import MICROS_PER_SECOND
from quotelake.functions.labels import matching_condition_names
from quotelake.monitoring.outcomes import FAILURE_STATUSES, job_outcomes, parse_reports
from quotelake.operators.latest import latest_per_key
from quotelake.operators.ranks import count_rows_where, median, rank_values
from quotelake.plans.launcher import CLEAN_JOB, JOB_TYPES, RAW_JOB, UUID_PATTERN
from quotelake.plans.status import Status

NOT_STARTED = "NOT_STARTED"
DEFAULT_CORES = 4


def unfinished_outputs(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the outputs to rerun because their latest launch failed, is still running or never reported a status."""
    launches = requests.filter("output_path IS NOT NULL").select(
        "output_path", "request_id", "job_id", "job_type", "submitted_at"
    )
    latest_launches = latest_per_key(
        launches,
        ["output_path"],
        F.struct("submitted_at", "request_id"),
        launches=F.count("*"),
    )
    return (
        latest_launches.join(_outcomes(messages), "job_id", "left")
        .fillna({"outcome": NOT_STARTED})
        .filter(F.col("outcome") != Status.COMPLETED.value)
        .select(
            "output_path", "request_id", "job_id", "job_type", "outcome", "launches"
        )
    )


def run_statistics(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return completed and failed job counts and the median successful run time per job type and core count."""
    cores = F.when(
        parse_int("spark_ram").isNotNull(), F.floor(parse_int("spark_cpu") / 1024)
    )
    requests_with_cores = requests.select(
        "job_id",
        "request_id",
        "job_type",
        F.coalesce(cores, F.lit(DEFAULT_CORES)).cast("int").alias("cores"),
    )
    is_completed = F.col("outcome") == Status.COMPLETED.value
    duration_seconds = (
        F.unix_micros("completed_at") - F.unix_micros("started_at")
    ) / MICROS_PER_SECOND
    jobs = latest_per_key(requests_with_cores, ["job_id"], "request_id").join(
        _outcomes(messages), "job_id"
    )
    runs = jobs.select(
        "job_type",
        "cores",
        "outcome",
        F.when(is_completed, duration_seconds).alias("seconds"),
    )
    return (
        rank_values(runs, ["job_type", "cores"], "seconds")
        .groupBy("job_type", "cores")
        .agg(
            F.sum("copies").alias("jobs"),
            count_rows_where(is_completed).alias("completed"),
            count_rows_where(_has_failed()).alias("failed"),
            median(F.col("seconds")).alias("median_seconds"),
        )
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that the entry point rejects, listing their invalid arguments in ``faults``.

    These never report a status and would fail again on retry, so they must be corrected first.
    """
    invalid_conditions = {
        "job_type": f"(job_type IN {JOB_TYPES}) IS NOT TRUE",
        "job_id": rf"(job_id RLIKE r'^{UUID_PATTERN}\z') IS NOT TRUE",
        "input_path": f"job_type IN {RAW_JOB, CLEAN_JOB} AND coalesce(input_path, '') = ''",
        "output_path": "coalesce(output_path, '') = ''",
        "reply_queue": "coalesce(reply_queue, '') = ''",
    }
    validation_results = requests.select(
        "request_id",
        "job_id",
        "job_type",
        "submitted_at",
        matching_condition_names(invalid_conditions).alias("faults"),
    )
    return validation_results.filter("size(faults) > 0")


def failure_causes(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Count failed jobs by job type, outcome and reason, with first and last seen timestamps.

    Numbers are masked so that reasons differing only in numeric values are grouped together.
    """
    job_types = requests.groupBy("job_id").agg(
        F.max_by("job_type", "request_id").alias("job_type")
    )
    return (
        _outcomes(messages)
        .filter(_has_failed())
        .join(job_types, "job_id", "left")
        .groupBy(
            "job_type",
            "outcome",
            F.regexp_replace("fail_reason", "[0-9]+", "#").alias("reason"),
        )
        .agg(
            F.count("*").alias("jobs"),
            F.min("last_report_at").alias("first_seen"),
            F.max("last_report_at").alias("last_seen"),
        )
    )


def _has_failed() -> Column:
    return F.col("outcome").isin([status.value for status in FAILURE_STATUSES])


def _outcomes(messages: DataFrame) -> DataFrame:
    return job_outcomes(parse_reports(messages)).withColumnRenamed("task_id", "job_id")
