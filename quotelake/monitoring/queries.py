"""Entry points that run job monitoring queries on the exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.monitoring.runs import (
    failure_causes,
    rejected_requests,
    run_statistics,
    unfinished_outputs,
)
from quotelake.sources.exports import read_export, read_exports


def outputs_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outputs whose latest launch did not complete."""
    return unfinished_outputs(
        *read_exports(spark, data_dir, "job_requests", "job_reports")
    )


def job_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and run times per job type and core count."""
    return run_statistics(*read_exports(spark, data_dir, "job_requests", "job_reports"))


def rejected_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch requests that fail validation, with the names of their invalid arguments."""
    return rejected_requests(read_export(spark, data_dir, "job_requests"))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed jobs by job type and failure reason."""
    return failure_causes(*read_exports(spark, data_dir, "job_requests", "job_reports"))
