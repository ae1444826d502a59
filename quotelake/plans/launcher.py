"""Single entry point for all layer jobs: validate the request, run the job and report its status."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotelake.errors import EmptyOutputError, InvalidRequestError
from quotelake.plans.jobs import run_clean_job, run_curated_job, run_raw_job
from quotelake.plans.status import Status, send_message, status_message
from quotelake.schemas import STANDARD_HEADER
from quotelake.sources.files import FILE_FORMATS
from quotelake.stores.collections import Collection
from quotelake.stores.tables import Table

# Job type names as passed by schedulers (case-sensitive).
RAW_JOB, CLEAN_JOB, CURATED_JOB = JOB_TYPES = (
    "rawDataIngest",
    "cleanDataIngest",
    "curatedDataIngest",
)

UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class JobRequest:
    """Parameters for a single job run.

    The raw job requires ``input_path``, the clean job ``input_path`` and ``table``, and the curated job ``table`` and
    ``collection``. ``reply_to`` is a directory or a queue URL. With ``require_output``, empty output fails the job.
    See the functions in ``plans.jobs`` for the remaining options.
    """

    job_id: str
    job_type: str
    output_path: str
    reply_to: str
    base_path: str | None = None
    input_path: str | None = None
    table: Table | None = None
    collection: Collection | None = None
    file_format: str = "CSV"
    pattern: str | None = None
    header: Sequence[str] | None = STANDARD_HEADER
    rejected_path: str | None = None
    multi_line: bool = True
    number_rows: bool = False
    fractional: bool = False
    single_file: bool = False
    require_files: bool = False
    require_output: bool = False

    def check(self) -> None:
        """Raise ``InvalidRequestError`` if the request cannot run or lacks a UUID to identify its status messages."""
        if self.job_type not in JOB_TYPES:
            raise InvalidRequestError(
                f"Unknown job type {self.job_type!r}; use one of {', '.join(JOB_TYPES)}"
            )
        if not re.fullmatch(UUID_PATTERN, self.job_id or ""):
            raise InvalidRequestError(f"The job id {self.job_id!r} is not a UUID")
        if self.file_format not in FILE_FORMATS:
            raise InvalidRequestError(f"Unknown file format {self.file_format!r}")
        required = {
            RAW_JOB: ["input_path"],
            CLEAN_JOB: ["input_path", "table"],
            CURATED_JOB: ["table", "collection"],
        }
        if missing := [
            name
            for name in ("output_path", "reply_to", *required[self.job_type])
            if not getattr(self, name)
        ]:
            raise InvalidRequestError(f"{self.job_type} needs {', '.join(missing)}")


def launch(spark: SparkSession, request: JobRequest) -> int:
    """Run the requested job and return the number of rows written.

    An invalid request raises before any status is sent. Otherwise the job reports ``RUNNING`` first and ``COMPLETED``
    last. On failure, it reports a failure status in between and re-raises the error.
    """
    request.check()

    def report_status(status: Status, error: BaseException | None = None) -> None:
        log.info("Job %s (%s) reports %s", request.job_id, request.job_type, status)
        send_message(
            spark, request.reply_to, status_message(request.job_id, status, error)
        )

    report_status(Status.RUNNING)
    try:
        return _run(spark, request)
    except BaseException as error:
        report_status(
            (
                Status.FAILED_OUTPUT_EMPTY
                if isinstance(error, EmptyOutputError)
                else Status.FAILED
            ),
            error,
        )
        raise
    finally:
        report_status(Status.COMPLETED)


def _run(spark: SparkSession, request: JobRequest) -> int:
    paths = request.base_path, request.input_path, request.output_path
    write_options = {
        "single_file": request.single_file,
        "require_output": request.require_output,
    }
    if request.job_type == RAW_JOB:
        return run_raw_job(
            spark,
            *paths,
            file_format=request.file_format,
            pattern=request.pattern,
            header=request.header,
            rejected_path=request.rejected_path,
            multi_line=request.multi_line,
            number_rows=request.number_rows,
            require_files=request.require_files,
            **write_options,
        )
    if request.job_type == CLEAN_JOB:
        return run_clean_job(
            spark,
            *paths,
            request.table,
            number_rows=request.number_rows,
            **write_options,
        )
    curated_args = request.table, request.output_path, request.collection
    return run_curated_job(
        *curated_args, fractional=request.fractional, **write_options
    )
