"""Status messages that let a scheduler track a job."""

import json
import os
import time
import traceback
import uuid
from datetime import UTC, datetime
from enum import StrEnum
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from quotelake import storage

STACK_FRAMES = 10


class Status(StrEnum):
    """Job statuses. ``COMPLETED`` only means that the job has ended, and is also sent after a failure."""

    RUNNING = "RUNNING"
    COMPLETED = "COMPLETED"
    FAILED = "FAILED"
    FAILED_OUTPUT_EMPTY = "FAILED_OUTPUT_EMPTY"


def status_message(
    job_id: str, status: Status, error: BaseException | None = None
) -> str:
    """Build a JSON status message with a UTC timestamp, plus the reason and innermost stack frames of any error."""
    message = {
        "taskId": job_id,
        "status": status,
        "endTime": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%f}",
    }
    if error is not None:
        frames = reversed(
            traceback.extract_tb(error.__traceback__, limit=-STACK_FRAMES)
        )
        trace_lines = (
            f"{frame.name}({os.path.basename(frame.filename)}:{frame.lineno})"
            for frame in frames
        )
        message |= {
            "taskFailReason": str(error) or type(error).__name__,
            "stackTrace": "\n".join(trace_lines),
        }
    return json.dumps(message, indent=2, sort_keys=True)


def send_message(spark: SparkSession, reply_to: str, message: str) -> None:
    """Send a message to Amazon SQS if ``reply_to`` is a queue URL; otherwise write it as a file in that folder."""
    parsed_url = urlsplit(reply_to)
    if parsed_url.scheme in ("http", "https"):
        _queue_client(f"{parsed_url.scheme}://{parsed_url.netloc}").send_message(
            QueueUrl=reply_to, MessageBody=message
        )
    else:
        storage.write_text_atomically(
            spark, reply_to, f"{time.time_ns()}-{uuid.uuid4().hex}.json", message
        )


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages in a reply folder into the schema used by monitoring. The message ID is the filename prefix."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        "try_cast(substring_index(_metadata.file_name, '-', 1) AS BIGINT) AS message_id",
        "_metadata.file_modification_time AS received_at",
        "value AS body",
    )


def _queue_client(endpoint: str):
    try:
        import boto3
    except ImportError as error:
        raise RuntimeError(
            "Replying to a queue needs boto3; install quotelake[sqs] or reply to a folder"
        ) from error
    return boto3.client("sqs", endpoint_url=endpoint)
