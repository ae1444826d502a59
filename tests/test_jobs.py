"""Tests for the layer jobs, the job launcher and the resumable load."""

import json
import sys
import uuid
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest

from quotelake.errors import (
    EmptyInputError,
    EmptyOutputError,
    InvalidRequestError,
    MissingColumnsError,
)
from quotelake.monitoring.outcomes import job_outcomes, parse_reports, reported_statuses
from quotelake.plans import cli
from quotelake.plans.jobs import run_clean_job
from quotelake.plans.launcher import CLEAN_JOB, CURATED_JOB, RAW_JOB, JobRequest, launch
from quotelake.plans.resumable import load_clean_by_day
from quotelake.plans.status import Status, read_messages, send_message, status_message
from quotelake.quality.history import load_audit
from quotelake.storage import Journal
from quotelake.stores.collections import JsonCollection
from tests import builders
from tests.builders import DAY, HEADER, NEXT_DAY, timestamp_at
from tests.compare import list_data_files, collect_rows

JOB_ID = str(uuid.uuid4())
TRADE = "2025-03-03,07,A,U,C,100.125,1,3,1,2,5.00,10"
DELIVERY = f"{HEADER}\n{TRADE}\n{TRADE}\n{TRADE.replace('5.00', '0.50')}\n"


def read_replies(folder):
    return [
        json.loads(path.read_text())
        for path in sorted(folder.glob("replies/[0-9]*.json"))
    ]


@pytest.fixture
def request_for(spark, tmp_path, catalog_table):
    def build_request(**overrides):
        defaults = {
            "job_id": JOB_ID,
            "job_type": CURATED_JOB,
            "output_path": f"{tmp_path}/out",
            "reply_to": f"{tmp_path}/replies",
            "table": catalog_table,
            "collection": JsonCollection(spark, f"{tmp_path}/documents"),
        }
        return JobRequest(**defaults | overrides)

    return build_request


def test_clean_job_fails_on_missing_column_before_writing(
    spark, tmp_path, catalog_table
):
    builders.raw_quotes(spark, {}).drop("theta").write.parquet(f"{tmp_path}/raw")
    with pytest.raises(MissingColumnsError, match="theta"):
        run_clean_job(
            spark, None, f"{tmp_path}/raw", f"{tmp_path}/clean", catalog_table
        )
    assert not (tmp_path / "clean").exists() and not catalog_table.exists()


def test_successful_launch_reports_running_and_completed(
    spark, tmp_path, catalog_table, request_for
):
    catalog_table.append(builders.make_history(spark, {}, {"volume_contracts": "0.5"}))
    assert launch(spark, request_for(fractional=True, single_file=True)) == 2
    assert len(list_data_files(tmp_path / "out")) == 1
    assert [message["status"] for message in read_replies(tmp_path)] == [
        "RUNNING",
        "COMPLETED",
    ]
    for message in read_replies(tmp_path):
        assert (
            set(message) == {"taskId", "status", "endTime"}
            and message["taskId"] == JOB_ID
        )
        sent_at = datetime.strptime(message["endTime"], "%Y-%m-%dT%H:%M:%S.%f").replace(
            tzinfo=UTC
        )
        assert timedelta(0) <= datetime.now(UTC) - sent_at < timedelta(minutes=10)


def test_failed_launch_reports_reason_and_reraises(
    spark, tmp_path, catalog_table, request_for
):
    catalog_table.append(builders.make_history(spark))
    with pytest.raises(EmptyInputError):
        launch(spark, request_for())
    _, failure, _ = messages = read_replies(tmp_path)
    assert [message["status"] for message in messages] == [
        "RUNNING",
        "FAILED",
        "COMPLETED",
    ]
    assert "no rows" in failure["taskFailReason"] and failure["stackTrace"].startswith(
        "require_rows("
    )
    assert not (tmp_path / "out").exists() and not (tmp_path / "documents").exists()


def test_monitoring_parses_status_messages_of_retried_job(
    spark, tmp_path, catalog_table, request_for
):
    def read_reports():
        return parse_reports(read_messages(spark, f"{tmp_path}/replies"))

    with pytest.raises(EmptyInputError):
        launch(spark, request_for())
    assert collect_rows(job_outcomes(read_reports()).select("outcome", "attempts")) == [
        ("FAILED", 1)
    ]
    catalog_table.append(builders.make_history(spark, {}))
    launch(spark, request_for())
    assert collect_rows(job_outcomes(read_reports()).select("outcome", "attempts")) == [
        ("COMPLETED", 2)
    ]
    expected_statuses = ["RUNNING", "FAILED", "COMPLETED", "RUNNING", "COMPLETED"]
    assert collect_rows(reported_statuses(read_reports())) == [
        (JOB_ID, expected_statuses)
    ]


def test_empty_output_fails_only_when_output_is_required(
    spark, tmp_path, catalog_table, request_for
):
    catalog_table.append(builders.make_history(spark, {"volume_contracts": "0"}))
    assert launch(spark, request_for()) == 0
    with pytest.raises(EmptyOutputError):
        launch(spark, request_for(require_output=True))
    assert [message["status"] for message in read_replies(tmp_path)][2:] == [
        "RUNNING",
        "FAILED_OUTPUT_EMPTY",
        "COMPLETED",
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"job_type": "CuratedDataIngest"},
        {"job_id": "not-a-uuid"},
        {"job_id": None},
        {"output_path": ""},
        {"collection": None},
        {"job_type": RAW_JOB},
        {"job_type": RAW_JOB, "input_path": "in", "file_format": "csv"},
        {"job_type": CLEAN_JOB, "input_path": "in", "table": None},
    ],
    ids=str,
)
def test_invalid_request_is_rejected_without_side_effects(
    spark, tmp_path, request_for, fault
):
    with pytest.raises(InvalidRequestError):
        launch(spark, request_for(**fault))
    assert not list(tmp_path.iterdir())


def test_stack_trace_is_truncated_to_ten_frames():
    def recurse(depth):
        return recurse(depth - 1) if depth else 1 / 0

    with pytest.raises(ZeroDivisionError) as exc_info:
        recurse(30)
    assert (
        len(
            json.loads(status_message(JOB_ID, Status.FAILED, exc_info.value))[
                "stackTrace"
            ].splitlines()
        )
        == 10
    )


def test_send_message_uses_sqs_for_queue_url(spark, monkeypatch):
    calls = []

    def fake_client(service, endpoint_url):
        return SimpleNamespace(
            send_message=lambda **message: calls.append(
                (service, endpoint_url, message)
            )
        )

    monkeypatch.setitem(sys.modules, "boto3", SimpleNamespace(client=fake_client))
    # The queue URL is a test placeholder.
    send_message(spark, "https://queue.invalid/1/replies", "{}")
    message = {"QueueUrl": "https://queue.invalid/1/replies", "MessageBody": "{}"}
    assert calls == [("sqs", "https://queue.invalid", message)]


def test_cli_runs_each_job_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text(DELIVERY)
    common_args = [
        "--jobId",
        JOB_ID,
        "--replyTo",
        f"{tmp_path}/replies",
        "--table",
        "command_line_table",
    ]
    common_args += [
        "--tablePath",
        f"{tmp_path}/table",
        "--collectionPath",
        f"{tmp_path}/documents",
    ]
    steps = [
        (RAW_JOB, "*.csv", "raw", 3),
        (CLEAN_JOB, "raw", "clean", 2),
        (CURATED_JOB, "", "curated", 1),
    ]
    for job_type, source, target, expected_count in steps:
        path_args = [
            "--inputPath",
            f"{tmp_path}/{source}",
            "--outputPath",
            f"{tmp_path}/{target}",
        ]
        assert (
            cli.main([*common_args, "--jobType", job_type, "", *path_args])
            == expected_count
        )
    assert len(read_replies(tmp_path)) == 6
    with pytest.raises(SystemExit, match="2"):
        cli.main([*common_args, "--jobType", RAW_JOB, "--outputPath", "out"])


@pytest.mark.parametrize(
    "header", [[], ["--header", "a,b"], ["--header", "any"]], ids=str
)
def test_raw_job_ingests_any_schema_and_preserves_output_on_rejected_input(
    spark, tmp_path, header
):
    (tmp_path / "other.tsv").write_text("a\tb\n1\t2\n")
    flags = [
        "--jobId",
        JOB_ID,
        "--jobType",
        RAW_JOB,
        "--format",
        "TSV",
        "--oneLineRecords",
    ]
    paths = {
        "--inputPath": "*.tsv",
        "--outputPath": "raw",
        "--rejectedPath": "bad",
        "--replyTo": "replies",
    }
    for flag, name in paths.items():
        flags += [flag, f"{tmp_path}/{name}"]
    assert cli.main([*flags, *header]) == 1
    with pytest.raises(EmptyInputError, match="expected header"):
        cli.main([*flags, "--header", "standard"])
    assert [message["status"] for message in read_replies(tmp_path)][2:] == [
        "RUNNING",
        "FAILED",
        "COMPLETED",
    ]
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 1
    assert collect_rows(spark.read.parquet(f"{tmp_path}/raw")) == [("1", "2")]


@pytest.fixture
def two_days(spark):
    landing_times = [
        timestamp_at(0),
        timestamp_at(23.9999),
        timestamp_at(24),
        timestamp_at(30),
    ]
    return builders.raw_quotes(
        spark,
        *({"landed_at": landed_at} for landed_at in landing_times),
        {"symbol": None},
    )


def assert_loaded_once(spark, folder, table):
    expected = [(DAY, None), (DAY, "A"), (NEXT_DAY, "A")]
    assert collect_rows(table.read().select("load_date", "symbol")) == expected
    assert (
        collect_rows(spark.read.parquet(str(folder)).select("load_date", "symbol"))
        == expected
    )


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_interrupted_load_resumes_without_repeating_completed_writes(
    spark, tmp_path, catalog_table, two_days, writes
):
    folder = tmp_path / "clean"
    assert (
        load_clean_by_day(two_days, str(folder), catalog_table, max_writes=writes)
        == 4 - writes
    )
    files_before_resume = list_data_files(folder)
    assert load_clean_by_day(two_days, str(folder), catalog_table) == 0
    files_after_resume = list_data_files(folder)
    load_clean_by_day(two_days, str(folder), catalog_table)
    assert files_before_resume <= files_after_resume == list_data_files(folder)
    assert_loaded_once(spark, folder, catalog_table)
