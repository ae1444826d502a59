"""Tests for streaming queries with out-of-order data and batch replay after a simulated crash."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotelake.operators.sql import CLEAN_LAYER
from quotelake.plans.jobs import run_raw_job
from quotelake.schemas import (
    CURATED_DOCUMENT_SCHEMA,
    JOB_REPORTS_SCHEMA,
    ORDERED_RAW_SCHEMA,
    RAW_SCHEMA,
    RAW_QUOTES_SCHEMA,
)
from quotelake.sources.exports import read_export
from quotelake.sources.files import read_folder
from quotelake.streaming import activity, alerts, layers, outcomes, sql
from quotelake.streaming.runner import read_stream
from tests import builders
from tests.builders import HEADER, timestamp_at
from tests.compare import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    run_sql,
    parse_utc,
)


def run_with_crash_recovery(start_query, checkpoint_dir):
    """Process the available data, delete the last batch's commit, and restart the query to replay it."""
    start_query().awaitTermination()
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for path in (checkpoint_dir / "commits").iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()
    start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that feeds batches to a stream one at a time and simulates a crash after the last."""

    def feed_batches(batches, start_stream, *sinks):
        def start_query():
            stream = read_stream(spark, f"{tmp_path}/inbox", batches[0].schema)
            return start_stream(stream, *sinks, f"{tmp_path}/checkpoint")

        for batch in batches:
            batch.write.parquet(f"{tmp_path}/inbox", "append")
            if batch is batches[-1]:
                run_with_crash_recovery(start_query, tmp_path / "checkpoint")
            else:
                start_query().awaitTermination()

    return feed_batches


def make_out_of_order_batches(df):
    """Split rows into two overlapping batches by hashing the first column, independent of ID order."""
    bucket = F.pmod(F.xxhash64(df.columns[0]), F.lit(10))
    return [df.filter(bucket < 6), df.filter(bucket >= 4)]


def test_raw_stream_ingests_files_once_despite_downtime_or_epoch_mtime(spark, tmp_path):
    def start_query():
        paths = (
            f"{tmp_path}/{name}"
            for name in ("landing", "raw", "rejected", "checkpoint")
        )
        return layers.start_raw_stream(spark, *paths)

    folder = tmp_path / "landing" / "drop_date=2025-03-03" / "drop_hour=07"
    folder.mkdir(parents=True)
    start_query().awaitTermination()
    for batch in (
        {"a.csv": HEADER, "b.csv.tmp": HEADER},
        {"b [1].csv": HEADER, "c.csv": HEADER.upper()},
    ):
        for name, header in batch.items():
            (folder / name).write_text(f"{header}\n{name}\n")
            if name == "b [1].csv":
                os.utime(folder / name, (0, 0))
        run_with_crash_recovery(start_query, tmp_path / "checkpoint")
    ingested = read_folder(spark, f"{tmp_path}/raw", RAW_SCHEMA)
    assert collect_rows(ingested.select("date", "drop_hour")) == [
        ("a.csv", "07"),
        ("b [1].csv", "07"),
    ]
    assert [
        row.source_file[-5:]
        for row in spark.read.parquet(f"{tmp_path}/rejected").collect()
    ] == ["c.csv"]


def test_stale_record_does_not_restore_cancelled_document(spark, tmp_path, feed):
    collection = layers.open_live_collection(spark, f"{tmp_path}/documents")
    other_day = {"date": "2025-03-04"}
    batches = [
        builders.raw_quotes(spark, {"record_id": 1}, other_day | {"record_id": 2}),
        builders.raw_quotes(spark, {"record_id": 9, "volume_contracts": "0"}),
        builders.raw_quotes(
            spark,
            {"record_id": 5},
            other_day | {"record_id": 6, "volume_contracts": "3"},
        ),
    ]
    feed(batches, layers.start_curated_stream, collection)
    assert collect_rows(
        layers.read_live_documents(collection).select("date", "volume_contracts")
    ) == [(builders.NEXT_DAY, "3")]


def test_upsert_preserves_unrelated_documents_notes_and_other_hours(
    spark, tmp_path, feed
):
    collection = layers.open_live_collection(
        spark, f"{tmp_path}/documents", hours_per_part=1
    )
    stored = [
        {"hour": 7, "symbol": "OLD"},
        {"hour": 7, "symbol": "A", "desk_note": "mine"},
        {"hour": 8, "symbol": "A"},
    ]
    collection.merge(
        builders.make_df(spark, CURATED_DOCUMENT_SCHEMA, stored, date=builders.DAY),
        lambda df: df,
    )
    feed(
        [builders.raw_quotes(spark, {}, {"symbol": "NEW"})],
        layers.start_curated_stream,
        collection,
    )
    documents = layers.read_live_documents(collection).select(
        "hour", "symbol", "volume_contracts", "desk_note"
    )
    unchanged_rows = [(7, "OLD", None, None), (8, "A", None, None)]
    assert collect_rows(documents) == [
        (7, "A", "1", "mine"),
        (7, "NEW", "1", None),
        *unchanged_rows,
    ]
    assert (
        sum(
            '"hour":8' in path.read_text()
            for path in list_data_files(tmp_path / "documents")
        )
        == 1
    )


def test_curated_stream_requires_record_ids_in_raw_job_output(spark, tmp_path):
    for name, mtime, volumes in (("a.csv", 2000, "34"), ("b.csv", 1000, "9")):
        (tmp_path / name).write_text(
            "\n".join(
                [HEADER, *(f"2025-03-03,7,A,,,,,,,,{volume}" for volume in volumes)]
            )
        )
        os.utime(tmp_path / name, (mtime, mtime))
    collection = layers.open_live_collection(spark, f"{tmp_path}/documents")

    def ingest_and_curate(name, number_rows):
        run_raw_job(
            spark,
            None,
            f"{tmp_path}/*.csv",
            f"{tmp_path}/{name}",
            number_rows=number_rows,
        )
        raw = read_stream(spark, f"{tmp_path}/{name}", ORDERED_RAW_SCHEMA)
        layers.start_curated_stream(
            raw, collection, f"{tmp_path}/{name}-checkpoint"
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="no record_id"):
        ingest_and_curate("plain", number_rows=False)
    ingest_and_curate("numbered", number_rows=True)
    assert collect_rows(
        layers.read_live_documents(collection).select("volume_contracts")
    ) == [("4",)]


def test_hourly_volume_applies_restatements_until_window_closes(spark, tmp_path, feed):
    totals = activity.open_hourly_store(
        spark, f"{tmp_path}/totals", activity.HOURLY_VOLUME_SCHEMA
    )
    restated = {
        "record_id": 5,
        "underlying": "U",
        "volume_contracts": "2.5",
        "landed_at": timestamp_at(32),
    }
    late_record = restated | {
        "record_id": 6,
        "volume_contracts": "9",
        "landed_at": timestamp_at(32.001),
    }
    batches = [
        builders.raw_quotes(spark, {"underlying": "mistyped"}),
        builders.raw_quotes(spark, restated, late_record),
    ]
    feed(batches, activity.start_hourly_volume, totals, f"{tmp_path}/late")
    assert collect_rows(totals.read()) == [
        (parse_utc("2025-03-03 07:00"), "U", 1, 1, Decimal("2.5"), 0)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/late").select("record_id")) == [
        (6,)
    ]


def test_late_trade_merges_sessions_across_midnight(spark, tmp_path, feed):
    sessions = activity.open_session_store(spark, f"{tmp_path}/sessions")
    trades = [
        {"date": "2025-03-01"},
        {"hour": "22", "volume_contracts": "8"},
        {"date": "2025-03-04", "hour": "2"},
    ]
    batches = [
        builders.raw_quotes(spark, *trades),
        builders.raw_quotes(spark, {"date": "2025-03-04", "hour": "0"}),
    ]
    feed(batches, activity.start_trading_sessions, sessions)
    assert collect_rows(activity.summarize_sessions(sessions.read())) == [
        ("A", parse_utc("2025-03-01 07:00"), parse_utc("2025-03-01 08:00"), 1, 1),
        ("A", parse_utc("2025-03-03 22:00"), parse_utc("2025-03-04 03:00"), 3, 8),
    ]


def test_sessions_are_independent_of_arrival_order(spark, tmp_path, data_dir, feed):
    sessions = activity.open_session_store(spark, f"{tmp_path}/sessions")
    feed(
        make_out_of_order_batches(read_export(spark, data_dir, "raw_quotes")),
        activity.start_trading_sessions,
        sessions,
    )
    assert_same_rows(
        activity.summarize_sessions(sessions.read()),
        run_sql(sql.TRADING_SESSIONS, data_dir),
    )


def test_alert_is_emitted_once_and_state_persists_across_restarts(
    spark, tmp_path, feed
):
    marks = [
        ("7", "0.5"),
        ("7", "5"),
        ("6", "5"),
        ("8", "NaN"),
        ("8", "0.75"),
        ("9", "0.51"),
    ]
    raw = builders.raw_quotes(
        spark, *({"hour": hour, "mark_iv": iv} for hour, iv in marks)
    )
    feed(
        [raw.filter("record_id = 1"), raw],
        alerts.start_volatility_alerts,
        f"{tmp_path}/alerts",
    )
    emitted_alerts = read_folder(spark, f"{tmp_path}/alerts", alerts.ALERTS_SCHEMA)
    assert collect_rows(emitted_alerts) == [
        (5, "A", parse_utc("2025-03-03 08:00"), 0.5, 0.75)
    ]


def test_each_batch_checkpoints_latest_marks_and_ignores_restatements(
    spark, tmp_path, feed
):
    marks = [("A", "7", "0.5"), ("B", "7", "2"), ("A", "7", "5"), ("A", "8", "0.75")]
    raw = builders.raw_quotes(
        spark,
        *(
            {"symbol": symbol, "hour": hour, "mark_iv": iv}
            for symbol, hour, iv in marks
        ),
    )
    batches = [
        raw.filter(f"record_id {condition}") for condition in ("< 3", "= 3", "= 4")
    ]
    feed(batches, alerts.start_volatility_alerts, f"{tmp_path}/alerts")
    emitted_alerts = read_folder(spark, f"{tmp_path}/alerts", alerts.ALERTS_SCHEMA)
    assert collect_rows(emitted_alerts) == [
        (4, "A", parse_utc("2025-03-03 08:00"), 0.5, 0.75)
    ]
    state = spark.read.parquet(f"{tmp_path}/checkpoint/marks/batch_id=2")
    assert dict(state.select("symbol", "mark_iv").collect()) == {"A": 0.75, "B": 2}


@pytest.mark.parametrize("ahead", ["raw_quotes", "index_ticks"])
def test_quote_range_join_handles_either_stream_arriving_first(
    spark, tmp_path, awkward_dir, ahead
):
    ranges = activity.open_hourly_store(
        spark, f"{tmp_path}/ranges", activity.QUOTE_RANGES_SCHEMA
    )
    tables = {
        name: read_export(spark, awkward_dir, name)
        for name in ("raw_quotes", "index_ticks")
    }
    for name in tables:
        (tmp_path / name).mkdir()
    for name in sorted(tables, key=lambda name: name != ahead):
        tables[name].write.parquet(f"{tmp_path}/{name}", "append")
        streams = (
            read_stream(spark, f"{tmp_path}/{name}", table.schema)
            for name, table in tables.items()
        )
        activity.start_quote_range_stream(
            *streams, ranges, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert_same_rows(
        ranges.read().drop("underlying"),
        run_sql(sql.QUOTES_WITH_TICK_RANGES, awkward_dir),
    )


@pytest.fixture
def job_stores(spark, tmp_path):
    return outcomes.open_status_table(
        spark, f"{tmp_path}/status"
    ), outcomes.open_dead_letter_store(spark, f"{tmp_path}/dead")


def test_status_table_has_one_row_per_job_regardless_of_message_order(
    spark, awkward_dir, feed, job_stores
):
    feed(
        make_out_of_order_batches(read_export(spark, awkward_dir, "job_reports")),
        outcomes.start_job_outcomes,
        *job_stores,
    )
    stored = spark.read.parquet(*job_stores[0].read().inputFiles()).select(
        *outcomes.OUTCOMES_SCHEMA.names
    )
    assert_same_rows(stored, run_sql(sql.FINAL_JOB_OUTCOMES, awkward_dir))


def test_invalid_reports_are_dead_lettered_once(spark, feed, job_stores):
    # The invalid messages are synthetic.
    report = {
        "taskId": "job",
        "status": "RUNNING",
        "endTime": "2025-03-03T00:00:00.000000",
    }
    overrides = [{}, {"taskId": None}, {"status": "running"}, {"endTime": "2025-03-03"}]
    bodies = [*(json.dumps(report | override) for override in overrides), "ping"]
    messages = builders.make_df(
        spark,
        JOB_REPORTS_SCHEMA,
        [{"body": body} for body in bodies],
        received_at=timestamp_at(0),
    )
    feed([messages, messages.limit(5)], outcomes.start_job_outcomes, *job_stores)
    assert collect_rows(job_stores[1].read().select("message_id")) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    collection = layers.open_live_collection(spark, f"{tmp_path}/documents")
    (tmp_path / "inbox").mkdir()
    raw = read_stream(spark, f"{tmp_path}/inbox", RAW_QUOTES_SCHEMA, max_files=100)
    query = layers.start_curated_stream(
        raw, collection, f"{tmp_path}/checkpoint", "100 milliseconds"
    )
    try:
        for count, symbol in enumerate("AB", start=1):
            builders.raw_quotes(spark, {"symbol": symbol}).write.parquet(
                f"{tmp_path}/inbox", "append"
            )
            query.processAllAvailable()
            assert layers.read_live_documents(collection).count() == count
    finally:
        query.stop()
