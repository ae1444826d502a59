"""Test report queries on small inputs against hand-calculated results. The job messages are synthetic."""

import json
import math
import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from quotelake.analytics import queries as analytics
from quotelake.maintenance import queries as maintenance
from quotelake.monitoring import queries as monitoring
from quotelake.quality import queries as quality
from quotelake.schemas import JOB_REPORTS_SCHEMA, JOB_REQUESTS_SCHEMA
from quotelake.session import scoped_settings
from quotelake.sources.exports import export_path
from tests import builders
from tests.builders import NAN, timestamp_at, date_hour_at
from tests.compare import collect_rows, parse_utc


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the selected columns."""

    def run_query(query, columns, **tables):
        for name, df in tables.items():
            pq.write_table(df.toArrow(), export_path(str(tmp_path), name))
        return collect_rows(query(spark, str(tmp_path)).select(*columns.split()))

    return run_query


def make_option_chain(spark, fields, quotes):
    """Build listings and one hour of quotes from symbols of the form ``type-strike[-days_to_expiry]``, e.g. ``C-100-10``."""
    listings = []
    for symbol in quotes:
        option_type, strike, days, *_ = f"{symbol}-10".split("-")
        terms = {
            "type": option_type,
            "strike": Decimal(strike),
            "expires_at": timestamp_at(8 + 24 * int(days)),
        }
        listings.append({"symbol": symbol, **terms})
    rows = (
        {"symbol": symbol, **dict(zip(fields, values, strict=True))}
        for symbol, values in quotes.items()
    )
    return {
        "quote_history": builders.make_history(spark, *rows),
        "option_listings": builders.make_listings(spark, *listings),
    }


def make_job_messages(spark, requests, reports=()):
    """Build the job request and report tables. Each report is a ``(job_id, status, second[, reason])`` tuple."""
    fields = ("taskId", "status", "endTime", "taskFailReason")
    payloads = [
        (job_id, status, f"2025-03-03T00:00:{second:09.6f}", *reason)
        for job_id, status, second, *reason in reports
    ]
    messages = [
        {"body": json.dumps(dict(zip(fields, values, strict=False)))}
        for values in payloads
    ]
    return {
        "job_requests": builders.make_df(
            spark,
            JOB_REQUESTS_SCHEMA,
            requests,
            job_type="rawDataIngest",
            submitted_at=timestamp_at(0),
        ),
        "job_reports": builders.make_df(
            spark, JOB_REPORTS_SCHEMA, messages, received_at=timestamp_at(1)
        ),
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("interests", "expected"),
    [
        # At strikes 90, 100 and 110 the payouts are 3 * 10 + 4 * 20 = 110, 5 * 10 + 4 * 10 = 90 and 5 * 20 = 100.
        ({"C-90": 5, "P-100": 2.5, "P-110": 4, "C-120": 0.4}, (100, 90, 3)),
        ({"C-90": 1e30, "P-110": 1e30}, (90, 2e31, 2)),
        # The two very large positions pay the same total at every strike, so a single put breaks the tie.
        ({"C-90": 3e38, "P-100": 1, "P-110": 3e38}, (100, 6e39, 3)),
    ],
    ids=["plain", "tie", "giants"],
)
def test_max_pain(spark, run, interests, expected, ansi):
    tables = make_option_chain(
        spark,
        ["openinterest_contracts"],
        {symbol: [float(size)] for symbol, size in interests.items()},
    )
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        [actual] = run(analytics.max_pain, "pain_strike payout strikes", **tables)
    assert tuple(map(float, actual)) == pytest.approx(expected)


def test_delta_skew(spark, run):
    quotes = {
        "C-90": (0.75, 9.0),
        "C-100": (0.5, 0.25),
        "C-110": (0.125, 0.625),
        "P-90": (-0.25, 0.75),
    }
    [actual] = run(
        analytics.delta_skew,
        "call_iv put_iv skew_ratio",
        **make_option_chain(spark, ["delta", "mark_iv"], quotes),
    )
    # A delta of 0.25 lies a third of the way from 0.125 to 0.5.
    assert actual == pytest.approx((0.625 - 0.375 / 3, 0.75, 1.5))


def test_atm_term_structure(spark, run):
    quotes = {
        "C-100-10": (0.625, 0.5),
        "C-110-10": (0.375, 9.0),
        "C-100-50": (0.5, 1.0),
        "P-100-50": (0.5, 9.0),
    }
    tables = make_option_chain(spark, ["delta", "mark_iv"], quotes)
    # The 30-day tenor interpolates halfway between the total variances 0.25 * 10 and 1 * 50.
    expected = [
        (7, 0.5, True),
        (30, pytest.approx(math.sqrt(26.25 / 30)), False),
        (90, 1.0, True),
    ]
    assert (
        run(analytics.atm_term_structure, "tenor_days atm_iv extrapolated", **tables)
        == expected
    )


def test_strike_arbitrage(spark, run):
    calls = {
        "C-80": (0.0, 0.0),
        "C-90": (3.0, 4.0),
        "C-100": (4.0, 4.0),
        "C-110": (4.5, 6.0),
    }
    tables = make_option_chain(
        spark,
        ["best_bid_price", "best_ask_price"],
        calls | {"P-90": (3.0, 3.5), "P-100": (0.5, 1.0)},
    )
    expected = [("C-110", "C-100", 0.5), ("P-90", "P-100", 2.0)]
    assert (
        run(analytics.strike_arbitrage, "symbol buy_symbol profit", **tables)
        == expected
    )


def test_put_call_parity(spark, run):
    pairs = {
        "C-90": (12.0, 14.0),
        "P-90": (1.0, 3.0),
        "C-100": (6.0, 7.0),
        "P-100": (4.0, 5.0),
    }
    tables = make_option_chain(
        spark,
        ["best_bid_price", "best_ask_price"],
        pairs | {"C-110": (2.0, 1.0), "P-110": (9.0, 10.0)},
    )
    # The first pair implies a forward of 101 (bid 99, ask 103), and the second 102 (bid 101, ask 103).
    assert run(
        analytics.put_call_parity, "pairs forward forward_bid forward_ask", **tables
    ) == [(2, 101.5, 101, 103)]


def test_fill_hourly_grid(spark, run):
    history = builders.make_history(
        spark,
        date_hour_at(0) | {"mark_iv": 0.5},
        date_hour_at(2) | {"mark_iv": NAN},
        date_hour_at(30),
    )
    expected = [
        (hour, hour in (0, 2, 30), 0.5 if hour <= 24 else None)
        for hour in (*range(27), 30)
    ]
    actual = run(
        analytics.fill_hourly_grid, "hour_start quoted mark_iv", quote_history=history
    )
    assert actual == [
        (timestamp_at(hour).replace(tzinfo=None), *values) for hour, *values in expected
    ]


def test_rolling_contract_activity(spark, run):
    fields = ("volume_contracts", "volume_usdt", "openinterest_contracts")
    quotes = {0: ("2", "20", 5.0), 23: ("6", "100", 7.0), 24: ("1", "n/a", 9.0)}
    rows = (
        date_hour_at(hour) | dict(zip(fields, values, strict=True))
        for hour, values in quotes.items()
    )
    history = builders.make_history(spark, *rows)
    columns = "quotes_24h volume_24h vwap_24h interest_change_24h"
    expected = [
        (1, 2, 10.0, None),
        (2, 7, pytest.approx(100 / 6), 4.0),
        (2, 8, 15.0, None),
    ]
    assert (
        run(analytics.rolling_contract_activity, columns, quote_history=history)
        == expected
    )


def test_job_run_statistics(spark, run):
    requests = [
        {"job_id": job_id, "spark_cpu": "2500", "spark_ram": "1"} for job_id in "abc"
    ] + [{"job_id": "d"}]
    reports = [(job_id, "RUNNING", 1) for job_id in "abcd"] + [
        ("a", "COMPLETED", 3.5),
        ("b", "FAILED", 2),
    ]
    reports += [
        ("b", "RUNNING", 10),
        ("b", "COMPLETED", 14.5),
        ("c", "FAILED", 2),
        ("c", "COMPLETED", 3),
    ]
    columns = "cores jobs completed failed median_seconds"
    actual = run(
        monitoring.job_run_statistics,
        columns,
        **make_job_messages(spark, requests, reports),
    )
    assert actual == [(2, 3, 2, 1, (2.5 + 4.5) / 2), (4, 1, 0, 0, None)]


def test_outputs_to_rerun(spark, run):
    output_paths = {
        "a": "mended",
        "b": "mended",
        "c": "broken",
        "d": "silent",
        "e": None,
    }
    requests = [
        {"job_id": job_id, "output_path": path} for job_id, path in output_paths.items()
    ]
    reports = [
        ("a", "FAILED", 1),
        ("b", "COMPLETED", 2),
        ("c", "FAILED", 3),
        ("c", "COMPLETED", 4),
    ]
    actual = run(
        monitoring.outputs_to_rerun,
        "output_path job_id outcome launches",
        **make_job_messages(spark, requests, reports),
    )
    assert actual == [("broken", "c", "FAILED", 1), ("silent", "d", "NOT_STARTED", 1)]


def test_failure_reasons(spark, run):
    reports = [
        ("a", "FAILED", 1, "lost 3"),
        ("b", "FAILED", 5, "lost 17"),
        ("c", "FAILED", 1),
        ("c", "RUNNING", 2),
    ]
    tables = make_job_messages(spark, [{"job_id": job_id} for job_id in "abc"], reports)
    actual = run(monitoring.failure_reasons, "reason jobs last_seen", **tables)
    assert actual == [("lost #", 2, parse_utc("2025-03-03 00:00:05"))]


def test_rejected_launches(spark, run):
    valid_request = {
        "job_id": str(uuid.uuid4()),
        "input_path": "in",
        "output_path": "out",
        "reply_queue": "replies",
    }
    tables = make_job_messages(
        spark,
        [
            valid_request,
            valid_request | {"job_id": "7", "input_path": ""},
            valid_request | {"job_type": "RawDataIngest"},
        ],
    )
    actual = run(monitoring.rejected_launches, "request_id faults", **tables)
    assert actual == [(2, ["job_id", "input_path"]), (3, ["job_type"])]


def test_reconcile_documents(spark, run):
    history = builders.make_history(
        spark, *({"symbol": symbol} for symbol in "ABCDE"), {"volume_contracts": "0"}
    )
    base_quote = {"date": "2025-03-03", "hour": 7, "volume_contracts": "1"}
    overrides = [{"symbol": symbol} for symbol in "ADDE"] + [
        {"symbol": "C", "low": 1, "type": "P"}
    ]
    documents = builders.documents(
        spark, *(json.dumps(base_quote | fields) for fields in overrides)
    )
    columns = "symbol problem documents differing_columns"
    assert run(
        quality.reconcile_documents,
        columns,
        quote_history=history,
        quote_docs=documents,
    ) == [
        ("A", "orphan", 1, []),
        ("B", "missing", 0, []),
        ("C", "different", 1, ["type", "low"]),
        ("D", "doubled", 2, []),
    ]


def test_index_feed_outages(spark, run):
    prices = {0.9: 1.0, 1.0: 1.0, 2.5: 0.0, 3.5: NAN, 4.99: 1.0}
    ticks = builders.make_ticks(
        spark,
        *(
            {"ticked_at": timestamp_at(hour), "price": price}
            for hour, price in prices.items()
        ),
    )
    actual = run(
        quality.index_feed_outages, "gap_start gap_end gap_hours", index_ticks=ticks
    )
    assert actual == [(parse_utc("2025-03-03 02:00"), parse_utc("2025-03-03 04:00"), 2)]


def test_repair_quote_terms(spark, run):
    valid_terms = {"underlying": "U", "type": "C", "strike": "1e2"}
    history = builders.make_history(
        spark,
        valid_terms,
        valid_terms | {"symbol": " a ", "strike": "99"},
        {"symbol": "unlisted"},
    )
    tables = {
        "quote_history": history,
        "option_listings": builders.make_listings(spark, {}),
    }
    actual = run(
        maintenance.repair_quote_terms, "row_id symbol strike repaired", **tables
    )
    assert actual == [(2, "A", "100", ["symbol", "strike"])]
