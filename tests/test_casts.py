"""Test string casts and the transformations that depend on them."""

import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.errors import MissingColumnsError
from quotelake.functions.casts import cast_column
from quotelake.functions.clock import (
    first_hour_ending_at_or_after,
    to_epoch_hour,
    not_in_dates,
    in_dates,
    utc_date,
)
from quotelake.operators.conform import conform_to_schema
from quotelake.operators.layers import clean_quotes, curate_quotes
from quotelake.schemas import (
    AMOUNT,
    CLEAN_SCHEMA,
    CURATED_SCHEMA,
    DATE,
    FLOAT,
    INT,
    build_schema,
)
from quotelake.session import scoped_settings, create_small_dataframe
from tests import builders
from tests.compare import collect_rows

JAN_5 = datetime.date(2024, 1, 5)

CAST_CASES = {
    DATE: {
        "2024-1-5": JAN_5,
        " 2024-01-05\t": JAN_5,
        "2024-01-05 13:00:00": JAN_5,
        "2024-01-05T23:59:59-11:00": JAN_5,
        "2024-01": JAN_5.replace(day=1),
        "2024": JAN_5.replace(day=1),
        **dict.fromkeys(
            [
                "2024-02-30",
                "05/01/2024",
                "20240105",
                "202401",
                "-2024",
                "2024-01 13:00",
                "",
            ]
        ),
    },
    INT: {
        "07": 7,
        " 7\n": 7,
        "7.9": 7,
        "-7.9": -7,
        "2147483647.9": 2147483647,
        **dict.fromkeys(["1e1", "x", ".5", "2147483648", "7 7", ""]),
    },
    FLOAT: {
        "1e3": 1000.0,
        "1.5f": 1.5,
        " .25 ": 0.25,
        "16777217": 16777216.0,
        "nan": "NaN",
        "-INFINITY": -builders.INF,
        "1e39": builders.INF,
        **dict.fromkeys(["1,5", "n/a", "0x1p3", "-", ""]),
    },
    AMOUNT: {
        "1000.125": Decimal("1000.13"),
        "-1.005": Decimal("-1.01"),
        " 1e2 ": Decimal(100),
        "0E-8": Decimal(0),
        **dict.fromkeys(
            ["230519-28000", "10000000000000000", "9999999999999999.995", "NaN", ""]
        ),
    },
}


def cast_texts(spark, texts, cast_expr, ansi):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
        return dict(collect_rows(df.select("text", cast_expr.alias("value"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", CAST_CASES, ids=str)
def test_casts_return_expected_values_regardless_of_ansi_mode(spark, data_type, ansi):
    assert (
        cast_texts(spark, CAST_CASES[data_type], cast_column("text", data_type), ansi)
        == CAST_CASES[data_type]
    )


@pytest.mark.parametrize(
    ("data_type", "form"),
    [
        (DATE, r" ?[12][0-9]{3}(-[0-9]{1,3}){0,3}([ T/][0-9:]{0,5})? ?"),
        *(
            (numeric_type, r" ?[+-]?[0-9]{1,18}([.,][0-9]{0,4})?(e-?[0-9])?f? ?")
            for numeric_type in (INT, FLOAT, AMOUNT)
        ),
    ],
    ids=["date", "int", "float", "amount"],
)
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_casts_match_spark_non_ansi_casts(spark, data_type, form, data):
    texts = data.draw(
        st.lists(st.from_regex(form, fullmatch=True), min_size=60, max_size=60)
    )
    expected = cast_texts(spark, texts, F.col("text").cast(data_type), "false")
    assert cast_texts(spark, texts, cast_column("text", data_type), "true") == expected


def test_clean_quotes_parses_signed_years_bare_fractions_and_hex_floats(spark):
    raw_values = [
        ("+2025-03-04", ".5", "0x1p3"),
        ("02025-03-04", " -. ", "-0X1.8P1f"),
        ("9999999", "..", "0x1"),
    ]
    raw = builders.raw_quotes(
        spark,
        *(
            {"date": date, "hour": hour, "open": price}
            for date, hour, price in raw_values
        ),
    )
    expected = [
        (None, None, None),
        (builders.NEXT_DAY, 0, -3.0),
        (builders.NEXT_DAY, 0, 8.0),
    ]
    assert collect_rows(clean_quotes(raw).select("date", "hour", "open")) == expected


def test_clean_quotes_deduplicates_after_casting(spark):
    numeric_rows = [
        {"open": "1"},
        {"open": "1.0", "note": "resent"},
        {"open": "0.0"},
        {"open": "-0.0"},
    ]
    non_numeric_rows = [{"open": "NaN"}, {"open": "nan"}, {"open": "n/a"}, {}]
    raw = builders.raw_quotes(
        spark, *numeric_rows, *non_numeric_rows, {"volume_contracts": "1.0"}
    )
    clean = clean_quotes(raw)
    assert clean.schema == CLEAN_SCHEMA
    expected = {(1.0, "1"), (0.0, "1"), ("NaN", "1"), (None, "1"), (None, "1.0")}
    assert (
        clean.count() == 5
        and set(collect_rows(clean.select("open", "volume_contracts"))) == expected
    )


@pytest.mark.parametrize(
    ("fractional", "kept"),
    [(False, {"1", " 1.5"}), (True, {"1", " 1.5", "0.50", "1e2", "3000000000"})],
)
def test_curate_quotes_keeps_only_traded_rows(spark, fractional, kept):
    volumes = [
        "0",
        "0.50",
        "1",
        " 1.5",
        "-2",
        "abc",
        "1e2",
        "3000000000",
        "inf",
        "NaN",
        None,
    ]
    curated = curate_quotes(
        builders.make_history(
            spark, *({"volume_contracts": volume} for volume in volumes)
        ),
        fractional,
    )
    assert curated.schema == CURATED_SCHEMA
    assert {row.volume_contracts for row in curated.collect()} == kept


def test_spreads_are_computed_in_single_precision(spark):
    quote = {"high": 0.3, "low": 0.1, "best_buy_iv": 0.75, "best_sell_iv": 0.5}
    curated = curate_quotes(builders.make_history(spark, quote, {"high": 1.0}))
    assert collect_rows(curated.select("price_diff", "iv_spread")) == [
        (None, None),
        (0.20000001788139343, -0.25),
    ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="hour, vega"):
        clean_quotes(builders.raw_quotes(spark, {}).drop("vega", "hour"))


def test_conform_to_schema_is_case_insensitive_and_accepts_typed_columns(spark):
    df = create_small_dataframe(
        spark, [("x", 7, "2.5")], "extra string, HOUR long, `a.b` string"
    )
    conformed = conform_to_schema(df, build_schema(**{"a.b": FLOAT, "hour": INT}))
    assert conformed.dtypes == [("a.b", "float"), ("hour", "int")] and collect_rows(
        conformed
    ) == [(2.5, 7)]


def test_epoch_hours_use_utc_and_handle_pre_epoch_timestamps(spark):
    df = create_small_dataframe(
        spark, [(-1,), (0,), (1,), (3_600_000_000,)], "micros long"
    )
    timestamp = F.timestamp_micros("micros")
    hours = df.select(
        "micros",
        to_epoch_hour(timestamp),
        first_hour_ending_at_or_after(timestamp),
        F.unix_date(utc_date(timestamp)),
    )
    assert collect_rows(hours) == [
        (-1, -1, -1, -1),
        (0, 0, -1, 0),
        (1, 0, 0, 0),
        (3_600_000_000, 1, 0, 0),
    ]


@pytest.mark.parametrize("dates", [[], [None], ["2025-03-03"], ["2025-03-03", None]])
def test_in_dates_and_not_in_dates_are_complementary(spark, dates):
    history = builders.make_history(
        spark, {}, {"date": None}, {"date": builders.NEXT_DAY}
    )
    assert history.filter(in_dates(dates)).count() == len(dates)
    assert history.filter(not_in_dates(dates)).count() == 3 - len(dates)
