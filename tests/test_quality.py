"""Tests for data quality outputs, logging and random sampling."""

import logging
import math
from collections import Counter

import pytest

from quotelake.errors import EmptyInputError
from quotelake.quality.documents import profile_fields
from quotelake.quality.history import load_audit, load_previews, partition_by_validity
from quotelake.quality.queries import sample_quotes_for_review
from quotelake.quality.raw import quarantine_unparseable
from quotelake.schemas import QUOTE_COLUMNS
from quotelake.sources.exports import read_export
from tests import builders
from tests.compare import assert_same_rows, collect_rows


def test_unparseable_field_quarantines_entire_record(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "quotelake")
    parseable = {"hour": "24", "open": "NaN", "volume_contracts": "0.50"}
    unparseable = {"record_id": 2, "date": "2025-02-30", "low": " ", "note": "kept"}
    raw = builders.raw_quotes(spark, parseable, unparseable, unparseable)
    failures = quarantine_unparseable(
        raw, f"{tmp_path}/accepted", f"{tmp_path}/quarantine"
    )
    assert collect_rows(failures) == [(2, "date", "2025-02-30"), (2, "low", " ")]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/accepted").select("record_id", "hour", "open")
    ) == [(1, 24, "NaN")]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantined.drop("reasons"), builders.raw_quotes(spark, unparseable)
    )
    assert (
        quarantined.first().reasons == ["date", "low"]
        and "{'date': 1, 'low': 1}" in caplog.text
    )


def test_accepted_and_quarantined_records_are_disjoint_and_complete(
    spark, tmp_path, folder
):
    raw = read_export(spark, folder, "raw_quotes")
    quarantine_unparseable(raw, f"{tmp_path}/accepted", f"{tmp_path}/quarantine")
    accepted, quarantined = (
        set(collect_rows(spark.read.parquet(f"{tmp_path}/{name}").select("record_id")))
        for name in ("accepted", "quarantine")
    )
    assert accepted.isdisjoint(quarantined) and accepted | quarantined == set(
        collect_rows(raw.select("record_id"))
    )


def test_partition_by_validity_splits_valid_and_quarantined_quotes(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "quotelake")
    valid_row = {"underlying": "U", "type": "C"}
    history = builders.make_history(
        spark,
        valid_row,
        valid_row | {"high": 1.0, "low": 2.0, "hour": 24},
        {"symbol": "B"},
    )
    quarantined = partition_by_validity(
        history, builders.make_listings(spark, {}), str(tmp_path)
    )
    assert collect_rows(quarantined.select("row_id", "rules")) == [
        (2, ["bad_hour", "high_below_low"]),
        (3, ["unlisted"]),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/verdict=valid").drop("rules"),
        history.filter("row_id = 1"),
    )
    assert "{'bad_hour': 1, 'high_below_low': 1, 'unlisted': 1}" in caplog.text


def test_load_audit_raises_on_empty_table(spark):
    with pytest.raises(EmptyInputError):
        load_audit(builders.make_history(spark))


def test_profile_fields_distinguishes_types_and_counts_duplicate_keys_once(spark):
    bodies = [
        '{"a": "1", "a": "2", "": [], "b": "{"}',
        '{"\\u0061": -1e3, "A": "true", "b": {"a": null}}',
        "{}",
        "{}",
    ]
    assert collect_rows(profile_fields(builders.documents(spark, *bodies, "[]"))) == [
        ("", "array", 1, 1, 0.25),
        ("A", "string", 1, 2, 0.25),
        ("a", "number", 1, 2, 0.25),
        ("a", "string", 1, 1, 0.25),
        ("b", "object", 1, 2, 0.25),
        ("b", "string", 1, 1, 0.25),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "data_dir", "awkward_dir"])
def test_previews_sample_unmodified_rows_uniformly_per_load(spark, request, folder):
    folder = request.getfixturevalue(folder)
    stored = collect_rows(
        read_export(spark, folder, "quote_history").select(
            "row_id", "load_id", *QUOTE_COLUMNS
        )
    )
    load_sizes, ranks = Counter(), {}
    for row in stored:
        load_sizes[row[1]] += 1
        ranks[row] = load_sizes[row[1]]
    sample = collect_rows(sample_quotes_for_review(spark, folder))
    assert Counter(row[1] for row in set(sample)) == {
        load_id: min(5, size) for load_id, size in load_sizes.items()
    }
    assert all(row[-1] == load_sizes[row[1]] for row in sample)
    mean_relative_rank = sum((ranks[row[:-1]] - 0.5) / row[-1] for row in sample) / len(
        sample
    )
    assert abs(mean_relative_rank - 0.5) <= 1.2 / math.sqrt(len(sample))


def test_previews_depend_on_seed_not_partitioning(spark, small_dir):
    history = read_export(spark, small_dir, "quote_history")
    sample = collect_rows(load_previews(history))
    assert (
        sample
        == collect_rows(load_previews(history.repartition(7)))
        != collect_rows(load_previews(history, seed=1))
    )
