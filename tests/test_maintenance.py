"""Tests for the maintenance jobs: idempotency, failure recovery and incremental updates."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake.errors import RowCountError
from quotelake.maintenance import housekeeping, rollback
from quotelake.maintenance.backfill import backfill_spreads
from quotelake.maintenance.housekeeping import (
    COMPACTED_SCHEMA,
    archive_expired,
    compact,
    compact_and_archive,
)
from quotelake.maintenance.loads import (
    merge_curated,
    merge_late_quotes,
    refresh_curated,
    upsert_quotes,
)
from quotelake.maintenance.rollback import take_back_loads
from quotelake.maintenance.sql import VERSION_HISTORY
from quotelake.maintenance.versions import version_history
from quotelake.plans.jobs import run_curated_job
from quotelake.schemas import (
    CLEAN_SCHEMA,
    CURATED_SCHEMA,
    CURATED_DOCUMENT_SCHEMA,
    QUOTE_DOCS_SCHEMA,
    QUOTE_HISTORY_SCHEMA,
)
from quotelake.session import create_small_dataframe
from quotelake.sources.exports import read_export
from quotelake.sources.files import read_folder
from quotelake.stores.collections import JsonCollection
from quotelake.stores.dated import DatePartitionedFolder
from quotelake.stores.versioned import VersionedFolder
from tests import builders
from tests.builders import DAY, NEXT_DAY, timestamp_at
from tests.compare import assert_same_rows, list_data_files, collect_rows, run_sql


def interrupt(*_, **__):
    raise ConnectionError


def test_incremental_upsert_matches_full_load_and_skips_unaffected_partitions(
    spark, tmp_path
):
    records = [
        {"open": "1"},
        {"date": "2025-03-04"},
        {"open": "2"},
        {"hour": "x", "note": "keyless"},
        {"symbol": "B"},
    ]
    raw_df = builders.raw_quotes(spark, *records)
    full, incremental = (
        VersionedFolder(spark, f"{tmp_path}/{name}", CLEAN_SCHEMA, "date")
        for name in ("whole", "pieces")
    )
    upsert_quotes(raw_df, full, f"{tmp_path}/keyless")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/keyless"), raw_df.filter("record_id = 4")
    )
    upsert_quotes(raw_df.filter("record_id <= 2"), incremental, f"{tmp_path}/keyless")
    report_df = upsert_quotes(
        raw_df.filter("record_id > 2"), incremental, f"{tmp_path}/keyless"
    )
    expected = [(DAY, "A", "updated"), (DAY, "B", "inserted"), (NEXT_DAY, "A", "kept")]
    assert collect_rows(report_df.select("date", "symbol", "action")) == expected
    assert len(list((tmp_path / "pieces").glob(f"*/date={NEXT_DAY}"))) == 1
    assert {
        row.action
        for row in upsert_quotes(raw_df, full, f"{tmp_path}/keyless").collect()
    } == {"unchanged"}
    assert_same_rows(incremental.read(), full.read())
    assert spark.read.parquet(f"{tmp_path}/keyless").count() == 1


def test_merge_curated_is_idempotent(spark, tmp_path):
    collection = VersionedFolder(
        spark,
        str(tmp_path),
        CURATED_DOCUMENT_SCHEMA,
        partition_by="date",
        file_format="json",
    )
    annotated_doc = {
        "date": DAY,
        "hour": 7,
        "symbol": "A",
        "open": 1.0,
        "desk_note": "checked",
        "tags": ["desk"],
    }
    collection.publish(
        builders.make_df(spark, CURATED_DOCUMENT_SCHEMA, [annotated_doc])
    )
    history_df = builders.make_history(
        spark, {"close": 2.0}, {"symbol": None}, {"volume_contracts": "0"}
    )
    snapshots = []
    for _ in range(2):
        merge_curated(history_df, collection)
        snapshots.append(collect_rows(spark.read.text(collection.read().inputFiles())))
    assert snapshots[0] == snapshots[1] and "action" not in str(snapshots)
    merged = collect_rows(
        collection.read().select("symbol", "open", "close", "desk_note", "tags")
    )
    assert merged == [
        (None, None, None, None, None),
        ("A", None, 2.0, "checked", ["desk"]),
    ]


def test_refresh_rebuilds_only_changed_partitions_and_recovers_from_failed_write(
    spark, tmp_path, monkeypatch
):
    cancelled = {
        "date": NEXT_DAY,
        "volume_contracts": "0",
        "loaded_at": timestamp_at(40),
    }
    history_df = builders.make_history(
        spark,
        {},
        {"date": NEXT_DAY},
        cancelled,
        {"date": None, "loaded_at": timestamp_at(41)},
    )
    layer = DatePartitionedFolder(spark, str(tmp_path), CURATED_SCHEMA)
    assert refresh_curated(history_df.filter("row_id <= 2"), layer) == [
        "2025-03-03",
        "2025-03-04",
    ]
    original_files = list_data_files(tmp_path / f"date={DAY}")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(layer, "rebuild", interrupt)
        refresh_curated(history_df, layer)
    assert refresh_curated(history_df, layer) == ["2025-03-04"]
    assert refresh_curated(history_df, layer) == []
    assert (
        collect_rows(layer.read().select("date")) == [(DAY,)]
        and list_data_files(tmp_path / f"date={DAY}") == original_files
    )


def test_compaction_writes_sorted_files_within_row_limit_and_is_idempotent(
    spark, tmp_path, small_dir
):
    history_df = read_export(spark, small_dir, "quote_history")
    table = VersionedFolder(
        spark, str(tmp_path), COMPACTED_SCHEMA, partition_by="date", initial=history_df
    )
    compact(table, max_rows_per_file=200)
    for path in list_data_files(tmp_path):
        keys = pq.ParquetFile(path).read(["hour", "symbol"])
        assert keys.num_rows <= 200
        assert keys == keys.sort_by(
            [("hour", "ascending"), ("symbol", "ascending")], null_placement="at_start"
        )
    compacted_df = table.read()
    assert (
        len(list_data_files(tmp_path))
        <= len(table.partitions()) + compacted_df.count() // 200
    )
    assert (
        compacted_df.agg(F.sum("copies")).first()[0]
        == history_df.count()
        > compacted_df.count()
    )
    files = list_data_files(tmp_path)
    compact(table)
    assert_same_rows(table.read(), compacted_df)
    assert list_data_files(tmp_path) == files


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    history_df = builders.make_history(spark, {}, {}, {"symbol": "B"})
    table = VersionedFolder(
        spark, str(tmp_path), COMPACTED_SCHEMA, partition_by="date", initial=history_df
    )
    incomplete_df = housekeeping.without_copies(history_df).filter("symbol = 'A'")
    monkeypatch.setattr(housekeeping, "without_copies", lambda _: incomplete_df)
    with pytest.raises(RowCountError, match="2 rows instead of 3"):
        compact(table)
    assert table.read().count() == 3


def test_interrupted_archive_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    history_df = builders.make_history(
        spark, {}, {}, {"symbol": "open"}, {"symbol": "unlisted"}, {"symbol": None}
    )
    listings_df = builders.make_listings(
        spark,
        {"expires_at": timestamp_at(12)},
        {"symbol": "open", "expires_at": timestamp_at(12.001)},
    )
    live_table = VersionedFolder(
        spark, f"{tmp_path}/live", QUOTE_HISTORY_SCHEMA, initial=history_df
    )
    archive_dir = f"{tmp_path}/archive"
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(live_table, "publish", interrupt)
        archive_expired(live_table, listings_df, archive_dir)
    assert live_table.read().count() == 5
    for _ in range(2):
        archive_expired(live_table, listings_df, archive_dir)
        assert_same_rows(live_table.read(), history_df.filter("row_id > 2"))
        assert_same_rows(
            spark.read.parquet(f"{archive_dir}/expiry_date={DAY}"),
            history_df.filter("row_id <= 2"),
        )


def test_archive_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    live_table = VersionedFolder(
        spark, f"{tmp_path}/live", QUOTE_HISTORY_SCHEMA, "date"
    )
    live_table.publish(
        builders.make_history(
            spark, {}, {"symbol": "open"}, {"symbol": "open", "date": NEXT_DAY}
        )
    )
    archive_expired(
        live_table,
        builders.make_listings(spark, {"expires_at": timestamp_at(12)}),
        f"{tmp_path}/archive",
    )
    assert collect_rows(live_table.read().select("row_id")) == [(2,), (3,)]
    assert len(list(tmp_path.glob(f"live/*/date={NEXT_DAY}"))) == 1


@pytest.mark.parametrize(
    "cutoff",
    [None, int(timestamp_at(12).timestamp()) * 10**6],
    ids=["no cutoff", "expired"],
)
def test_compact_and_archive_deduplicates_nulls_nans_and_signed_zeros(
    spark, tmp_path, catalog_table, cutoff
):
    open_prices = [0.0, -0.0, builders.NAN, builders.NAN, None, None]
    quotes = [
        {"symbol": symbol, "open": price}
        for symbol in ("A", "unlisted", None)
        for price in open_prices
    ]
    history_df = builders.make_history(spark, *quotes)
    listings_df = builders.make_listings(spark, {"expires_at": timestamp_at(12)})
    for batch_df in (history_df.limit(0), history_df, history_df):
        catalog_table.append(batch_df.select(*CLEAN_SCHEMA.names))
        compact_and_archive(catalog_table, listings_df, cutoff, str(tmp_path))
        distinct_df = batch_df.select(*CLEAN_SCHEMA.names).distinct()
        is_expired = F.col("symbol").eqNullSafe("A") & F.lit(bool(cutoff))
        assert_same_rows(
            catalog_table.read(allow_empty=True), distinct_df.filter(~is_expired)
        )
        assert_same_rows(
            read_folder(spark, str(tmp_path), CLEAN_SCHEMA),
            distinct_df.filter(is_expired),
        )


def test_late_quote_merge_is_compatible_with_curated_job_appends(
    spark, tmp_path, catalog_table
):
    collection = JsonCollection(spark, f"{tmp_path}/documents")
    review = {"seen": [1, {"by": "é\n"}], "close": None}
    manual_doc = json.dumps(
        {"date": "2025-3-3", "hour": "7", "symbol": "A", "open": 9, "review": review}
    )
    collection.append_bodies(builders.documents(spark, manual_doc, '{"other": 1.50}'))
    catalog_table.append(builders.make_history(spark, {"open": 1.0}))
    run_curated_job(catalog_table, f"{tmp_path}/curated", collection)
    snapshots = []
    for _ in range(2):
        merge_late_quotes(
            builders.raw_quotes(
                spark, {"close": "1"}, {"close": "inf"}, {"symbol": None}
            ),
            collection,
        )
        snapshots.append(collect_rows(collection.bodies()))
    documents = [json.loads(body) for (body,) in snapshots[1]]
    assert (
        snapshots[0] == snapshots[1]
        and len(documents) == 4
        and ('{"other": 1.50}',) in snapshots[1]
    )
    assert [(doc["open"], doc["close"]) for doc in documents if doc.get("symbol")] == [
        (None, "Infinity")
    ] * 2
    assert [doc["review"] for doc in documents if "review" in doc] == [review]
    run_curated_job(catalog_table, f"{tmp_path}/curated", collection)
    assert JsonCollection(spark, collection.name).read(CURATED_SCHEMA).count() == 5


def test_merge_handles_empty_inputs_and_null_or_duplicate_keys(spark, tmp_path):
    def create_df(*rows):
        return create_small_dataframe(spark, rows, "day int, hour int, open int")

    collection = JsonCollection(spark, f"{tmp_path}/documents")
    collection.merge(create_df(), ["day", "hour"])
    collection.merge(create_df((None, None, 1), (7, None, 1)), ["day", "hour"])
    collection.append(create_df((None, None, 2)))
    collection.merge(create_df((None, None, None), (None, 7, 3)), ["day", "hour"])
    collection.merge(create_df(), ["day", "hour"])
    expected_df = create_df(
        (None, None, None), (None, None, None), (7, None, 1), (None, 7, 3)
    )
    assert_same_rows(collection.read(expected_df.schema), expected_df)


def test_rollback_is_applied_exactly_once_after_interruption(
    spark, tmp_path, catalog_table, monkeypatch
):
    history_df = builders.make_history(
        spark,
        {"open": 0.0},
        {"open": 0.0},
        {"open": -0.0, "load_id": 2},
        {"load_id": 2},
    )
    collection = JsonCollection(spark, f"{tmp_path}/documents")
    curated_dir = f"{tmp_path}/curated"
    catalog_table.append(history_df)
    run_curated_job(catalog_table, curated_dir, collection)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catalog_table, "replace", interrupt)
        take_back_loads(catalog_table, curated_dir, collection, [2, 99])
    for _ in range(2):
        take_back_loads(catalog_table, curated_dir, collection, [2, 99])
    for df in (
        catalog_table.read(),
        spark.read.parquet(curated_dir),
        collection.read(CURATED_SCHEMA),
    ):
        assert collect_rows(df.select("open")) == [(0.0,), (0.0,)]


def test_rollback_matches_nulls_and_nans_and_preserves_other_rows(
    spark, tmp_path, catalog_table
):
    null_key_row = {"date": None, "hour": None, "symbol": None, "open": builders.NAN}
    bad_rows = [
        {**null_key_row, "load_id": 2},
        {"open": 1.0, "load_id": 2},
        {"volume_contracts": None, "load_id": 2},
    ]
    catalog_table.append(
        builders.make_history(
            spark,
            null_key_row,
            null_key_row,
            {"open": -0.0},
            {"symbol": "B"},
            *bad_rows,
        )
    )
    collection = JsonCollection(spark, f"{tmp_path}/documents")
    curated_dir = f"{tmp_path}/curated"
    run_curated_job(catalog_table, curated_dir, collection)
    collection.append_bodies(builders.documents(spark, '{"other": 1.50}'))
    take_back_loads(catalog_table, curated_dir, collection, [2])
    for df in (
        spark.read.parquet(curated_dir),
        collection.read(CURATED_SCHEMA).dropna(subset="volume_contracts"),
    ):
        actual = collect_rows(df.selectExpr("symbol", "string(open)"))
        assert actual == [(None, "NaN"), (None, "NaN"), ("A", "-0.0"), ("B", None)]
    take_back_loads(catalog_table, curated_dir, collection, [1])
    assert (
        catalog_table.read(allow_empty=True).isEmpty()
        and spark.read.parquet(curated_dir).isEmpty()
    )
    assert collect_rows(collection.bodies()) == [('{"other": 1.50}',)]


def test_rollback_can_be_retried_after_failed_overwrite(
    spark, small_dir, catalog_table, tmp_path, monkeypatch
):
    def fail_during_write(df, path):
        df.withColumn(
            "symbol", F.raise_error("disk full").cast("string")
        ).write.parquet(path, "overwrite")

    history_df = read_export(spark, small_dir, "quote_history")
    curated_dir = f"{tmp_path}/curated"
    collection = JsonCollection(spark, f"{tmp_path}/documents")
    catalog_table.append(history_df)
    run_curated_job(catalog_table, curated_dir, collection)
    initial_count = spark.read.parquet(curated_dir).count()
    bad_load_ids = [
        load_id
        for (load_id,) in history_df.select("load_id")
        .filter("load_id % 2 = 0")
        .distinct()
        .collect()
    ]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(rollback, "write_folder", fail_during_write)
        take_back_loads(catalog_table, curated_dir, collection, bad_load_ids)
    take_back_loads(catalog_table, curated_dir, collection, bad_load_ids)

    run_curated_job(
        catalog_table,
        f"{tmp_path}/expected",
        JsonCollection(spark, f"{tmp_path}/other"),
    )
    actual_df = spark.read.parquet(curated_dir)
    expected_df = spark.read.parquet(f"{tmp_path}/expected")
    assert (
        0
        < actual_df.count()
        == expected_df.count()
        == collection.bodies().count()
        < initial_count
    )
    assert actual_df.exceptAll(expected_df).isEmpty()


@pytest.mark.parametrize("block_size", [1, 200_000, 2**62])
def test_version_history_is_independent_of_block_size(spark, awkward_dir, block_size):
    versions_df = version_history(
        read_export(spark, awkward_dir, "quote_history"), block_size
    )
    assert_same_rows(versions_df, run_sql(VERSION_HISTORY, awkward_dir))


def test_backfill_preserves_other_fields_verbatim(spark, tmp_path):
    # The edge-case and truncated documents are synthetic test data.
    other_fields = '"high":"3", "low":1.50,"big":1e400,"n":0.123456789012345678901234567890,"in":{"price_diff":[1,"}"]}'
    bodies = [
        f"{{{other_fields}}}",
        f' {{"iv_spread": {{}}, {other_fields} ,"price\\u005fdiff": 9}}\n',
        "{ }",
        '{"iv_spread":1}',
    ]
    initial_df = builders.documents(
        spark, *bodies, '{"high": "inf", "low": "inf"}', '{"high": 1'
    )
    collection = VersionedFolder(
        spark, f"{tmp_path}/documents", QUOTE_DOCS_SCHEMA, initial=initial_df
    )
    backfill_spreads(collection, f"{tmp_path}/malformed")
    first_run_rows = collect_rows(collection.read())
    expected = [f'{{{other_fields},"price_diff":1.5,"iv_spread":null}}'] * 2 + [
        '{"price_diff":null,"iv_spread":null}'
    ] * 2
    assert [body.replace(" ", "") for _, body in first_run_rows[:4]] == [
        body.replace(" ", "") for body in expected
    ]
    assert json.loads(first_run_rows[4][1])["price_diff"] == "NaN"
    backfill_spreads(collection, f"{tmp_path}/malformed")
    assert collect_rows(collection.read()) == first_run_rows
    assert collect_rows(spark.read.parquet(f"{tmp_path}/malformed")) == [
        (6, '{"high": 1')
    ]
