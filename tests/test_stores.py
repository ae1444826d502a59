"""Tests for catalog tables, document collections and managed folders."""

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from quotelake.errors import EmptyInputError
from quotelake.schemas import QUOTE_HISTORY_SCHEMA
from quotelake.stores.collections import JsonCollection, MongoCollection
from quotelake.stores.dated import BatchLog, DatePartitionedFolder
from quotelake.stores.tables import CatalogTable
from quotelake.stores.versioned import VersionedFolder
from tests import builders
from tests.builders import DAY, INF, NAN, NEXT_DAY
from tests.compare import assert_same_rows, list_data_files, collect_rows

EDGE_CASE_ROWS = (
    {
        "open": NAN,
        "high": INF,
        "low": -INF,
        "close": -0.0,
        "delta": 0.1,
        "vega": 1e-45,
        "symbol": " é\n",
    },
    {
        "date": None,
        "hour": None,
        "symbol": None,
        "strike": "",
        "loaded_at": builders.timestamp_at(1.000_001),
    },
)


def collect_row_ids(df):
    return [row_id for (row_id,) in collect_rows(df.select("row_id"))]


def test_catalog_table_recovers_existing_data_from_location(spark, tmp_path):
    CatalogTable(spark, "first_name", f"{tmp_path}/table").put_batch(
        builders.make_history(spark, {}), "batch", DAY
    )
    reopened_table = CatalogTable(spark, "second_name", f"{tmp_path}/table")
    reopened_table.put_batch(
        builders.make_history(spark, {"row_id": 2}), "batch", NEXT_DAY
    )
    assert collect_row_ids(reopened_table.read()) == [1, 2]


def test_schema_inference_handles_empty_strings_and_names_differing_by_case(
    spark, tmp_path
):
    collection = JsonCollection(spark, str(tmp_path))
    bodies = '{"a": 1,\n"in": {"b": [true]}, "n": 1}', '{"A": "x", "a": 2.5, "n": ""}'
    collection.append_bodies(builders.documents(spark, *bodies))
    inferred = collection.read()
    assert inferred.dtypes == [
        ("A", "string"),
        ("a_1", "double"),
        ("in", "struct<b:array<boolean>>"),
        ("n", "string"),
    ]
    assert collect_rows(inferred.select("n")) == [("",), ("1",)]


def test_json_collection_appends_rows_and_preserves_types(spark, tmp_path):
    collection = JsonCollection(spark, f"{tmp_path}/documents")
    df = builders.make_history(spark, *EDGE_CASE_ROWS)
    for _ in range(2):
        with pytest.raises(EmptyInputError):
            collection.read(QUOTE_HISTORY_SCHEMA)
        collection.append(df.limit(0))
    collection.append(df)
    collection.append(df)
    assert_same_rows(collection.read(QUOTE_HISTORY_SCHEMA), df.union(df))
    assert ("hour", "bigint") in collection.read().dtypes


def test_json_collection_writes_row_limited_gzip_files_and_reads_uncompressed_files(
    spark, tmp_path
):
    (tmp_path / "older.json").write_text('{"id":-1}\n')
    collection = JsonCollection(spark, str(tmp_path))
    collection.append(spark.range(30_000, numPartitions=1))
    collection.replace_bodies(collection.bodies().coalesce(1))
    line_counts = [
        len(gzip.decompress(path.read_bytes()).splitlines())
        for path in tmp_path.rglob("part-*")
    ]
    assert sorted(line_counts) == [5000, 5001, 25_000, 25_000]
    assert sorted(row.id for row in collection.read().collect()) == list(
        range(-1, 30_000)
    )


def test_mongo_collection_passes_rows_and_options_to_connector(spark, tmp_path):
    class FakeMongoWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            document_ids = {row["_id"] for row in rows}
            Path(self.options["connection.uri"]).write_text(
                json.dumps([self.options, len(document_ids)])
            )
            return WriterCommitMessage()

    class FakeMongoReader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield self.options["database"], self.options["collection"]

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def schema(self):
            return "database string, collection string"

        def reader(self, schema):
            return FakeMongoReader(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return FakeMongoWriter(self.options)

    spark.dataSource.register(FakeMongoDataSource)
    collection = MongoCollection(spark, "market", "curated", f"{tmp_path}/call.json")
    assert collection.read().first().asDict() == {
        "database": "market",
        "collection": "curated",
    }
    collection.append(spark.range(0, 3, numPartitions=1))
    options, document_count = json.loads((tmp_path / "call.json").read_text())
    assert document_count == 3 and json.loads(options["shardkey"]) == {
        "date": 1,
        "hour": 1,
        "symbol": 1,
    }
    expected = {
        "database": "market",
        "collection": "curated",
        "maxbatchsize": "25000",
        "replacedocument": "false",
    }
    assert expected.items() <= options.items()
    collection.merge(spark.range(0, 2, numPartitions=1).toDF("_id"), ["_id"])
    options, _ = json.loads((tmp_path / "call.json").read_text())
    assert (options["idfieldlist"], options["operationtype"]) == ("_id", "update")


def test_date_partitioned_folder_rebuilds_and_clears_only_given_dates(spark, tmp_path):
    folder = DatePartitionedFolder(spark, f"{tmp_path}/dated", QUOTE_HISTORY_SCHEMA)
    assert folder.read().count() == 0
    folder.rebuild(
        builders.make_history(spark, {}, {"date": NEXT_DAY}, {"date": None}), []
    )
    folder.rebuild(
        builders.make_history(spark, {"row_id": 9}), ["2025-03-03", None, "2025-03-20"]
    )
    assert collect_row_ids(folder.read()) == [2, 9]
    assert collect_row_ids(folder.read(["2025-03-04", "2025-03-21"])) == [2]


def test_batch_log_is_idempotent_on_replay(spark, tmp_path):
    batch_log = BatchLog(spark, f"{tmp_path}/log", QUOTE_HISTORY_SCHEMA)
    for batch_id in (0, 1, 1):
        assert set(
            batch_log.put_batch(
                builders.make_history(spark, {}, {"date": None}), batch_id
            )
        ) == {"2025-03-03", None}
    assert collect_rows(batch_log.read([None]).select("row_id", "batch_id")) == [
        (2, 0),
        (2, 1),
    ]


@pytest.mark.parametrize("partition_by", ["date", None])
def test_versioned_folder_replaces_dates_with_snapshot_isolation(
    spark, tmp_path, partition_by
):
    initial = builders.make_history(spark, {}, {"date": NEXT_DAY}, {"date": None})
    table = VersionedFolder(
        spark, str(tmp_path), QUOTE_HISTORY_SCHEMA, partition_by, initial=initial
    )
    table.publish(builders.make_history(spark, {"row_id": 8}), ["2025-03-03"])
    previous_snapshot = table.read()
    previous_files = list_data_files(tmp_path)
    table.publish(builders.make_history(spark, {"row_id": 9}), ["2025-03-03", None])
    assert collect_row_ids(
        VersionedFolder(spark, str(tmp_path), QUOTE_HISTORY_SCHEMA, partition_by).read()
    ) == [2, 9]
    assert collect_row_ids(previous_snapshot) == [
        2,
        3,
        8,
    ] and previous_files < list_data_files(tmp_path)
    assert len(table.superseded()) == (1 if partition_by else 2)


def test_failed_write_leaves_versioned_folder_unchanged(spark, tmp_path):
    table = VersionedFolder(spark, str(tmp_path), QUOTE_HISTORY_SCHEMA)
    table.publish(builders.make_history(spark, {}))
    with pytest.raises(Exception, match="broken"):
        table.publish(
            table.read().selectExpr("string(raise_error('broken')) AS symbol")
        )
    assert collect_row_ids(table.read()) == [1]
