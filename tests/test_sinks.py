"""Tests for file sinks."""

import logging

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quotelake.schemas import QUOTE_HISTORY_SCHEMA
from quotelake.session import scoped_settings
from quotelake.sinks.files import write_to_sinks, overwrite_partitions, write_folder
from quotelake.sources.files import read_folder
from tests import builders
from tests.builders import DAY, NEXT_DAY
from tests.compare import list_data_files, collect_rows


@pytest.mark.parametrize(
    ("mode", "written", "stored"),
    [("append", 2, 5), ("overwrite", 2, 2), ("ignore", 0, 3)],
)
def test_save_modes_create_folder_and_return_written_row_count(
    spark, tmp_path, mode, written, stored
):
    path = f"{tmp_path}/out"
    assert write_folder(spark.range(3), path, mode) == 3
    assert write_folder(spark.range(2), path, mode) == written
    assert spark.read.parquet(path).count() == stored


def test_error_mode_raises_if_path_exists(spark, tmp_path):
    write_folder(spark.range(3), f"{tmp_path}/out", "error")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_folder(spark.range(2), f"{tmp_path}/out", "error")


def test_single_file_output_is_opt_in(spark, tmp_path):
    write_folder(spark.range(0, 100, numPartitions=4), f"{tmp_path}/many")
    write_folder(
        spark.range(0, 100, numPartitions=4),
        f"{tmp_path}/one",
        single_file=True,
        max_rows_per_file=10,
    )
    assert (
        len(list_data_files(tmp_path / "many")),
        len(list_data_files(tmp_path / "one")),
    ) == (4, 1)


def test_overwrite_replaces_all_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path
):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in (DAY, NEXT_DAY):
            write_folder(
                builders.make_history(spark, {"date": day}),
                str(tmp_path),
                partition_by=["date"],
            )
    assert collect_rows(
        read_folder(spark, str(tmp_path), QUOTE_HISTORY_SCHEMA).select("date")
    ) == [(NEXT_DAY,)]


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path):
    initial = builders.make_history(spark, {}, {}, {"date": NEXT_DAY}, {"date": None})
    write_folder(initial, str(tmp_path), partition_by=["date"])
    original_files = list_data_files(tmp_path / f"date={DAY}")
    batch = builders.make_history(
        spark, {"row_id": 8, "date": NEXT_DAY}, {"row_id": 9, "date": None}
    )
    for df, dates in (
        (batch, {"2025-03-04", None}),
        (batch, {"2025-03-04", None}),
        (batch.limit(0), set()),
    ):
        assert set(overwrite_partitions(df, str(tmp_path), ["date"])) == dates
        stored = read_folder(spark, str(tmp_path), QUOTE_HISTORY_SCHEMA)
        assert collect_rows(stored.select("row_id", "date")) == [
            (1, DAY),
            (2, DAY),
            (8, NEXT_DAY),
            (9, None),
        ]
    assert list_data_files(tmp_path / f"date={DAY}") == original_files


def test_write_to_sinks_computes_once_and_logs_preview(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "quotelake")
    nondeterministic_df = spark.range(20).select(
        F.expr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    received = []
    assert (
        write_to_sinks(
            nondeterministic_df, f"{tmp_path}/out", received.append, received.append
        )
        == 20
    )
    assert (
        collect_rows(received[0])
        == collect_rows(received[1])
        == collect_rows(spark.read.parquet(f"{tmp_path}/out"))
    )
    assert "Wrote 20 rows" in caplog.text and caplog.text.count("Row(token=") == 5


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, tmp_path, catalog_table
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = spark.range(0, 1000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    assert write_to_sinks(df, f"{tmp_path}/out", catalog_table.append) == 1000
    assert collect_rows(catalog_table.read()) == collect_rows(spark.range(1000))
