"""Tests for session settings, scratch space and control files."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotelake import storage
from quotelake.session import materialize, scoped_settings, scratch_folder
from tests.compare import list_data_files


def test_arrow_is_used_only_for_supported_uri_schemes(spark, tmp_path):
    assert storage.is_arrow_accessible(storage.qualify_path(spark, f"{tmp_path}/*.csv"))
    assert not storage.is_arrow_accessible("unknown://cluster/landing")


def test_journal_preserves_order_and_rejects_overwrites(spark, tmp_path):
    journal = storage.Journal(spark, f"{tmp_path}/journal")
    assert journal.last() is None
    for number in range(11):
        journal.append({"number": number})
    assert [record["number"] for record in journal.records()] == list(
        range(11)
    ) and journal.last() == {"number": 10}
    with pytest.raises(FileExistsError):
        storage.write_text_atomically(spark, journal.folder, "0000000001.json", "{}")


def test_overlapping_scopes_restore_setting_after_last_exit(spark):
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    first, second = ExitStack(), ExitStack()
    for scope in (first, second):
        scope.enter_context(scoped_settings(spark, {key: "false"}))
    first.close()
    value_after_first_exit = spark.conf.get(key)
    second.close()
    assert value_after_first_exit == "false" and spark.conf.get(key, None) is None


def test_scratch_folder_uses_session_checkpoint_dir(spark, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert materialize(spark.range(5), "numbers").count() == 5
            assert scratch_folder(spark, "x") != scratch_folder(spark, "x")
    assert list_data_files(tmp_path)


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_checkpoint_dir_is_optional_only_in_local_mode(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=sc)
    if master == "yarn":
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(session, "x")
    else:
        assert Path(scratch_folder(session, "x").removeprefix("file:")).parent.is_dir()
