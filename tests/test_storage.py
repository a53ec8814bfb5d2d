"""Tests for result tables, log tables, the shared folder and session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tallybrook.session import copy_session, run_concurrently, session_settings
from tallybrook.storage import tables, workspace
from tallybrook.storage.tables import (
    MAX_LAYERS,
    KeyedTable,
    LogTable,
    ResultTable,
    read_output,
)
from tests.support import assert_rows_equal, create_df


def make_session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_replace_overwrites_rows_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    ResultTable(spark, str(tmp_path)).replace(spark.range(3))
    existing_paths = set(tmp_path.rglob("*"))

    assert_rows_equal(
        ResultTable(spark, str(tmp_path)).replace(spark.range(5, 6)), [(5,)]
    )
    assert_rows_equal(read_output(spark, str(tmp_path)), [(5,)])
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99, "no 99").isNull())
    with pytest.raises(Exception, match="no 99"):
        table.replace(failing_df)

    assert_rows_equal(read_output(spark, str(tmp_path)), [(0,)])
    assert_rows_equal(
        ResultTable(spark, str(tmp_path)).replace(spark.range(7, 8)), [(7,)]
    )


def test_read_ignores_version_without_commit_marker(spark, tmp_path):
    ResultTable(spark, str(tmp_path)).replace(spark.range(1))
    ResultTable(spark, str(tmp_path)).replace(spark.range(5, 6))
    max(tmp_path.glob("*/_COMMITTED")).unlink()

    table = ResultTable(spark, str(tmp_path))
    assert_rows_equal(table.read(), [(0,)])
    assert not table.has_reached(1)
    assert_rows_equal(table.replace(spark.range(7, 8)), [(7,)])


def test_old_version_is_retained_for_grace_period_regardless_of_later_writes(
    spark, tmp_path, monkeypatch
):
    table = ResultTable(spark, str(tmp_path))
    old_version_df = table.replace(spark.range(1, numPartitions=1))
    for row_count in range(12):
        table.write(spark.range(row_count, numPartitions=1))
    assert_rows_equal(old_version_df, [(0,)])

    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    assert_rows_equal(table.replace(spark.range(5, 6)), [(5,)])
    assert len(list(tmp_path.iterdir())) == 1


def test_upserts_write_incrementally_and_compact_small_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.write(spark.range(1_000_000).withColumn("value", lit(-1)))
    for i in range(MAX_LAYERS + 1):
        table.write(create_df(spark, [(i, i), (None, i)], "id bigint, value int"))
        assert table.last_write().count() <= MAX_LAYERS + 1

    stored_df = read_output(spark, str(tmp_path))
    upserted_rows = [(None, MAX_LAYERS), *((i, i) for i in range(MAX_LAYERS + 1))]
    assert_rows_equal(stored_df.filter("value >= 0"), upserted_rows)
    assert stored_df.count() == 1_000_001
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 3


def test_log_appends_writes_and_rejects_stale_version(spark, tmp_path):
    LogTable(spark, str(tmp_path)).write(spark.range(1), version=1)
    log = LogTable(spark, str(tmp_path))
    log.write(spark.range(2), version=4)

    assert log.has_reached(3) and not log.has_reached(5)
    assert_rows_equal(read_output(spark, str(tmp_path)), [(0,), (0,), (1,)])
    with pytest.raises(ValueError, match="already at version 4"):
        log.write(spark.range(1), version=4)


def test_log_compaction_reduces_file_count_and_preserves_duplicates(spark, tmp_path):
    num_writes = MAX_LAYERS + 2
    for i in range(num_writes):
        LogTable(spark, str(tmp_path)).write(spark.range(i, i + 2, numPartitions=1))

    stored_df = read_output(spark, str(tmp_path))
    assert_rows_equal(
        stored_df, [(i + offset,) for i in range(num_writes) for offset in range(2)]
    )
    assert len(stored_df.inputFiles()) == 2


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    for i in range(3):
        LogTable(spark, str(tmp_path), max_layers=2).write(spark.range(i, i + 1))
    max(tmp_path.glob("log/*/_COMMITTED")).unlink()

    log = LogTable(spark, str(tmp_path), max_layers=2)
    assert_rows_equal(log.read(), [(0,), (1,)])
    log.write(spark.range(2, 3))
    assert_rows_equal(log.read(), [(0,), (1,), (2,)])


@pytest.mark.parametrize("kind", [ResultTable, KeyedTable, LogTable])
def test_reading_missing_table_raises_file_not_found(spark, tmp_path, kind):
    with pytest.raises(FileNotFoundError, match="absent"):
        kind(spark, str(tmp_path / "absent")).read()


def test_temporary_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with workspace.temporary_table(spark.range(3, numPartitions=1)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.exists()


def test_shared_folder_is_optional_only_in_local_mode():
    assert workspace.get_shared_folder(
        make_session_without_shared_folder("local[2]")
    ).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session_without_shared_folder("yarn"))


def test_cluster_accepts_file_uri_only_if_shared_by_executors(
    spark, tmp_path, monkeypatch
):
    def simulate_missing_task_output(df, folder):
        return df.filter("id > 0")

    monkeypatch.setattr(workspace, "runs_locally", lambda session: False)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        cluster_session = copy_session(
            spark, {"spark.checkpoint.dir": tmp_path.as_uri()}
        )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="do not share"
    ):
        patch.setattr(workspace, "write_and_read", simulate_missing_task_output)
        workspace.get_shared_folder(cluster_session)
    assert workspace.get_shared_folder(cluster_session) == tmp_path.as_uri()


def test_session_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(key) for key in overrides] == ["8", "false"]


def test_run_concurrently_preserves_result_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "caller")
    actions = [spark.range(5).count, lambda: context.getLocalProperty("owner")]
    assert run_concurrently(spark, actions) == [5, "caller"]
