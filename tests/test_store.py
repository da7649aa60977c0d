"""Tests for atomic commits, upserts and scratch space."""

import random
from contextlib import suppress

import pytest

from tests.helpers import rows_of, settings
from ticketloom import Store
from ticketloom.sources.keyed_table import MAX_FOLDERS, KeyedTable
from ticketloom.sources.scratch import IterationCheckpointer, Scratch


def test_commits_are_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(5))
        assert txn.read("a").count() == 5
        raise InterruptedError
    for reader in (store, Store(spark, str(tmp_path))):
        assert reader.read("a").count() == 1
        with pytest.raises(FileNotFoundError):
            reader.read("b")


def test_replace_retains_files_and_reports_unused_folders(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    store = Store(spark, str(tmp_path))
    with store.commit() as txn:
        original_df = txn.replace("a", spark.range(3))
    original_folders = store.folders("a")
    with store.commit() as txn:
        txn.replace("a", original_df.where("id > 0"))
    assert (original_df.count(), store.read("a").count()) == (3, 2)
    assert store.unused_folders() == original_folders
    assert (tmp_path / "notes.txt").exists()


def test_replaced_partition_is_reported_as_unused(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    weeks_df = spark.range(2).selectExpr("id", "id AS week")
    with store.commit() as txn:
        txn.replace_partitions("a", weeks_df, "week", ["0", "1"])
    first_week_folder = store.folders("a")[0]
    with store.commit() as txn:
        txn.replace_partitions("a", weeks_df.where("week = 0"), "week", ["0"])
    assert store.unused_folders() == [first_week_folder]


def test_journal_excludes_failed_writes_and_keeps_commit_size_bounded(spark, tmp_path):
    def append_row(row_id, should_fail=False):
        with suppress(InterruptedError), Store(spark, str(tmp_path)).commit() as txn:
            txn.journal("a", spark.range(row_id, row_id + 1, 1, 1))
            if should_fail:
                raise InterruptedError

    append_row(-1, should_fail=True)
    for row_id in range(20):
        append_row(row_id)
    append_row(-2, should_fail=True)
    store = Store(spark, str(tmp_path))
    assert store.version == 20 and sorted(rows_of(store.read("a"))) == [*zip(range(20))]
    assert {spark.read.parquet(path).first().id for path in store.unused_folders()} == {
        -1,
        -2,
    }
    sizes = [
        file.stat().st_size for file in (tmp_path / "_commits").glob("[0-9]*.json")
    ]
    assert max(sizes) - min(sizes) <= 2


def test_conflicting_commit_fails_without_overwriting(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit() as txn:
        txn.notes["by"] = "first"
    with pytest.raises(FileExistsError), second_writer.commit() as txn:
        txn.notes["by"] = "second"
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_append_rejects_column_type_change(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit() as txn:
        txn.append("a", spark.range(1))
        with pytest.raises(TypeError, match="id is stored as bigint"):
            txn.append("a", spark.sql("SELECT 'x' AS id"))


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    store, table, expected = Store(spark, str(tmp_path)), KeyedTable("t", ("key",)), {}
    rng = random.Random(0)
    for step in range(2 * MAX_FOLDERS + 2):
        keys = range(5000) if step == 0 else rng.sample([None, *range(12)], 4)
        changes = [(key, step, rng.random() < 0.3) for key in keys]
        with store.commit() as txn:
            df = spark.createDataFrame(
                changes, "key int, value int, gone boolean"
            ).coalesce(1)
            table.upsert(txn, df, remove="gone")
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert len(store.folders("t")) <= MAX_FOLDERS
    assert dict(rows_of(table.read(store))) == {
        k: v for k, v in expected.items() if v is not None
    }
    assert (
        "/v000001-" in store.folders("t")[0]
    ), "small changes must not rewrite the big first load"


def test_filter_is_pushed_to_oldest_folder_without_returning_stale_rows(
    spark, tmp_path, capsys
):
    store = Store(spark, str(tmp_path))
    table = KeyedTable("t", ("id",))
    for num_keys, status in ((3, "open"), (1, "solved")):
        with store.commit() as txn:
            table.upsert(
                txn, spark.range(num_keys).selectExpr("id", f"'{status}' AS status")
            )
    open_df = table.read(store).where("status = 'open'")
    assert sorted(row.id for row in open_df.collect()) == [1, 2]
    open_df.explain("formatted")
    assert "EqualTo(status,open)" in capsys.readouterr().out


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "other-job").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with Scratch(spark, "test") as scratch:
                assert all(
                    str(tmp_path) in f
                    for f in scratch.keep(spark.range(3)).inputFiles()
                )
            assert [path.name for path in tmp_path.iterdir()] == ["other-job"]

            checkpointer, state_df = IterationCheckpointer(), spark.range(3)
            for _ in range(3):
                state_df = checkpointer.advance(state_df.selectExpr("id + 1 AS id"))
    assert sorted(rows_of(state_df)) == [(3,), (4,), (5,)]
    assert len(list(tmp_path.iterdir())) == 2
