"""Tests for the table store and the scratch directories used for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import Stopped, collect_sorted_rows
from wardline.session import TUNING_CONFIG, run_concurrently, apply_tuning_defaults
from wardline.sources import files, scratch, store
from wardline.sources.store import TableStore


def ids(spark, root, table):
    return sorted(
        row_id
        for (row_id,) in collect_sorted_rows(
            TableStore(spark, str(root)).read(table), "id"
        )
    )


def test_transaction_commits_changes_atomically(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    with table_store.transaction():
        table_store.append("log", spark.range(2))
        table_store.append("log", spark.range(2, 3))
        table_store.replace("state", spark.range(5, 6))
        assert "log" not in TableStore(spark, str(tmp_path))
    assert (ids(spark, tmp_path, "log"), ids(spark, tmp_path, "state")) == (
        [0, 1, 2],
        [5],
    )
    assert table_store.row_count("log") == 3


def test_aborted_transaction_rolls_back_and_lists_orphaned_directory(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    with table_store.transaction():
        table_store.replace("state", spark.range(1))
    with pytest.raises(Stopped), table_store.transaction():
        table_store.replace("state", spark.range(7, 9))
        table_store.progress["batch"] = 1
        raise Stopped

    assert ids(spark, tmp_path, "state") == [0]
    assert (table_store.row_count("state"), table_store.progress) == (1, {})
    [orphaned_dir] = table_store.unused_folders()
    assert collect_sorted_rows(spark.read.parquet(orphaned_dir)) == [(7,), (8,)]


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.transaction():
        first_writer.replace("state", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.replace("state", spark.range(5))
    assert ids(spark, tmp_path, "state") == [0]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="other columns"), table_store.transaction():
        table_store.append("log", spark.range(1))
        table_store.append("log", spark.range(1).toDF("other"))


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_compaction_preserves_all_rows(spark, tmp_path, monkeypatch, partition_by):
    monkeypatch.setattr(store, "MAX_PARTS", 4)
    table_store = TableStore(spark, str(tmp_path))
    with table_store.transaction():
        for start, end in [(0, 50), (50, 50), (50, 51), (51, 53), (53, 60)]:
            batch_df = spark.range(start, end).selectExpr("id", "int(id % 2) AS year")
            table_store.append("log", batch_df, partition_by)
        table_store.merge_small_parts()
    assert sorted(table_store.tables["log"].parts.values()) == [1, 2, 7, 50]
    assert ids(spark, tmp_path, "log") == list(range(60))


def create_mock_session(settings):
    return SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(getCheckpointDir=str)
    )


def test_scratch_dir_is_under_cluster_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(
        files, "temporary_folder", lambda _, parent, prefix: f"{parent}/{prefix}"
    )
    cluster_session = create_mock_session(
        {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_dir(cluster_session, "rows").startswith(
        "hdfs:///shared/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(create_mock_session({"spark.master": master}), "rows")


def test_scratch_scope_cleans_up_tables_from_all_threads(spark):
    with scratch.scratch_scope(spark):
        [materialized_df] = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3), "rows")
        )
        path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


@pytest.mark.parametrize("output", ["data", "data/visits", "data/visits/cleaned"])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    files.require_non_overlapping_paths(
        spark, str(tmp_path / "data/visits"), str(tmp_path / "data/visits_clean")
    )
    with pytest.raises(ValueError, match="overlaps"):
        files.require_non_overlapping_paths(
            spark, str(tmp_path / "data/visits"), str(tmp_path / output)
        )


def test_tuning_defaults_preserve_user_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "100")
    tuned_conf = {
        key: apply_tuning_defaults(session).conf.get(key) for key in TUNING_CONFIG
    }
    assert tuned_conf == TUNING_CONFIG | {"spark.sql.codegen.hugeMethodLimit": "100"}
