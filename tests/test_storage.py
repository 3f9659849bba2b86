from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lanewise.errors import MissingInputError
from lanewise.sources import scratch, versioned
from lanewise.sources.tables import read_table, small_table, table_exists
from lanewise.sources.versioned import VersionedTable
from tests.comparison import settings


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), key=["key"])


@pytest.fixture
def rows(spark):
    return lambda **values: small_table(
        spark, [{"key": k, "value": v} for k, v in values.items()]
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_appends_and_upserts_apply_on_top_of_latest_replace(table, rows):
    table.replace(rows(gone=0))
    table.replace(rows(a=1, b=1))
    table.append(rows(c=1), tag="load 1/3.")
    snapshot_df = table.read()
    table.upsert(rows(a=2, d=2))
    table.upsert(rows(a=3, c=3))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1), ("c", 3), ("d", 2)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(table.read(as_of="load 1/3.")) == collect_sorted_rows(
        snapshot_df
    )


def test_replace_deletes_own_versions_and_archives_versions_from_other_runs(
    spark, table, rows
):
    versioned.publish(rows(earlier_run=0), table.path)
    versioned._written_by_this_process.clear()
    for value in range(3):
        versioned.publish(rows(a=value), table.path)
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    assert collect_sorted_rows(recursive_reader.parquet(table.path)) == [("a", 2)]
    archived_df = recursive_reader.parquet(f"{table.path}/_superseded/*/*.parquet")
    assert collect_sorted_rows(archived_df) == [("earlier_run", 0)]
    assert (len(table.commits()), table.version()) == (1, 4)


def test_appends_are_compacted_to_limit_commit_log_size(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "APPENDS_PER_MERGE", 3)
    for batch_id in [*range(13), 12]:
        table.append(rows(a=batch_id), tag=f"batch-{batch_id}")
    version_ranges = [(commit.since, commit.number) for commit in table.current()]
    assert version_ranges == [(1, 9), (10, 12), (13, 13)]
    assert len(table.commits()) == 5
    assert collect_sorted_rows(table.read()) == [
        ("a", batch_id) for batch_id in range(13)
    ]


def test_append_with_same_tag_is_idempotent(table, rows):
    table.append(rows(a=1), tag="batch-0")
    table.append(rows(a=1), tag="batch-0")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_pending_upserts_are_compacted_into_one_version(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_UPSERTS", 2)
    for value in range(4):
        table.upsert(rows(same=value, **{f"k{value}": value}))
    assert [commit.change for commit in table.current()] == ["replace"]
    assert collect_sorted_rows(table.read()) == [
        ("k0", 0),
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
        ("same", 3),
    ]


def test_interrupted_write_is_not_visible_to_readers(spark, table, rows):
    def write_then_interrupt(path):
        rows(half=0).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.commit(write_then_interrupt, "replace")
    assert not table_exists(spark, table.path)
    with pytest.raises(MissingInputError):
        read_table(spark, table.path)

    table.replace(rows(a=1))
    with pytest.raises(KeyboardInterrupt):
        table.commit(write_then_interrupt, "replace")
    assert collect_sorted_rows(read_table(spark, table.path)) == [("a", 1)]


def test_writes_preserve_unrelated_files_in_table_directory(table, rows):
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    table.replace(rows(a=1))
    table.replace(rows(a=2))
    assert unrelated_file.read_text() == "keep me"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path, rows
):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {scratch.CHECKPOINT_DIR: str(tmp_path)}
    ):
        unscoped_df = scratch.materialize(rows(a=1), "lasting")
        with scratch.scratch_scope(spark):
            scoped_df = scratch.materialize(rows(b=1), "passing")
    unscoped_path, scoped_path = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (unscoped_df, scoped_df)
    )
    assert unscoped_path.is_relative_to(tmp_path) and scoped_path.is_relative_to(
        tmp_path
    )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
