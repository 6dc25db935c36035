"""Test versioned tables, scratch space, session settings and file listing."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import rows
from tonelake.plans.audits.files import summarise_directories
from tonelake.session import session_settings
from tonelake.sources.listing import UnreachableRootError, list_tree
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.scratch import scratch_path, shared_folder

SCHEMA = "n bigint, day date"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def table(lake):
    return lake.table("numbers", SCHEMA, ["day"])


@pytest.fixture
def numbers(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def test_new_table_reads_as_empty_with_declared_schema(table, numbers):
    assert not table.exists()
    assert (table.read().dtypes, rows(table.read())) == (numbers().dtypes, [])
    table.append(numbers())
    assert table.exists()
    assert rows(table.read()) == []


def test_replace_partitions_preserves_other_partitions_and_earlier_snapshots(
    table, numbers
):
    initial_rows = [(1, MONDAY), (2, TUESDAY), (3, None)]
    table.append(numbers(*initial_rows))
    snapshot = table.read()
    affected_partitions = table.partitions_of(numbers((0, None), (0, MONDAY)))
    table.replace_partitions(numbers((10, MONDAY)), affected_partitions)
    assert rows(table.read()) == [(2, TUESDAY), (10, MONDAY)]
    assert rows(table.read({"day=2025-01-07"})) == [(2, TUESDAY)]
    assert rows(snapshot) == initial_rows


def test_replayed_batch_is_skipped_after_intervening_writes(table, numbers):
    table.append(numbers((1, MONDAY)), batch_id=0)
    table.append(numbers((2, MONDAY)))
    table.append(numbers((1, MONDAY)), batch_id=0)
    table.replace(numbers(), batch_id=0)
    assert rows(table.read()) == [(1, MONDAY), (2, MONDAY)]


def test_failed_or_uncommitted_write_leaves_table_unchanged(table, numbers):
    table.append(numbers((1, MONDAY)))
    with pytest.raises(PySparkException, match="stopped halfway"):
        table.replace(
            numbers((2, MONDAY)).filter(F.raise_error("stopped halfway").isNull())
        )
    table.write(table.current(), numbers((3, MONDAY)))
    assert rows(table.read()) == [(1, MONDAY)]


def test_commit_from_stale_version_fails(table, numbers):
    base_version = table.current()
    pending_write = table.write(base_version, numbers((1, MONDAY)))
    table.append(numbers((2, MONDAY)))
    with pytest.raises(FileExistsError):
        table.commit(base_version, pending_write, ())
    assert rows(table.read()) == [(2, MONDAY)]


def test_writer_lists_commits_only_after_another_writer_commits(
    lake, table, numbers, monkeypatch
):
    table.append(numbers((1, MONDAY)))
    with monkeypatch.context() as patch:
        patch.delattr(FileSystem, "last")
        table.append(numbers((2, MONDAY)))
    lake.table("numbers", SCHEMA, ["day"]).append(numbers((3, MONDAY)))
    assert rows(table.read()) == [(1, MONDAY), (2, MONDAY), (3, MONDAY)]


def test_upsert_results_are_consistent_across_compaction(table, numbers):
    totals = KeyedTable(
        table, lambda df: df.groupBy("day").agg(F.sum("n").alias("n")), max_writes=2
    )
    totals.upsert(numbers((1, MONDAY), (5, TUESDAY)), 0)
    for batch_id in (1, 2, 2, 3):
        totals.upsert(numbers((1, MONDAY)), batch_id)
        assert rows(totals.read()) == [(batch_id + 1, MONDAY), (5, TUESDAY)]
        assert max(table.current().partitions().values()) <= 2


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_path(spark, "probe")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def tree(tmp_path) -> Path:
    root = tmp_path / "a root %20é"
    for folder in ("data/k=1 %/deep", "empty", "_hidden"):
        (root / folder).mkdir(parents=True)
    for name, size in {
        "top": 3,
        "data/k=1 %/zero": 0,
        "data/k=1 %/deep/.crc": 2,
    }.items():
        (root / name).write_bytes(b"x" * size)
    return root


@pytest.mark.parametrize(
    "folders_per_task", [1, 500], ids=["several passes", "one pass"]
)
def test_listing_includes_all_files_and_directories(
    spark, tree, monkeypatch, folders_per_task
):
    monkeypatch.setattr("tonelake.sources.listing.FOLDERS_PER_TASK", folders_per_task)
    expected = [
        (
            ("File", name, path.stat().st_size)
            if path.is_file()
            else ("Directory", name, None)
        )
        for path in tree.rglob("*")
        if (name := str(path.relative_to(tree)))
    ]
    listing = list_tree(spark, f"{tree}/")
    assert rows(listing.drop("modified_at")) == sorted(expected)
    modified_times = rows(
        listing.filter("modified_at IS NOT NULL").select("path", "modified_at")
    )
    files = sorted(name for kind, name, _ in expected if kind == "File")
    assert modified_times == [
        (name, (tree / name).stat().st_mtime_ns // 1000) for name in files
    ]
    assert rows(summarise_directories(listing)) == [
        ("_hidden", 0, False, 0),
        ("data", 1, False, 2),
        ("data/k=1 %", 1, True, 2),
        ("data/k=1 %/deep", 0, True, 1),
        ("empty", 0, False, 0),
    ]


def test_listing_respects_max_depth(spark, tree):
    top_level = list_tree(spark, str(tree), max_depth=1)
    assert {row.path for row in top_level.collect()} == {
        "_hidden",
        "data",
        "empty",
        "top",
    }


def test_empty_root_is_logged(spark, tree, caplog):
    assert rows(list_tree(spark, str(tree / "empty"))) == []
    assert "no files or directories" in caplog.text


@pytest.mark.parametrize("root", ["/no/such/folder", "unknown-store://host/lake"])
def test_unreachable_root_raises_error(spark, root):
    with pytest.raises(UnreachableRootError, match=root):
        list_tree(spark, root)


def test_session_settings_are_restored_after_failure(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(KeyError), session_settings(
        spark, {configured_key: "3", unset_key: "5"}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("3", "5")
        raise KeyError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_publish_interrupted_between_moves_is_recovered(
    spark, lake, numbers, monkeypatch
):
    table = lake.published("numbers", numbers().schema)
    original_move = FileSystem.move
    table.replace(numbers((1, MONDAY)), ["day"])

    def fail_on_final_move(fs, path, target):
        assert target != table.path
        original_move(fs, path, target)

    with monkeypatch.context() as patch, pytest.raises(AssertionError):
        patch.setattr(FileSystem, "move", fail_on_final_move)
        table.replace(numbers((2, TUESDAY)), ["day"])
    assert rows(table.read()) == rows(spark.read.parquet(table.path)) == [(2, TUESDAY)]
