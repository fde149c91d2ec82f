from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from coppice import workspace
from coppice.operators.shaping import report_table
from coppice.sources import stored_table
from coppice.sources.stored_table import VersionedTable
from tests.compare import assert_same_rows, physical_plan


@pytest.fixture
def pairs(spark):
    return lambda *rows: report_table(spark, rows, "key string, value int")


def test_appends_accumulate_and_are_idempotent_per_version(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path / "odd [name] {1}*"))
    assert table.add(pairs(("a", 1)), version=0)
    assert table.add(pairs(("a", 2)))
    assert not table.add(pairs(("b", 3)), version=1)
    assert table.versions() == [0, 1]
    assert_same_rows(table.read().collect(), [("a", 1), ("a", 2)])
    assert table.read(version=0).collect() == [("a", 1)]
    assert table.written_at(1).collect() == [("a", 2)]


def test_appends_use_tiered_compaction_and_single_writer_lists_files_once(
    spark, tmp_path, pairs, monkeypatch
):
    writer = VersionedTable(spark, str(tmp_path), max_changes=2, sole_writer=True)
    with monkeypatch.context() as patch:
        patch.setattr(
            stored_table, "find_paths", lambda *_: pytest.fail("listed again")
        )
        for version in range(7):
            writer.add(pairs(("a", version)), version)
    reader = VersionedTable(spark, str(tmp_path))
    assert reader.versions() == writer.versions() == list(range(7))
    assert len({Path(file).parent for file in reader.read().inputFiles()}) == 3
    for version in (2, 6):
        assert sorted(row.value for row in reader.read(version).collect()) == list(
            range(version + 1)
        )
    assert reader.written_at(3).collect() == [("a", 3)]


def test_replace_supersedes_old_rows_without_deleting_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = VersionedTable(spark, str(tmp_path))
    table.add(pairs(("a", 1)))
    snapshot_df = table.read()
    files_before = set(tmp_path.rglob("*"))
    table.replace(pairs(("b", 2)))
    assert (snapshot_df.collect(), table.read().collect()) == ([("a", 1)], [("b", 2)])
    assert files_before < set(tmp_path.rglob("*"))
    assert [Path(path).name[:15] for path in table.superseded_paths()] == [
        "00000001-append"
    ]


def test_upserts_replace_all_rows_per_key_including_null_and_survive_compaction(
    spark, tmp_path, pairs
):
    table = VersionedTable(spark, str(tmp_path), key=["key"], max_changes=3)
    table.replace(pairs(("a", 1), ("a", 1), ("b", 1), ("b", 1), (None, 1)))
    table.add(pairs(("a", 2), ("c", 2)))
    table.add(pairs(("c", None), (None, 3)))
    expected = [("a", 2), ("b", 1), ("b", 1), ("c", None), (None, 3)]
    assert_same_rows(table.read().collect(), expected)
    with pytest.raises(ValueError, match="only be read with its key"):
        VersionedTable(spark, str(tmp_path)).read()

    table.add(pairs())
    assert "Join" not in physical_plan(table.read())
    assert table.versions() == [1, 2, 3, 4]
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read().collect(), expected)


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    df = spark.range(100, numPartitions=8)
    with pytest.raises(PySparkException, match="disk full"):
        table.add(
            df.filter(assert_true(col("id") < 99, "disk full").isNull()), version=1
        )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(df, version=1)
    assert table.read().count() == 100


def test_read_ignores_files_without_success_marker(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path))
    table.add(pairs(("a", 1)))
    no_marker_writer = pairs(("b", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{tmp_path}/00000002-append-abc")
    assert (table.versions(), table.read().collect()) == ([1], [("a", 1)])


def test_temp_output_and_checkpoints_use_configured_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.resolve_output_folder(spark).startswith(shared_dir)
    assert workspace.resolve_output_folder(spark) != workspace.resolve_output_folder(
        spark
    )
    checkpoints_before = set(Path(shared_dir).rglob("rdd-*"))
    workspace.checkpoint(spark.range(3))
    assert set(Path(shared_dir).rglob("rdd-*")) > checkpoints_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.resolve_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_unpersists_on_error_and_preserves_existing_cache(spark):
    with pytest.raises(ZeroDivisionError), workspace.cached(spark.range(5)) as df:
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
    with workspace.cached(df):
        with workspace.cached(spark.range(5)):
            pass
        assert df.storageLevel.useMemory
