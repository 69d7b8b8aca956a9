from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from groundswell.sources import storage, workspace
from groundswell.sources.csv_tables import write_csv_table
from groundswell.sources.stores import read_baseline, register_baseline, write_baseline
from groundswell.sources.tables import replace_table
from groundswell.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.frames import create_dataframe
from tests.support.odd_tables import make_baseline_row


def create_versioned_table(spark, path, **options):
    return VersionedTable(spark, str(path), "k STRING, v BIGINT", ["k"], **options)


def row(spark, key, value):
    return spark.sql(f"SELECT '{key}' AS k, {value} AS v")


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path)
    assert_same_rows(table.read(), [])
    for version, change in enumerate([("a", 1), ("b", 2), ("a", 3), ("c", 0)]):
        table.upsert(row(spark, *change), version)
    assert_same_rows(table.read(), [("a", 3), ("b", 2), ("c", 0)])
    assert_same_rows(table.changes(2), [("a", 3)])
    assert_same_rows(table.read(before=2), [("a", 1), ("b", 2)])


def test_uncommitted_batch_is_ignored_until_retried(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path)
    table.upsert(row(spark, "a", 1), 0)
    table.upsert(row(spark, "a", 2), 1)
    next(tmp_path.glob("*1-changes/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1)])

    create_versioned_table(spark, tmp_path).upsert(row(spark, "a", 2), 1)
    assert_same_rows(table.read(), [("a", 2)])


def test_compaction_prunes_rows_and_deletes_only_current_run_folders(spark, tmp_path):
    create_versioned_table(spark, tmp_path).upsert(row(spark, "old", 0), 0)
    table = create_versioned_table(
        spark, tmp_path, max_folders=3, prune=lambda df: df.filter(col("v") > 0)
    )
    for version in range(1, 11):
        table.upsert(row(spark, f"k{version % 4}", version), version)

    assert_same_rows(table.read(), [("k3", 7), ("k0", 8), ("k1", 9), ("k2", 10)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert sorted(int(path.name[1:13]) for path in tmp_path.iterdir()) == [
        0,
        6,
        7,
        8,
        9,
        10,
    ]


def test_read_scans_at_most_max_folders(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path, max_folders=3)
    for version in range(7):
        table.upsert(row(spark, f"k{version}", version), version)
        assert_same_rows(table.read(), [(f"k{n}", n) for n in range(version + 1)])
        assert_same_rows(table.changes(version), [(f"k{version}", version)])
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


@pytest.mark.parametrize("versioned", [False, True])
def test_baseline_overwrite_replaces_all_rows(spark, tmp_path, versioned):
    write_baseline(
        create_dataframe(spark, "stored_baseline", [make_baseline_row("old", 1.0)]),
        str(tmp_path),
        versioned,
    )
    write_baseline(
        create_dataframe(spark, "stored_baseline", [make_baseline_row("new", 2.0)]),
        str(tmp_path),
    )
    assert_same_rows(
        read_baseline(spark, str(tmp_path)).select("subreddit"), [("new",)]
    )

    register_baseline(spark, str(tmp_path), "rates")
    assert_same_rows(spark.sql("SELECT avg_comments_per_hour FROM rates"), [(2.0,)])


@pytest.mark.parametrize("name", ["notes.txt", "_progress", "photos"])
@pytest.mark.parametrize("write", [replace_table, write_csv_table])
def test_overwrite_only_replaces_previous_output(spark, tmp_path, name, write):
    for _ in range(2):
        write(spark.range(3), str(tmp_path))
    (tmp_path / name).write_text("keep")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(ValueError, match="will not be replaced"):
            write(spark.range(3), str(path))
    assert (tmp_path / name).read_text() == "keep"


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.ManagedFolder(spark, str(tmp_path))


def test_overlapping_paths_are_detected_after_normalization(spark, tmp_path):
    storage.require_disjoint_paths(
        spark, f"{tmp_path}/a", f"{tmp_path}/a.b", f"{tmp_path}/ab"
    )
    with pytest.raises(ValueError):
        storage.require_disjoint_paths(
            spark, f"{tmp_path}/a/", f"{tmp_path}/a.b", f"file://{tmp_path}/x/../a/b"
        )


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    shared_path = spark.conf.get(
        workspace.SHARED_FOLDER_SETTING, None
    ) or workspace.shared_folder(spark)
    assert shared_path.removeprefix("file:") in file


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
