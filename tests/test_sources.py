"""Tests for work directories, versioned tables, feed replay and small-scan repartitioning."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, rand, timestamp_millis

from foldfit.queries import exploration, upkeep, validation
from foldfit.sources import folders
from foldfit.sources.replay import split_by_arrival, replay
from foldfit.sources.tables import repartition_small_scan
from foldfit.sources.versions import VersionedTable
from tests.compare import assert_rows_equal, new_work_folders, collect_rows


def _ids(frame):
    return sorted(row.id for row in frame.collect())


def test_intermediate_data_uses_checkpoint_dir_and_scratch_is_removed(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = folders.materialize(spark.range(3))
    with pytest.raises(KeyError), folders.scratch_folder(spark) as scratch_dir:
        folders.write_text(spark, f"{scratch_dir}/note", "ë")
        assert folders.read_text(spark, f"{scratch_dir}/note") == "ë"
        raise KeyError
    assert (
        Path(scratch_dir).parent == Path(checkpoint_dir)
        and not Path(scratch_dir).exists()
    )
    assert all(checkpoint_dir in path for path in df.inputFiles()) and _ids(df) == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "query",
    [
        exploration.describe_columns,
        exploration.label_correlations,
        exploration.site_share_profile,
        validation.calibration_deciles,
        upkeep.refit_on_latest_shares,
    ],
)
def test_query_cleans_up_intermediate_tables(spark, odd, monkeypatch, query):
    monkeypatch.setattr("foldfit.operators.ranks._WINDOW_ROWS", 0)
    with new_work_folders(spark) as remaining_dirs:
        result = odd.run(query)
    assert len(remaining_dirs) <= 1
    for table_path in remaining_dirs:
        assert spark.read.parquet(str(table_path)).count() == len(result)


def test_temporary_work_cleans_up_on_exit(spark):
    with new_work_folders(spark) as remaining_dirs, folders.temporary_work(spark):
        assert _ids(folders.materialize(spark.range(2))) == [0, 1]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        not remaining_dirs
        and Path(folders.new_work_path(spark, "later")).parent == checkpoint_dir
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_work_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_version_commits_are_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert (table.last_version(), _ids(table.read())) == (-1, [])
    table.commit(spark.range(1))
    table.commit(spark.range(5, 7), version=5)
    table.commit(spark.range(100), version=5)
    spark.range(100).write.parquet(f"{tmp_path}/0000000006-unfinished")
    assert (table.last_version(), _ids(table.read()), _ids(table.read(4))) == (
        5,
        [5, 6],
        [0],
    )
    assert (_ids(table.read_all()), _ids(table.read_all(after=0))) == (
        [0, 5, 6],
        [5, 6],
    )


def test_prune_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").commit(spark.range(1))
    (tmp_path / "notes.txt").write_text("not the table's")
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(1, 6):
        assert table.commit(spark.range(version, version + 1)) == version
    table.prune(keep={2}, recent=2)
    assert _ids(table.read_all()) == [0, 2, 4, 5] and len(list(tmp_path.iterdir())) == 5


@pytest.mark.parametrize("arrival", ["id", "id * 0", "least(id, 3)"])
def test_batches_contain_each_row_once_in_arrival_order(spark, arrival):
    feed_df = spark.range(90).withColumn("at", timestamp_millis(expr(arrival) * 700))
    assert sum(map(_ids, split_by_arrival(feed_df, "at", 3)), []) == list(range(90))


@pytest.mark.parametrize(
    "n_files, partitions", [(1, []), (3, []), (7, []), (7, ["day"])]
)
def test_replay_preserves_arrival_order_for_any_file_layout(
    spark, tmp_path, n_files, partitions
):
    table_path = f"{tmp_path}/feed"
    df = spark.range(90).withColumn("day", (col("id") % 2).cast("int"))
    df.repartition(n_files).write.partitionBy(partitions).parquet(table_path)
    with replay(spark, table_path, "id", 3) as feed:
        reader = spark.read.option("recursiveFileLookup", True)
        snapshots = [collect_rows(reader.parquet(feed.inbox)) for _ in feed.deliveries]
    assert list(map(len, snapshots)) == pytest.approx([30, 60, 90], abs=3)
    assert all(
        sorted(row[0] for row in rows) == list(range(len(rows))) for rows in snapshots
    )
    assert_rows_equal(snapshots[-1], collect_rows(df))
    assert_rows_equal(collect_rows(spark.read.parquet(table_path)), collect_rows(df))


@pytest.mark.parametrize("n_rows, shuffled", [(10, False), (10**6, True)])
def test_scan_is_repartitioned_only_when_cores_would_be_idle(
    spark, tmp_path, n_rows, shuffled
):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).select(rand(1).alias("x"))
    single_file_df = folders.write_table(df.repartition(1), f"{tmp_path}/few")
    multi_file_df = folders.write_table(df.repartition(n_cores), f"{tmp_path}/many")
    assert (repartition_small_scan(single_file_df) is not single_file_df) == (
        shuffled and n_cores >= 4
    )
    assert repartition_small_scan(multi_file_df) is multi_file_df
