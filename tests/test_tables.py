"""Tests for table storage: versioning, partition values, clustering and scratch directories."""

from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.awkward import DEPARTMENTS, UNSAFE_PARTITION_VALUES
from tests.support import collect_as_map, get_physical_plan
from wardlake.schemas import LONG, TEXT, record
from wardlake.sources.frames import create_dataframe
from wardlake.sources.journal import ConcurrentWriteError
from wardlake.sources.scratch import shared_folder
from wardlake.sources.tables import (
    cluster_table,
    read_table,
    replace_table,
    upsert_table,
)
from wardlake.sources.versions import Versions


def create_partitioned_df(spark, partitions_by_id):
    rows = (
        {"id": key, "part": partition} for key, partition in partitions_by_id.items()
    )
    return create_dataframe(spark, rows, record(id=LONG, part=TEXT))


def read_partitions_by_id(spark, path):
    return collect_as_map(read_table(spark, path), "id", "part")


def count_parquet_files(version):
    return len(list(Path(version.path).rglob("*.parquet")))


def assert_clustered(version):
    for partition_dir in Path(version.path).glob("part=*"):
        ids_per_file = sorted(
            pq.ParquetFile(f).read()["id"].to_pylist()
            for f in partition_dir.glob("*.parquet")
        )
        ids = [key for file_ids in ids_per_file for key in file_ids]
        assert ids and all(a < b for a, b in pairwise(ids))


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_all_partition_values_round_trip(spark, path):
    partitions_by_id = dict(
        enumerate(
            [*DEPARTMENTS, *UNSAFE_PARTITION_VALUES, "null", "A\t", "A ", "a\0b", ".."]
        )
    )
    replace_table(create_partitioned_df(spark, partitions_by_id), path, "part")
    assert read_partitions_by_id(spark, path) == partitions_by_id


def test_filters_prune_partitions(spark, path):
    version = replace_table(
        create_partitioned_df(spark, {1: "A", 2: "B", 3: ""}), path, "part"
    )
    for file in Path(version.path, "part=B").glob("*.parquet"):
        file.write_text("made unreadable on purpose")
    filtered_df = read_table(spark, path).where("part IN ('A', '')")
    assert collect_as_map(filtered_df, "id", "part") == {1: "A", 3: ""}


def test_replace_table_overwrites_rows_and_schema(spark, path):
    replace_table(
        create_partitioned_df(spark, {1: "A", 2: "B"}).withColumn("old", lit(0)),
        path,
        "part",
    )
    snapshot_df = read_table(spark, path)
    replace_table(create_partitioned_df(spark, {3: "B"}), path, "part")
    assert read_table(spark, path).columns == ["id", "part"]
    assert read_partitions_by_id(spark, path) == {3: "B"}
    assert snapshot_df.count() == 2


def test_upsert_removes_old_row_when_key_changes_partition(spark, path):
    upsert_table(create_partitioned_df(spark, {1: "A", 2: "A"}), path, ["id"], "part")
    upsert_table(create_partitioned_df(spark, {2: None, 3: "B"}), path, ["id"], "part")
    assert read_partitions_by_id(spark, path) == {1: "A", 2: None, 3: "B"}


def test_failed_write_leaves_table_unchanged_and_writable(spark, path):
    replace_table(create_partitioned_df(spark, {1: "A"}), path, "part")
    failing_df = spark.range(8).withColumn(
        "part", expr("if(id = 7, raise_error('lost'), 'B')")
    )
    with pytest.raises(Exception, match="lost"):
        replace_table(failing_df, path, "part")
    assert read_partitions_by_id(spark, path) == {1: "A"}
    upsert_table(create_partitioned_df(spark, {2: "B"}), path, ["id"], "part")
    assert read_partitions_by_id(spark, path) == {1: "A", 2: "B"}


def test_publish_from_stale_version_raises_concurrent_write_error(spark, path):
    stale_version = replace_table(create_partitioned_df(spark, {1: "A"}), path)
    replace_table(create_partitioned_df(spark, {2: "A"}), path)
    store = Versions(spark, path)
    with pytest.raises(ConcurrentWriteError):
        store.publish(store.new_folder(), stale_version, stale_version.notes)
    assert read_partitions_by_id(spark, path) == {2: "A"}


def test_version_store_finds_latest_version_and_unused_directories(spark, path):
    store = Versions(spark, path)
    published_versions = [None]
    for version_number in range(1, 10):
        assert store.current() == published_versions[-1]
        version_dir = store.new_folder()
        Path(version_dir).mkdir(parents=True)
        published_versions.append(
            store.publish(
                version_dir, published_versions[-1], {"number": version_number}
            )
        )
    unused_dirs = {
        Path(version_dir).name for version_dir in store.unused_folders(keep=3)
    }
    assert unused_dirs == {
        Path(version.path).name for version in published_versions[1:-3]
    }


def test_upsert_refuses_to_overwrite_unversioned_data(spark, path):
    create_partitioned_df(spark, {1: "A"}).write.parquet(path)
    with pytest.raises(FileExistsError):
        upsert_table(create_partitioned_df(spark, {2: "A"}), path, ["id"])
    assert read_partitions_by_id(spark, path) == {1: "A"}


def test_reads_unversioned_data_in_non_default_format(spark, path):
    create_partitioned_df(spark, {1: "A"}).write.orc(path)
    assert collect_as_map(read_table(spark, path, file_format="orc"), "id", "part") == {
        1: "A"
    }


@pytest.mark.usefixtures("as_if_large")
def test_compaction_and_upsert_write_sorted_files_with_disjoint_ranges(spark, path):
    partitions_by_id = {
        key: ["hot", "hot", "hot", None, ""][key % 5] for key in range(3000)
    }
    fragmented_version = replace_table(
        create_partitioned_df(spark, partitions_by_id).repartition(12), path, "part"
    )
    compacted_version = cluster_table(spark, path, ["id"])
    assert read_partitions_by_id(spark, path) == partitions_by_id
    assert (
        3
        < count_parquet_files(compacted_version)
        < count_parquet_files(fragmented_version)
    )
    assert_clustered(compacted_version)
    updates_df = create_partitioned_df(spark, dict.fromkeys(range(0, 4000, 7), "new"))
    assert_clustered(upsert_table(updates_df, path, ["id"], "part"))
    assert "EqualTo(id,7)" in get_physical_plan(read_table(spark, path).where("id = 7"))


@pytest.mark.usefixtures("as_if_large")
def test_upsert_writes_about_one_file_per_partition(spark, path):
    df = create_partitioned_df(spark, {key: f"P{key % 20}" for key in range(2000)})
    replace_table(df, path, "part")
    merged_version = upsert_table(df, path, ["id"], "part")
    assert 20 <= count_parquet_files(merged_version) < 20 + 8
    assert_clustered(merged_version)


def test_metadata_is_preserved_by_upsert_and_compaction_but_reset_by_replace(
    spark, path
):
    df = create_partitioned_df(spark, {1: "A"})
    upsert_table(df, path, ["id"], notes={"mark": 5})
    upsert_table(df, path, ["id"])
    assert cluster_table(spark, path, ["id"]).notes["mark"] == 5
    assert "mark" not in replace_table(df, path).notes


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_configured_checkpoint_dir():
    assert shared_folder(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_session(master))


def test_local_mode_sets_default_checkpoint_dir():
    session = make_session("local[4]")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
