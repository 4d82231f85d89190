"""Parquet table I/O: append-only tables are plain directories, mutable tables are versioned."""

import math
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when
from pyspark.sql.types import StructType

from wardlake.operators.lookups import SizedDataFrame, checkpoint_with_size
from wardlake.operators.records import upsert_unclustered, upsert
from wardlake.schemas import TEXT, record
from wardlake.sources.files import HadoopFileSystems, base_name, join
from wardlake.sources.versions import Version, Versions

MAX_ROWS_PER_FILE = 10_000_000
MAX_FILES_PER_RANGE = 10
TARGET_FILE_BYTES = 128 * 2**20

# Not every string is a safe partition value: Spark stores '' as null, and file systems restrict
# name length and characters. Unsafe values are hashed, with the original kept in a separate column.
_SAFE_PARTITION_PATTERN = r"\A[A-Za-z0-9][\w \t/-]{0,63}\z"
_HASHED_PARTITION_PREFIX = "~"
_ORIGINAL_VALUE_COLUMN = "_partition_value"


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to an append-only table without modifying existing files.

    Concurrent appends to one directory would share `_temporary`, and the first job to commit
    would delete the others' output. To avoid this, each job writes to its own hidden staging
    directory and then moves the files into place.
    """
    fs = HadoopFileSystems(df.sparkSession)
    staging_dir = join(path, f"_staging-{uuid.uuid4().hex}")
    df.write.parquet(staging_dir, partitionBy=partition_by)
    for source_dir in fs.children(staging_dir) if partition_by else [staging_dir]:
        fs.move_children(
            source_dir, join(path, base_name(source_dir)) if partition_by else path
        )
    fs.remove_own(staging_dir)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the current version of a versioned table, or the unversioned files at `path`.

    Unversioned files can use any `file_format` the session supports. If `schema` is given, only
    its columns and the partition columns are returned.
    """
    version = Versions(spark, path).current()
    if version is None:
        return spark.read.load(path, file_format, schema)
    df = read_version(spark, version)
    return df.select(*schema.names) if schema else df


def read_version(
    spark: SparkSession, version: Version, file_column: str | None = None
) -> DataFrame:
    """Read a table version, optionally adding each row's source file path as `file_column`."""
    schema = StructType.fromJson(version.notes["schema"])
    df = spark.read.schema(record(schema, **{_ORIGINAL_VALUE_COLUMN: TEXT})).parquet(
        version.path
    )
    columns = list(schema.names)
    if file_column:
        df = df.withColumn(file_column, col("_metadata.file_path"))
        columns.append(file_column)
    if version.notes["has_hashed_folders"]:
        # Use a union instead of a conditional expression to preserve partition pruning.
        partition_by = version.notes["partition_by"]
        is_hashed = col(partition_by).isNotNull() & col(partition_by).startswith(
            _HASHED_PARTITION_PREFIX
        )
        restored_df = df.where(is_hashed).withColumn(
            partition_by, col(_ORIGINAL_VALUE_COLUMN)
        )
        df = df.where(~is_hashed).unionByName(restored_df)
    return df.select(*columns)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    notes: Mapping[str, Any] | None = None,
) -> Version:
    """Atomically replace a table's data, schema and `notes` metadata, creating it if needed."""
    store = Versions(df.sparkSession, path)
    return _publish_version(df, store, store.current(), partition_by, notes=notes)


def upsert_table(
    updates: DataFrame | SizedDataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str | None = None,
    recency_columns: Sequence[str] = (),
    notes: Mapping[str, Any] | None = None,
    cluster: bool = True,
) -> Version:
    """Upsert rows that are unique on `keys` (see `upsert`), creating the table if needed.

    All partitions are rewritten because a key can move between them. The same write compacts the
    table and clusters it on `keys`. If `cluster` is False, a small batch is instead merged without
    shuffling the existing rows. The `notes` metadata is committed atomically with the data and
    carried forward to later versions.
    """
    source = (
        updates
        if isinstance(updates, SizedDataFrame)
        else checkpoint_with_size(updates)
    )
    spark = source.frame.sparkSession
    store = Versions(spark, path)
    current = store.current()
    merged_notes = {**(current.notes if current else {}), **(notes or {})}
    if current is None:
        merged_df = source.frame
    elif source.is_small and not cluster:
        merged_df = upsert_unclustered(
            read_version(spark, current), source, keys, recency_columns
        )
        return _publish_version(
            merged_df, store, current, partition_by, notes=merged_notes
        )
    else:
        merged_df = upsert(
            read_version(spark, current), source.frame, keys, recency_columns
        )
    # The merge output is range-partitioned by key, and each range writes one file per table
    # partition. With many partitions, a second shuffle is worth the cost to avoid small files.
    if (
        current is None
        or len(HadoopFileSystems(spark).children(current.path)) > MAX_FILES_PER_RANGE
    ):
        merged_df = merged_df.repartitionByRange(
            *_file_sort_columns(partition_by, keys)
        )
    return _publish_version(merged_df, store, current, partition_by, keys, merged_notes)


def cluster_table(spark: SparkSession, path: str, keys: Sequence[str]) -> Version:
    """Compact a table into a few files per partition with non-overlapping ranges of `keys`."""
    store = Versions(spark, path)
    current = store.current()
    if current is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    partition_by = current.notes["partition_by"]
    file_count, size_bytes = HadoopFileSystems(spark).usage(current.path)
    # Keep some parallelism for small tables, as long as the file count still drops substantially.
    min_ranges = min(spark.sparkContext.defaultParallelism, file_count // 16)
    num_ranges = max(math.ceil(size_bytes / TARGET_FILE_BYTES), min_ranges, 1)
    df = read_version(spark, current).repartitionByRange(
        num_ranges, *_file_sort_columns(partition_by, keys)
    )
    return _publish_version(df, store, current, partition_by, keys, current.notes)


def _file_sort_columns(partition_by: str | None, keys: Sequence[str]) -> list[str]:
    """Return the sort columns. Range partitioning on them splits skewed partitions across tasks."""
    return [partition_by, *keys] if partition_by else [*keys]


def _publish_version(
    df: DataFrame,
    store: Versions,
    previous: Version | None,
    partition_by: str | None,
    sort_by: Sequence[str] = (),
    notes: Mapping[str, Any] | None = None,
) -> Version:
    output_df = _with_safe_partition_values(df, partition_by) if partition_by else df
    if sort_by:
        output_df = output_df.sortWithinPartitions(
            *_file_sort_columns(partition_by, sort_by)
        )
    version_dir = store.new_folder()
    writer = output_df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    writer.parquet(version_dir, partitionBy=partition_by)
    layout = {
        "schema": df.schema.jsonValue(),
        "partition_by": partition_by,
        "has_hashed_folders": HadoopFileSystems(df.sparkSession).holds(
            version_dir, f"{partition_by}={_HASHED_PARTITION_PREFIX}*"
        ),
    }
    return store.publish(version_dir, previous, {**(notes or {}), **layout})


def _with_safe_partition_values(df: DataFrame, partition_by: str) -> DataFrame:
    if df.schema[partition_by].dataType != TEXT:
        return df
    value = col(partition_by)
    is_unsafe = ~value.rlike(_SAFE_PARTITION_PATTERN)
    hashed = concat(lit(_HASHED_PARTITION_PREFIX), sha2(value, 256))
    return df.withColumns(
        {
            _ORIGINAL_VALUE_COLUMN: when(is_unsafe, value),
            partition_by: when(is_unsafe, hashed).otherwise(value),
        }
    )
