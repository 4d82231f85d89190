"""Working space that outlives any one executor, in the folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.files import HadoopFileSystems, join


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all cluster nodes.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path."""
    return join(shared_folder(spark), f"wardlake-{label}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    return WorkingTables(df.sparkSession).store(df, label)


class WorkingTables:
    """Writes tables to new scratch directories. As a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            HadoopFileSystems(self._spark).remove_own(self._folders.pop())

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back."""
        folder = self._new_folder(label)
        df.write.parquet(folder, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(folder)

    def store_bucketed(
        self, df: DataFrame, label: str, key: str, sort: bool = False
    ) -> DataFrame:
        """Materialize `df` bucketed by `key`, so that repeated grouping by `key` needs no shuffle.

        With `sort`, rows are shuffled once so that each bucket is a single file sorted by `key`.
        Bucketing requires a catalog entry, which is dropped as soon as the table is resolved.
        """
        spark = self._spark
        table_name = f"wardlake_{uuid.uuid4().hex}"
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
        writer = (
            df.repartition(num_buckets, key).write.sortBy(key) if sort else df.write
        )
        writer = writer.bucketBy(num_buckets, key)
        writer.saveAsTable(
            table_name, "parquet", path=self._new_folder(label), compression="zstd"
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _new_folder(self, label: str) -> str:
        self._folders.append(new_folder(self._spark, label))
        return self._folders[-1]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query, so files don't accumulate across iterations."""
    return _temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def one_file_per_bucket(spark: SparkSession) -> Iterator[None]:
    """Skip sorting when a task reads a bucket from a single sorted file or writes a single file.

    Spark still sorts when there are multiple files.
    """
    with (
        _temporary_conf(
            spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
        ),
        _temporary_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
    ):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
