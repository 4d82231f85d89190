"""Streaming sinks whose output remains correct across stops, restarts and replayed batches."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.operators.records import latest_per_key
from wardlake.sources.tables import append_table, read_table, replace_table
from wardlake.sources.versions import JobVersions

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state settings for a streaming query.

    The query checkpoints to `checkpoint_path` and resumes from there. With `catch_up`, it processes
    the input available at startup and then stops; otherwise it triggers every `interval`.
    """

    checkpoint_path: str
    catch_up: bool = False
    interval: str = "0 seconds"
    state_partitions: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stateless query."""
        trigger = (
            {"availableNow": True}
            if self.catch_up
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def start_stateful(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a stateful aggregation query.

        The number of state partitions is fixed on the first run, and every partition is committed
        in each micro-batch. Spark reads this number only from `spark.sql.shuffle.partitions`, so
        `state_partitions`, if set, temporarily overrides that setting while the query starts.
        """
        if self.state_partitions is None:
            return self.start(writer)
        with _query_start_lock:
            original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions)
            try:
                return self.start(writer)
            finally:
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def stream_to_table(
    df: DataFrame, path: str, config: StreamRun, partition_by: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics.

    Readers see only the files in the sink's metadata log, so batch jobs must not write to `path`.
    """
    writer = df.writeStream.format("parquet").option("path", path)
    return config.start(writer.partitionBy(partition_by) if partition_by else writer)


def emit_updates(
    agg_df: DataFrame, path: str | None, config: StreamRun
) -> StreamingQuery:
    """Append each micro-batch's updated groups to a changelog, or print them if `path` is None.

    Each entry contains a group's full state and its `batch_id`, so a replayed batch only adds
    duplicate entries. Use `read_latest_updates` to read the current state.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_table(batch_df.withColumn("batch_id", lit(batch_id).cast("long")), path)

    writer = agg_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(append_batch) if path else writer.format("console")
    return config.start_stateful(agg_df.sparkSession, writer)


def read_latest_updates(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest state of each group from a changelog written by `emit_updates`."""
    return latest_per_key(read_table(spark, path), keys, ["batch_id"]).drop("batch_id")


def stream_to_snapshot_table(
    agg_df: DataFrame, path: str, config: StreamRun
) -> StreamingQuery:
    """Overwrite a table with a streaming aggregation's complete result after each micro-batch."""
    job_versions = JobVersions(agg_df.sparkSession)

    def write_snapshot(snapshot_df: DataFrame, _batch_id: int) -> None:
        job_versions.add(replace_table(snapshot_df, path))

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return config.start_stateful(agg_df.sparkSession, writer)
