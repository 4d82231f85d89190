"""Streaming readers for message sources and stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, xxhash64
from pyspark.sql.types import StructType

from wardlake.schemas import MESSAGE_SCHEMA
from wardlake.sources.files import HadoopFileSystems, literal
from wardlake.sources.versions import Versions

_OFFSET_BITS = 48


def read_messages(
    spark: SparkSession,
    source_format: str,
    location: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a message stream with columns `message_id`, `arrived_at` and `payload`.

    `options` are passed to Spark's stream reader. Supported values of `source_format`:

    - 'kafka': `location` is the topic, and `options` must include `kafka.bootstrap.servers`. A new
      job starts at the latest offsets by default. Requires Spark's Kafka connector.
    - 'text': each line of the files at `location` is a payload, and `arrived_at` is the file's
      modification time. The ID hashes the file name and line, so lines within a file are unordered.
    - any other file format: the files at `location` must already contain the three columns.
    """
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if source_format == "kafka":
        return as_messages(reader.option("subscribe", location).load())
    if source_format != "text":
        return reader.schema(MESSAGE_SCHEMA).load(_file_pattern(spark, location))
    return reader.load(_file_pattern(spark, location)).select(
        xxhash64("_metadata.file_name", "value").alias("message_id"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("payload"),
    )


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, with IDs that are stable across replays."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return kafka_df.select(
        message_id.alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    partition_by: str = "ingestion_date",
) -> DataFrame:
    """Read an append-only table as a stream: existing rows first, then newly appended rows.

    By default, all existing rows are read in one micro-batch. The watermark only advances between
    batches, so none of them is treated as late, regardless of file order. Jobs without a watermark
    can set `files_per_batch` to checkpoint their progress through a large backlog.

    `partition_by` is the table's partition column, if any, even if no partitions exist yet.
    Versioned tables raise ValueError because their rewritten files don't identify which rows
    changed; use `stream_versions` for those.
    """
    if Versions(spark, path).current():
        raise ValueError(
            f"{path} is rewritten, not appended to; follow its versions instead"
        )
    # Micro-batches put the partition column last and are matched to the stream schema by position.
    # Spark can't infer partitioning from an empty table, so the column must be declared last.
    ordered_fields = sorted(schema, key=lambda field: field.name == partition_by)
    reader = spark.readStream.schema(StructType(ordered_fields))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_file_pattern(spark, path)).select(*schema.names)


def stream_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """Stream the `version` numbers of a versioned table as they are committed."""
    return spark.readStream.json(
        Versions(spark, table_path).commits.folder, "version int"
    )


def _file_pattern(spark: SparkSession, path: str) -> str:
    """Build a glob for `path`, since the streaming source only accepts a single file as a glob."""
    fs = HadoopFileSystems(spark)
    if fs.is_folder(path) or not fs.exists(path):
        return literal(path)
    parent_dir, separator, file_name = literal(path).rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
