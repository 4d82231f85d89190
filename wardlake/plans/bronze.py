"""Bronze layer: the append-only history of all raw records, stored as delivered."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wardlake.functions.numbers import finite_or_null
from wardlake.functions.times import utc_date
from wardlake.operators.lookups import SizedDataFrame, join_lookup, checkpoint_with_size
from wardlake.operators.records import add_audit_columns
from wardlake.plans.loads import LoadLog
from wardlake.schemas import (
    BRONZE_SCHEMA,
    DATE,
    LANDING_FIELDS,
    LONG,
    PATIENT,
    STREAMED_SCHEMA,
    TEXT,
    record,
)
from wardlake.sources.deliveries import (
    PARSERS,
    find_deliveries,
    list_part_files,
    iter_path_batches,
)
from wardlake.sources.files import HadoopFileSystems
from wardlake.sources.inference import (
    DELIVERED_COLUMN,
    DeliveredColumn,
    delivered_type,
    extract_named_values,
    with_delivered_struct,
)
from wardlake.sources.readers import read_lines
from wardlake.sources.tables import append_table, read_table

log = logging.getLogger(__name__)

_ORIGIN = record(ingest_id=TEXT, file_id=LONG)


def ingest(
    spark: SparkSession,
    source_path: str,
    source_system: str,
    bronze_path: str,
    at: datetime | None = None,
    extra_fields: StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Append a source file or landing directory to Bronze and return the ingestion receipts.

    CSV and JSON Lines are parsed with the patient schema plus any `extra_fields`, which remain in
    the schema for later loads. With `infer`, every source column is also stored unchanged with its
    inferred type; see `read_delivered`. Rows are tagged with their ingestion time and source system
    and partitioned by `ingestion_date`. Nothing is cleaned or deduplicated, so a file loaded twice
    is stored twice. `ingest_id` and `file_id` trace each row to this call and its delivery.

    Each delivery gets one receipt, reporting whether it was `accepted` and how many of its rows
    are in Bronze. Files with unsupported extensions are rejected without blocking the others.
    Concurrent ingests are supported.
    """
    deliveries = find_deliveries(spark, source_path, source_system, at)
    load_log = LoadLog(spark, bronze_path)
    ingest_id = uuid.uuid4().hex
    all_dates = set()
    fields = load_log.fields(extra_fields)
    HadoopFileSystems(spark).make_folder(bronze_path)
    for paths_by_format in iter_path_batches(deliveries):
        part_files = checkpoint_with_size(
            list_part_files(deliveries, [*chain(*paths_by_format.values())])
        )
        if not part_files.rows:
            continue
        records, inferred_columns = _read_parts(
            part_files, paths_by_format, fields, infer
        )
        seq_count, dates = part_files.frame.agg(
            F.max("_stop"), collect_set(utc_date("received_at"))
        ).first()
        load_id, first_seq = load_log.begin(seq_count, dates, fields, inferred_columns)
        lineage_columns = {
            "record_seq": col("record_seq") + first_seq,
            "ingest_id": lit(ingest_id),
        }
        append_table(
            records.withColumns(lineage_columns),
            bronze_path,
            partition_by="ingestion_date",
        )
        load_log.finish(load_id)
        all_dates.update(dates)
    if rejected_count := deliveries.where(col("file_format").isNull()).count():
        log.warning(
            "Rejected %d deliveries: only .csv and .json files are loaded",
            rejected_count,
        )
    bronze = read_table(spark, bronze_path, record(_ORIGIN, ingestion_date=DATE))
    is_current_ingest = col("ingestion_date").isin(sorted(all_dates)) & (
        col("ingest_id") == ingest_id
    )
    return _build_ingestion_receipts(deliveries, bronze.where(is_current_ingest))


def restore_bronze(records: DataFrame, bronze_path: str) -> None:
    """Initialize a new Bronze table from raw records that already have audit columns."""
    load_log = LoadLog(records.sparkSession, bronze_path)
    if load_log.count():
        raise FileExistsError(
            f"{bronze_path} has loads already, whose numbers these might repeat"
        )
    last_seq, dates = records.agg(
        F.max("record_seq"), collect_set("ingestion_date")
    ).first()
    HadoopFileSystems(records.sparkSession).make_folder(bronze_path)
    if dates:
        load_id, _ = load_log.begin(last_seq + 1, dates, PATIENT, delivered=())
        rebalanced = records.select(*BRONZE_SCHEMA.names).hint(
            "rebalance", "ingestion_date"
        )
        append_table(rebalanced, bronze_path, partition_by="ingestion_date")
        load_log.finish(load_id)


def bronze_schema(spark: SparkSession, bronze_path: str) -> StructType:
    """Return the schema of all fields ingested so far, followed by the audit columns."""
    return record(LoadLog(spark, bronze_path).fields(), **LANDING_FIELDS)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read all raw records. Fields added by schema evolution are null in earlier loads.

    Filtering on `ingestion_date` enables partition pruning.
    """
    schema = bronze_schema(spark, bronze_path)
    return read_table(spark, bronze_path, schema).select(*schema.names)


def read_streamed(spark: SparkSession, streamed_path: str | None) -> DataFrame | None:
    """Read the stored stream messages, or return None if the path is unset or doesn't exist."""
    if streamed_path and HadoopFileSystems(spark).exists(streamed_path):
        return read_table(spark, streamed_path, STREAMED_SCHEMA)
    return None


def read_delivered(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read each raw record's origin and audit columns, plus its `delivered` struct.

    The struct has one field, such as `age_integer`, per column name and type inferred by any load.
    """
    columns = LoadLog(spark, bronze_path).delivered()
    inferred_fields = {DELIVERED_COLUMN: delivered_type(columns)} if columns else {}
    return read_table(
        spark, bronze_path, record(_ORIGIN, **inferred_fields, **LANDING_FIELDS)
    )


def profile_delivered_columns(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Profile each file's non-empty inferred columns: type, value count and, if numeric, sum."""

    def build_profile_entry(column: DeliveredColumn) -> Column:
        value = col(DELIVERED_COLUMN)[column.stored_name]
        numeric_value = value if column.kind in ("integer", "number") else lit(None)
        entry = struct(
            lit(column.name), lit(column.kind), numeric_value.cast("double").alias("n")
        )
        return when(value.isNotNull(), entry)

    entries = array(*map(build_profile_entry, LoadLog(spark, bronze_path).delivered()))
    entries = entries.cast(
        "array<struct<column_name: string, value_kind: string, number: double>>"
    )
    return (
        read_delivered(spark, bronze_path)
        .select(*_ORIGIN.names, inline(entries))
        .dropna(subset="column_name")
        .groupBy(*_ORIGIN.names, "column_name", "value_kind")
        .agg(
            count("*").alias("value_count"),
            F.sum(finite_or_null("number")).alias("number_sum"),
        )
    )


def _read_parts(
    part_files: SizedDataFrame,
    paths_by_format: Mapping[str, Sequence[str]],
    fields: StructType,
    infer: bool,
) -> tuple[DataFrame, list[DeliveredColumn]]:
    """Read the part files with one scan per format.

    Returns the records, with audit columns and a zero-based `record_seq`, and the inferred columns.
    """

    def read_format(file_format: str) -> DataFrame:
        lines = read_lines(part_files.frame.sparkSession, paths_by_format[file_format])
        value_columns = (
            [extract_named_values(file_format).alias("_values")] if infer else []
        )
        parsed = PARSERS[file_format](lines, fields)
        return parsed.select("_file", "_position", *fields.names, *value_columns)

    joined = join_lookup(
        reduce(DataFrame.unionByName, map(read_format, paths_by_format)),
        part_files,
        ["_file"],
    )
    records = (
        add_audit_columns(joined, col("source_system"), col("received_at"))
        .withColumn("record_seq", col("_start") + col("_position"))
        .drop("_file", "_position", "_start", "_stop", "received_at")
    )
    return with_delivered_struct(records, "_values") if infer else (records, [])


def _build_ingestion_receipts(deliveries: DataFrame, ingested: DataFrame) -> DataFrame:
    is_accepted = col("file_format").isNotNull()
    return deliveries.join(
        ingested.groupBy("file_id").count(), "file_id", "left"
    ).select(
        "file_id",
        "file_name",
        "source_system",
        "file_format",
        is_accepted.alias("accepted"),
        when(is_accepted, utc_date("received_at")).alias("ingestion_date"),
        coalesce("count", lit(0)).alias("rows_landed"),
    )
