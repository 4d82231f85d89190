"""Silver layer: one normalized, current record per patient.

Normalization uppercases and trims strings. Values are not range-checked or corrected, and a
patient's row always comes from a single source record, including its nulls.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from wardlake.functions.numbers import finite_or_null, holds
from wardlake.functions.text import concat_matching_names
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.operators.records import (
    latest_per_key,
    normalize_strings,
    drop_missing_keys,
)
from wardlake.plans.bronze import read_bronze, read_streamed
from wardlake.plans.loads import LoadLog
from wardlake.schemas import PATIENT, SILVER_SCHEMA
from wardlake.sources.tables import (
    cluster_table,
    read_table,
    read_version,
    replace_table,
    upsert_table,
)
from wardlake.sources.versions import Version, Versions

PATIENT_KEY = "patient_id"
RECENCY_COLUMNS = ("ingestion_timestamp", "record_seq")
PARTITION_COLUMN = "source_system"

_MERGED_BEFORE_KEY = "bronze_merged_before"
_LOADS_SEEN_KEY = "bronze_ingests_seen"
_OPEN_LOADS_KEY = "bronze_open_loads"
_STREAMED_ROWS_KEY = "streamed_rows_by_day"


@dataclass(frozen=True)
class MergeReport:
    """Row counts for one incremental merge, and the resulting Silver totals."""

    records_read: int
    inserted: int
    updated: int
    silver_rows: int
    silver_billing: float | None


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read the current Silver table, or a plain Parquet export of one."""
    return read_table(spark, silver_path, SILVER_SCHEMA).select(*SILVER_SCHEMA.names)


def get_latest_records(
    records: DataFrame, order_by: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the latest record for each patient, normalized. Records without an ID are dropped.

    IDs are normalized first, so ' pat_1 ' and 'PAT_1' are the same patient. Other string columns
    are normalized after deduplication, when fewer rows remain.
    """
    keyed_records = normalize_strings(
        drop_missing_keys(records, [PATIENT_KEY]), [PATIENT_KEY]
    )
    string_columns = [
        name
        for name, dtype in records.dtypes
        if dtype == "string" and name != PATIENT_KEY
    ]
    return normalize_strings(
        latest_per_key(keyed_records, [PATIENT_KEY], order_by), string_columns
    )


def restore_silver(patients: DataFrame, silver_path: str) -> Version:
    """Overwrite Silver with already curated rows, one per patient.

    Use this to restore a backup or migrate a table from another format. The next merge clusters it.
    """
    return replace_table(
        patients.select(*SILVER_SCHEMA.names), silver_path, PARTITION_COLUMN
    )


def refresh_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    since: date | None = None,
    streamed_path: str | None = None,
) -> Version:
    """Upsert each patient's latest Bronze record into Silver, creating the table if needed.

    The record replaces the existing row even if that row is newer; no rows are deleted. With
    `since`, only records ingested on or after that date are read. Messages stored at
    `streamed_path` are included. The merge is atomic and idempotent, and leaves Silver compacted
    and clustered by patient ID.
    """
    records = _union_batch_and_stream(
        read_bronze(spark, bronze_path), read_streamed(spark, streamed_path)
    )
    return upsert_table(
        _get_latest_updates(_filter_by_ingestion_date(records, since, None)),
        silver_path,
        [PATIENT_KEY],
        PARTITION_COLUMN,
    )


def merge_new_days(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    before: date | None = None,
    streamed_path: str | None = None,
) -> MergeReport:
    """Merge unprocessed Bronze date partitions into Silver, up to but excluding `before`.

    The watermark is committed together with the data, so an interrupted run resumes from the
    correct date. A merged date is reprocessed when a load (even an unfinished one) or the stream
    at `streamed_path` has added rows to it.
    """
    version = Versions(spark, silver_path).current()
    streamed = read_streamed(spark, streamed_path)
    since, progress = _plan_incremental_read(
        version.notes if version else {}, LoadLog(spark, bronze_path), streamed
    )
    records = _filter_by_ingestion_date(
        _union_batch_and_stream(read_bronze(spark, bronze_path), streamed),
        since,
        before,
    )
    records_read, max_date = records.agg(count("*"), F.max("ingestion_date")).first()
    rows_before = read_version(spark, version).count() if version else 0
    upserted = 0
    if records_read or version is None:
        progress[_MERGED_BEFORE_KEY] = (
            max_date and (max_date + timedelta(days=1)).isoformat()
        )
        updates = checkpoint_with_size(_get_latest_updates(records))
        upserted = updates.rows
        version = upsert_table(
            updates, silver_path, [PATIENT_KEY], PARTITION_COLUMN, notes=progress
        )
    rows_after, total_billing = (
        read_version(spark, version)
        .agg(count("*"), F.sum(finite_or_null("cost")))
        .first()
    )
    inserted = rows_after - rows_before
    return MergeReport(
        records_read, inserted, upserted - inserted, rows_after, total_billing
    )


def _plan_incremental_read(
    last_progress: Mapping[str, Any], load_log: LoadLog, streamed: DataFrame | None
) -> tuple[date | None, dict[str, Any]]:
    """Return the first date to read given `last_progress`, and the progress to commit afterwards.

    Call this before listing Bronze, so rows that arrive in between are reprocessed, not skipped.
    """
    load_count = load_log.count()
    open_loads = last_progress.get(_OPEN_LOADS_KEY, {})
    load_ids = [
        *map(int, open_loads),
        *range(last_progress.get(_LOADS_SEEN_KEY, 0) + 1, load_count + 1),
    ]
    states = {str(load_id): load_log.state(load_id) for load_id in load_ids}
    changed_dates = [
        load.first_day
        for load_id, load in states.items()
        if load.rows != open_loads.get(load_id, 0)
    ]

    ingestion_date = col("ingestion_date").cast("string")
    streamed_counts = (
        {}
        if streamed is None
        else dict(streamed.groupBy(ingestion_date).count().collect())
    )
    changed_dates += [
        day
        for day, _ in streamed_counts.items()
        - last_progress.get(_STREAMED_ROWS_KEY, {}).items()
    ]
    progress = {
        _LOADS_SEEN_KEY: load_count,
        _OPEN_LOADS_KEY: {
            load_id: load.rows
            for load_id, load in states.items()
            if not load.is_finished
        },
        _STREAMED_ROWS_KEY: streamed_counts,
    }
    watermark = last_progress.get(_MERGED_BEFORE_KEY)
    return watermark and date.fromisoformat(min([watermark, *changed_dates])), progress


def _union_batch_and_stream(bronze: DataFrame, streamed: DataFrame | None) -> DataFrame:
    """Union batch and streaming records by column name, filling missing columns with null."""
    batch_records = bronze.withColumn("is_message", lit(False))
    if streamed is None:
        return batch_records
    messages = streamed.withColumnRenamed("message_id", "record_seq").drop(
        "message_timestamp"
    )
    return batch_records.unionByName(messages.withColumn("is_message", lit(True)), True)


def _get_latest_updates(records: DataFrame) -> DataFrame:
    """Return the latest batch or streaming record for each patient.

    Ties on ingestion time prefer streaming records, then the highest `record_seq`.
    """
    latest = get_latest_records(
        records, ("ingestion_timestamp", "is_message", "record_seq")
    )
    return latest.drop("is_message", "record_seq")


def _filter_by_ingestion_date(
    bronze: DataFrame, since: date | None, before: date | None
) -> DataFrame:
    if since:
        bronze = bronze.where(col("ingestion_date") >= since)
    return bronze.where(col("ingestion_date") < before) if before else bronze


def preview_merge(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Dry-run `refresh_silver` and return the planned action for each patient in `bronze`.

    `merge_action` is 'insert', 'update' or 'unchanged'. `changed_columns` lists the columns that
    differ from the existing row. `overwrites_newer` flags an existing row that is more recent than
    its replacement.
    """
    compare_columns = [
        name for name in (*PATIENT.names, "source_system") if name != PATIENT_KEY
    ]
    existing = silver.select(
        PATIENT_KEY, struct(*compare_columns, "ingestion_timestamp").alias("stored")
    )
    is_new = col("stored").isNull()
    changed_columns = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("stored")[name]) for name in compare_columns}
    )
    action = (
        when(is_new, "insert")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
    )
    is_older = col("ingestion_timestamp") < col("stored.ingestion_timestamp")
    return (
        get_latest_records(bronze)
        .join(existing, PATIENT_KEY, "left")
        .select(
            PATIENT_KEY,
            action.alias("merge_action"),
            when(~is_new, changed_columns).alias("changed_columns"),
            holds(is_older).alias("overwrites_newer"),
        )
    )


def compact_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Compact Silver into files with disjoint ID ranges, so a lookup reads one file per partition.

    Returns the rows with `file_first_id`, the minimum patient ID in each row's new file.
    """
    compacted = read_version(
        spark, cluster_table(spark, silver_path, [PATIENT_KEY]), file_column="_file"
    )
    file_min_ids = compacted.groupBy("_file").agg(
        F.min(PATIENT_KEY).alias("file_first_id")
    )
    return join_lookup(compacted, checkpoint_with_size(file_min_ids), ["_file"]).drop(
        "_file"
    )
