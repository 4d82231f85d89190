"""Queries that run each streaming job over a dataset directory until all input is processed."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake import sql_fragments as sql
from wardlake.ml.forests import COST_FOREST
from wardlake.ml.queries import saved_model
from wardlake.operators.outliers import Baseline
from wardlake.plans.queries import MONTH_STARTS, lake_with_silver
from wardlake.plans.silver import merge_new_days, read_silver
from wardlake.schemas import STREAMED_SCHEMA
from wardlake.sources.datasets import TABLE_SCHEMAS, load, table_path
from wardlake.sources.scratch import new_folder
from wardlake.sources.tables import read_table
from wardlake.streaming import feeds, monitors, silver
from wardlake.streaming.sinks import StreamRun, read_latest_updates
from wardlake.streaming.sources import stream_table

FILES_PER_BATCH = 10_000


def _stream_as_single_batch(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Stream a table as a single micro-batch so that no row is treated as late."""
    return stream_table(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def _stream_in_batches(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table in micro-batches so that order-independent jobs checkpoint incrementally."""
    return stream_table(
        spark, table_path(data_dir, table), TABLE_SCHEMAS[table], FILES_PER_BATCH
    )


def _run_to_completion(
    spark: SparkSession,
    start: Callable[[str, StreamRun], StreamingQuery],
    path: str | None = None,
) -> str:
    """Run a job until all available input is processed and return its output path."""
    path = path or new_folder(spark, "stream")
    parallelism = spark.sparkContext.defaultParallelism
    config = StreamRun(
        new_folder(spark, "progress"), catch_up=True, state_partitions=parallelism
    )
    start(path, config).awaitTermination()
    return path


def _cost_baseline(spark: SparkSession, data_dir: str) -> Baseline:
    return Baseline.of(load(spark, data_dir, "silver_patients"), "cost")


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the decoded messages to a Bronze table and return the stored rows."""
    messages = _stream_in_batches(spark, data_dir, "patient_messages")
    path = _run_to_completion(spark, partial(feeds.start_ingestion, messages))
    return read_table(spark, path, STREAMED_SCHEMA).drop(
        "source_system", "ingestion_date"
    )


STREAM_INGEST_BRONZE_SQL = f"""
SELECT * EXCLUDE (arrived_at, is_malformed), arrived_at AS ingestion_timestamp
FROM {sql.DECODED_MESSAGES}
"""


def stream_masked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages with hashed IDs and age ranges, and return the stored feed."""
    messages = _stream_in_batches(spark, data_dir, "patient_messages")
    job = partial(feeds.start_masked_feed, messages)
    return read_table(spark, _run_to_completion(spark, job))


STREAM_MASKED_FEED_SQL = f"""
SELECT message_id, arrived_at, sha256(patient_id) AS patient_id_hash,
    {sql.age_range()} AS age_range, gender, department, diagnosis_code, cost
FROM {sql.NORMALIZED_MESSAGES} WHERE patient_id IS NOT NULL
"""


def stream_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for messages whose cost is anomalous relative to the Silver baseline."""
    messages = _stream_in_batches(spark, data_dir, "patient_messages")
    job = partial(feeds.start_cost_alerts, messages, _cost_baseline(spark, data_dir))
    return read_table(spark, _run_to_completion(spark, job))


STREAM_COST_ALERTS_SQL = f"""
SELECT * FROM (
    SELECT message_id, arrived_at, patient_id, department, cost, {sql.COST_ZSCORE} AS cost_zscore
    FROM {sql.NORMALIZED_MESSAGES})
WHERE abs(cost_zscore) > 3
"""


def stream_cost_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages with the saved cost model and return the predicted and billed costs."""
    model_path = saved_model(load(spark, data_dir, "silver_patients"), COST_FOREST)
    messages = _stream_in_batches(spark, data_dir, "patient_messages")
    job = partial(feeds.start_cost_scoring, messages, model_path)
    return read_table(spark, _run_to_completion(spark, job))


def stream_cost_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver and return the final cost statistics per five-minute sliding window."""
    job = partial(
        silver.start_silver_windows, spark, lake_with_silver(spark, data_dir).silver
    )
    return silver.read_current_windows(spark, _run_to_completion(spark, job))


STREAM_COST_WINDOWS_SQL = f"""
SELECT window_start, window_end, avg({sql.FINITE_COST}) AS avg_cost, stddev_samp({sql.FINITE_COST}) AS std_cost,
    count(*) AS record_count
FROM {sql.explode_sliding_windows("silver_patients", "ingestion_timestamp")} GROUP BY ALL
"""


def stream_late_message_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sliding-window cost statistics, using sender timestamps as event time."""
    messages = _stream_as_single_batch(spark, data_dir, "patient_messages")
    job = partial(monitors.start_sender_windows, messages)
    return read_latest_updates(spark, _run_to_completion(spark, job), ["window_start"])


STREAM_LATE_MESSAGE_WINDOWS_SQL = f"""
WITH timed AS (
    SELECT cost, try_strptime(message_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS sent_at
    FROM {sql.DECODED_MESSAGES} WHERE length(message_timestamp) = 20 AND sent_at IS NOT NULL)
SELECT window_start, window_end, count(*) AS record_count, avg({sql.FINITE_COST}) AS avg_cost
FROM {sql.explode_sliding_windows("timed", "sent_at")} GROUP BY ALL
"""


def stream_window_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows whose final state is a spike above the Silver cost baseline."""
    baseline = _cost_baseline(spark, data_dir)
    messages = _stream_as_single_batch(spark, data_dir, "patient_messages")
    job = partial(monitors.start_spike_detection, messages, baseline)
    windows_df = read_latest_updates(
        spark, _run_to_completion(spark, job), ["window_start"]
    )
    return windows_df.where("is_spike").drop("is_spike")


STREAM_WINDOW_SPIKES_SQL = f"""
SELECT * FROM (
    SELECT *, (avg_cost - {sql.COST_MEAN}) * sqrt(cost_count) / {sql.COST_STDDEV} AS spike_score
    FROM (SELECT window_start, window_end, count(*) AS cost_count, avg(cost) AS avg_cost
          FROM {sql.explode_sliding_windows(sql.DECODED_MESSAGES, "arrived_at")}
          WHERE isfinite(cost) GROUP BY ALL))
WHERE spike_score > 3
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final hourly counts of malformed messages and failed quality checks."""
    messages = _stream_as_single_batch(spark, data_dir, "patient_messages")
    job = partial(monitors.start_quality_monitor, messages)
    return read_latest_updates(spark, _run_to_completion(spark, job), ["hour_start"])


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
    count(*) AS message_count, count(*) FILTER (is_malformed) AS malformed,
    count(*) FILTER (patient_id IS NULL AND NOT is_malformed) AS null_id,
    count(*) FILTER ({sql.BAD_AGE}) AS bad_age, count(*) FILTER ({sql.BAD_COST}) AS bad_cost,
    count(*) FILTER ({sql.BAD_GENDER}) AS bad_gender,
    count(*) FILTER ({sql.BAD_DIAGNOSIS}) AS bad_diagnosis
FROM {sql.NORMALIZED_MESSAGES} GROUP BY ALL
"""


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final streaming summary of messages and billing at the Gold grain."""
    messages = _stream_in_batches(spark, data_dir, "patient_messages")
    job = partial(monitors.start_live_summary, messages)
    return read_table(spark, _run_to_completion(spark, job))


STREAM_GOLD_SUMMARY_SQL = f"""
SELECT department, gender, diagnosis_code, count(*) AS record_count, avg(age) AS avg_age,
    sum({sql.FINITE_COST}) AS total_billing, avg({sql.FINITE_COST}) AS avg_billing,
    max(arrived_at) AS last_arrival
FROM {sql.NORMALIZED_MESSAGES} WHERE patient_id IS NOT NULL GROUP BY ALL
"""


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the Bronze stream into Silver and return the resulting latest row per patient."""
    records = _stream_as_single_batch(spark, data_dir, "bronze_records")
    job = partial(silver.start_silver_upsert, records)
    return read_silver(
        spark, _run_to_completion(spark, job, lake_with_silver(spark, data_dir).silver)
    )


STREAM_SILVER_UPSERT_SQL = f"""
SELECT {sql.SILVER_COLUMNS}
FROM (SELECT * FROM silver_patients UNION ALL BY NAME SELECT * FROM {sql.LATEST_BRONZE})
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY ingestion_timestamp DESC, record_seq DESC NULLS LAST) = 1
"""


def stream_live_silver_updates(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Stream window updates while merging Bronze into Silver, one cutoff date at a time.

    Returns the full update history: one row per `silver_version` and cost window it changed.
    For each window, the row with the highest version contains the final statistics.
    """
    lake = lake_with_silver(spark, data_dir)
    updates_path = new_folder(spark, "stream")
    config = StreamRun(new_folder(spark, "progress"))
    query = silver.start_silver_window_updates(spark, lake.silver, updates_path, config)
    try:
        for cutoff in (*cutoffs, None):
            query.processAllAvailable()
            merge_new_days(
                spark, table_path(data_dir, "bronze_records"), lake.silver, cutoff
            )
        query.processAllAvailable()
    finally:
        query.stop()
    return silver.read_window_history(spark, updates_path)
