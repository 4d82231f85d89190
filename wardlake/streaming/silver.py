"""Streaming upserts into Silver, and windowed aggregations that track changes to Silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.numbers import finite_or_null, sum_or_zero
from wardlake.functions.times import MICROS_PER_MINUTE
from wardlake.operators.records import latest_per_key
from wardlake.plans.silver import (
    PATIENT_KEY,
    PARTITION_COLUMN,
    RECENCY_COLUMNS,
    get_latest_records,
)
from wardlake.sources.files import HadoopFileSystems, join
from wardlake.sources.scratch import checkpoint
from wardlake.sources.tables import (
    append_table,
    read_table,
    read_version,
    replace_table,
    upsert_table,
)
from wardlake.sources.versions import (
    MAX_RETAINED_VERSIONS,
    JobVersions,
    Version,
    Versions,
)
from wardlake.streaming.sinks import StreamRun
from wardlake.streaming.sources import stream_versions
from wardlake.streaming.windows import (
    LATE_MINUTES,
    WINDOW_MINUTES,
    WINDOW_SLIDE,
    aggregate_by_window,
)

_LOADED_AT = "ingestion_timestamp"


def upsert_latest_records(records: DataFrame, silver_path: str) -> Version:
    """Upsert raw records into Silver, keeping the latest row for each patient.

    Silver stores that row's `record_seq` as a tiebreaker for later batches, with nulls ranked last.
    The upsert is therefore idempotent and independent of batch order. Small batches are merged
    without shuffling existing rows.
    """
    updates_df = get_latest_records(records)
    return upsert_table(
        updates_df,
        silver_path,
        [PATIENT_KEY],
        PARTITION_COLUMN,
        RECENCY_COLUMNS,
        cluster=False,
    )


def start_silver_upsert(
    records: DataFrame,
    silver_path: str,
    run: StreamRun,
    keep_versions: int = MAX_RETAINED_VERSIONS,
) -> StreamingQuery:
    """Upsert a stream of raw records into Silver; a late record never overwrites a newer row.

    Each micro-batch publishes a full table version, so use a long trigger interval for large
    tables. Of the versions it has published since startup, the job retains the latest
    `keep_versions` and deletes the rest. Readers must finish within that many batches.
    """
    job_versions = JobVersions(records.sparkSession, keep_versions)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        job_versions.add(upsert_latest_records(batch_df, silver_path))

    return run.start(records.writeStream.foreachBatch(upsert_batch))


def start_silver_windows(
    spark: SparkSession, silver_path: str, updates_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain sliding-window cost statistics for Silver, accepting rows up to ten minutes late."""
    return start_silver_window_updates(
        spark, silver_path, updates_path, run, LATE_MINUTES
    )


def start_silver_window_updates(
    spark: SparkSession,
    silver_path: str,
    updates_path: str,
    run: StreamRun,
    late_minutes: int | None = None,
) -> StreamingQuery:
    """Log updated cost statistics for each sliding window changed by a new Silver version.

    The source is the table's commit log, so the job sees changes from any writer, and only once
    they are committed. Each micro-batch reads only the latest version and compares its per-minute
    aggregates with the state saved in the checkpoint directory. If `late_minutes` is set, windows
    ending more than that many minutes before the latest row are closed: their state is evicted
    and their rows are no longer read.
    """
    silver_store = Versions(spark, silver_path)
    state_path = join(run.checkpoint_path, "minutes")
    job_versions = JobVersions(spark, keep=1)

    def emit_changes(commits_df: DataFrame, _batch_id: int) -> None:
        current = silver_store.get(commits_df.agg(F.max("version")).first()[0])
        if not HadoopFileSystems(spark).exists(
            current.path
        ):  # Version expired while the job was stopped
            current = silver_store.current()
        state_version = Versions(spark, state_path).current()
        notes = (
            state_version.notes
            if state_version
            else {"silver_version": 0, "open_from": None}
        )
        if notes["silver_version"] >= current.number:
            return
        cutoff_micros = notes["open_from"]
        silver_df = read_version(spark, current).where(
            _is_at_or_after(_LOADED_AT, cutoff_micros)
        )
        minute_stats_df = checkpoint(aggregate_by_minute(silver_df))
        changed_df = changed_windows(
            state_version and read_version(spark, state_version), minute_stats_df
        )
        changed_df = changed_df.where(_is_at_or_after("window_start", cutoff_micros))
        append_table(
            changed_df.selectExpr(f"{current.number} AS silver_version", "*"),
            updates_path,
        )

        if late_minutes is not None:
            lookback_micros = (late_minutes + WINDOW_MINUTES - 1) * MICROS_PER_MINUTE
            next_cutoff = greatest(
                F.max(unix_micros("minute")) - lookback_micros, lit(cutoff_micros)
            )
            cutoff_micros = minute_stats_df.agg(next_cutoff).first()[0]
        notes = {"silver_version": current.number, "open_from": cutoff_micros}
        job_versions.add(
            replace_table(
                minute_stats_df.where(_is_at_or_after("minute", cutoff_micros)),
                state_path,
                notes=notes,
            )
        )

    return run.start(
        stream_versions(spark, silver_path).writeStream.foreachBatch(emit_changes)
    )


def aggregate_by_minute(patients_df: DataFrame) -> DataFrame:
    """Compute row count, combined row hash and cost count/mean/variance per ingestion minute."""
    cost = finite_or_null("cost")
    minute_stats_df = aggregate_by_window(
        patients_df.withColumn("row_hash", xxhash64(PATIENT_KEY, _LOADED_AT, "cost")),
        _LOADED_AT,
        count("*").alias("rows"),
        bit_xor("row_hash").alias("hash"),
        count(cost).alias("costs"),
        avg(cost).alias("mean"),
        var_pop(cost).alias("variance"),
        size=WINDOW_SLIDE,
    )
    return minute_stats_df.withColumnRenamed("window_start", "minute").drop(
        "window_end"
    )


def changed_windows(previous_df: DataFrame | None, current_df: DataFrame) -> DataFrame:
    """Return new cost statistics for windows that differ between two `aggregate_by_minute` results.

    A merge changes a patient's ingestion time, so the sliding windows that previously contained
    the row also change. A window that becomes empty has a `record_count` of 0. Changes are detected
    by XORing the per-minute hashes, which cancel out for unchanged minutes.
    """
    minute_stats_df = (
        current_df
        if previous_df is None
        else current_df.unionByName(previous_df.select("minute", "hash"), True)
    )
    cost_count = col("costs")
    moments = struct("costs", "mean", "variance")
    windows_df = aggregate_by_window(
        minute_stats_df,
        "minute",
        bit_xor("hash").alias("difference"),
        sum_or_zero("rows").alias("record_count"),
        F.sum(cost_count).alias("costs"),
        try_divide(F.sum(cost_count * col("mean")), F.sum(cost_count)).alias(
            "avg_cost"
        ),
        collect_list(when(cost_count > 0, moments)).alias("minutes"),
    )

    def add_squared_deviations(acc: Column, minute_stats: Column) -> Column:
        mean_diff = minute_stats["mean"] - col("avg_cost")
        return acc + minute_stats["costs"] * (
            minute_stats["variance"] + mean_diff * mean_diff
        )

    sum_of_squares = aggregate("minutes", lit(0.0), add_squared_deviations)
    stddev = when(cost_count > 1, sqrt(sum_of_squares / (cost_count - 1)))
    return windows_df.where(col("difference") != 0).select(
        "window_start",
        "window_end",
        "avg_cost",
        stddev.alias("std_cost"),
        "record_count",
    )


def read_window_history(spark: SparkSession, updates_path: str) -> DataFrame:
    """Read the log written by `start_silver_window_updates`, deduplicating replayed batches."""
    return read_table(spark, updates_path).dropDuplicates(
        ["silver_version", "window_start"]
    )


def read_current_windows(spark: SparkSession, updates_path: str) -> DataFrame:
    """Return the latest logged statistics for each non-empty window."""
    latest_df = latest_per_key(
        read_table(spark, updates_path), ["window_start"], ["silver_version"]
    )
    return latest_df.where(col("record_count") > 0).drop("silver_version")


def _is_at_or_after(time_column: str, cutoff_micros: int | None) -> Column:
    if cutoff_micros is None:
        return lit(True)
    return col(time_column) >= timestamp_micros(lit(cutoff_micros))
