"""Stateful streaming aggregation jobs.

Windowed jobs log every window updated by a micro-batch, including open windows. Read the current
values with `wardlake.streaming.sinks.read_latest_updates`. If no path is given, they write to the
console instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.numbers import finite_or_null, holds
from wardlake.functions.parsing import parse_as
from wardlake.functions.times import MICROS_PER_DAY, hours_between
from wardlake.operators.outliers import ZSCORE_THRESHOLD, Baseline
from wardlake.operators.records import drop_missing_keys
from wardlake.plans.gold import GRAIN
from wardlake.quality.rules import RECORD_CHECKS
from wardlake.schemas import PAYLOAD_SCHEMA
from wardlake.streaming.messages import clean_messages, decode_messages
from wardlake.streaming.sinks import StreamRun, emit_updates, stream_to_snapshot_table
from wardlake.streaming.windows import (
    aggregate_by_window,
    compute_sliding_window_stats,
    apply_watermark,
)

# Spark treats any event time before 1970 as late. Sender timestamps are shifted forward by a whole
# number of days during aggregation, enough to move even year 1 past the Unix epoch.
_CALENDAR_SHIFT_MICROS = 720_000 * MICROS_PER_DAY


def start_cost_windows(
    records: DataFrame, path: str | None, run: StreamRun
) -> StreamingQuery:
    """Compute sliding-window cost statistics over append-only records by ingestion time.

    For a Silver table rewritten by merges, use `wardlake.streaming.silver.start_silver_windows`.
    """
    watermarked_df = apply_watermark(records, "ingestion_timestamp")
    windows_df = compute_sliding_window_stats(
        watermarked_df, "ingestion_timestamp", "cost"
    ).drop("cost_count")
    return emit_updates(windows_df, path, run)


def start_sender_windows(
    messages: DataFrame,
    path: str | None,
    run: StreamRun,
    max_lead_hours: float | None = None,
) -> StreamingQuery:
    """Compute sliding-window cost statistics using the sender's timestamp as event time.

    Every message with a valid UTC timestamp, such as 2025-03-29T08:15:00Z, is included unless it is
    late. A sender whose clock runs far ahead advances the watermark and makes subsequent messages
    late. If that is the greater risk, set `max_lead_hours` to drop messages timestamped more than
    that many hours after their arrival.
    """
    sent_at = parse_as("message_timestamp", "timestamp")
    events_df = (
        decode_messages(messages)
        .withColumn("sent_at", sent_at)
        .dropna(subset="sent_at")
    )
    if max_lead_hours is not None:
        events_df = events_df.where(
            hours_between("arrived_at", "sent_at") <= max_lead_hours
        )
    shifted_df = events_df.select(
        _shift_timestamp("sent_at", _CALENDAR_SHIFT_MICROS), "cost"
    )
    windows_df = compute_sliding_window_stats(
        apply_watermark(shifted_df, "sent_at"), "sent_at", "cost"
    )
    bounds = (
        _shift_timestamp(name, -_CALENDAR_SHIFT_MICROS)
        for name in ("window_start", "window_end")
    )
    return emit_updates(
        windows_df.select(*bounds, "record_count", "avg_cost"), path, run
    )


def _shift_timestamp(time_column: str, offset_micros: int) -> Column:
    return timestamp_micros(unix_micros(time_column) + offset_micros).alias(time_column)


def start_spike_detection(
    messages: DataFrame, baseline: Baseline, path: str | None, run: StreamRun
) -> StreamingQuery:
    """Flag sliding windows whose mean cost is more than three standard errors above `baseline`.

    A window is flagged as soon as it exceeds the threshold. If later messages bring its score back
    down, the next update clears `is_spike`.
    """
    watermarked_df = apply_watermark(decode_messages(messages), "arrived_at")
    spike_score = baseline.zscore("avg_cost") * sqrt("cost_count")
    windows_df = compute_sliding_window_stats(
        watermarked_df, "arrived_at", "cost"
    ).select(
        "window_start",
        "window_end",
        "cost_count",
        "avg_cost",
        spike_score.alias("spike_score"),
        holds(spike_score > ZSCORE_THRESHOLD).alias("is_spike"),
    )
    return emit_updates(windows_df, path, run)


def start_quality_monitor(
    messages: DataFrame, path: str | None, run: StreamRun
) -> StreamingQuery:
    """Count malformed messages, and check failures in well-formed ones, per UTC arrival hour."""
    is_well_formed = ~col("is_malformed")
    failure_counts = (
        count_if(is_well_formed & check.violated()).alias(name)
        for name, check in RECORD_CHECKS.items()
        if check.column in PAYLOAD_SCHEMA.names
    )
    hourly_df = aggregate_by_window(
        apply_watermark(clean_messages(messages), "arrived_at"),
        "arrived_at",
        count("*").alias("message_count"),
        count_if("is_malformed").alias("malformed"),
        *failure_counts,
        size="1 hour",
        slide="1 hour",
    )
    counts_df = hourly_df.withColumnRenamed("window_start", "hour_start").drop(
        "window_end"
    )
    return emit_updates(counts_df, path, run)


def start_live_summary(
    messages: DataFrame, summary_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a message and billing summary table at the Gold grain, including all late data."""
    cost = finite_or_null("cost")
    summary_df = (
        drop_missing_keys(clean_messages(messages), ["patient_id"])
        .groupBy(*GRAIN)
        .agg(
            count("*").alias("record_count"),
            avg("age").alias("avg_age"),
            F.sum(cost).alias("total_billing"),
            avg(cost).alias("avg_billing"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    return stream_to_snapshot_table(summary_df, summary_path, run)
