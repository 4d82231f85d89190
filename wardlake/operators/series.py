"""Time series operators: daily record counts, volume drift and gaps between events.

Windows run over one row per day or minute, so their size depends on the time range, not table size.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    stddev_samp,
    unix_seconds,
)

from wardlake.functions.numbers import holds
from wardlake.functions.times import hours_between
from wardlake.sources.scratch import checkpoint


def period_counts(
    df: DataFrame, date_column: str, by: Sequence[str] = (), fill_gaps: bool = False
) -> DataFrame:
    """Return the `record_count` per group and date.

    With `fill_gaps`, missing dates are zero-filled from each group's first date to the last date
    in the whole table.
    """
    counts = df.groupBy(*by, date_column).agg(F.count("*").alias("record_count"))
    if not fill_gaps:
        return counts
    counts = checkpoint(counts)
    max_date = counts.agg(F.max(date_column)).scalar()
    start_dates = counts.groupBy(*by).agg(F.min(date_column).alias("_first"))
    date_spine = start_dates.withColumn("_last", max_date).select(
        *by,
        explode(sequence("_first", "_last")).alias(date_column),
        lit(0).alias("record_count"),
    )
    padded = counts.unionByName(date_spine).groupBy(*by, date_column)
    return padded.agg(F.sum("record_count").alias("record_count"))


def add_trailing_stats(
    df: DataFrame,
    column: str,
    order_by: str,
    window_size: int = 7,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `moving_avg` and the sample `moving_std` over up to `window_size` preceding periods."""
    window = _trailing_window(order_by, window_size, by)
    return df.withColumns(
        {
            "moving_avg": avg(column).over(window),
            "moving_std": stddev_samp(column).over(window),
        }
    )


def detect_volume_drift(
    df: DataFrame,
    date_column: str,
    by: Sequence[str] = (),
    window_size: int = 7,
    sigmas: float = 2.0,
    fill_gaps: bool = False,
) -> DataFrame:
    """Return daily counts with trailing statistics and an `is_drift` flag for spikes and drops.

    A count is flagged when it is strictly more than `sigmas` standard deviations from the trailing
    mean. Nothing is flagged if the window has zero variance or fewer than two rows.
    """
    counts = period_counts(df, date_column, by, fill_gaps)
    is_drift = _exceeds_sigma_threshold(
        col("record_count"), _trailing_window(date_column, window_size, by), sigmas
    )
    stats = add_trailing_stats(counts, "record_count", date_column, window_size, by)
    return stats.withColumn("is_drift", is_drift)


def _trailing_window(order_by: str, window_size: int, by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(order_by).rowsBetween(-window_size, -1)


def _exceeds_sigma_threshold(
    count: Column, window: WindowSpec, sigmas: float
) -> Column:
    """Check |count - mean| > sigmas * stddev, squared and rearranged to use integer arithmetic.

    Small counts often fall exactly on the threshold, where floating-point error could flip the result.
    """
    count = count.cast("decimal(19,0)")
    n = F.count(count).over(window)
    total = F.sum(count).over(window)
    sum_squares = F.sum(count * count).over(window)
    scaled_diff = n * count - total
    scaled_variance = n * sum_squares - total * total
    sigmas_squared = Fraction(str(sigmas)) ** 2
    observed = scaled_diff * scaled_diff * (n - 1) * sigmas_squared.denominator
    return holds(
        (scaled_variance > 0)
        & (observed > scaled_variance * n * sigmas_squared.numerator)
    )


def event_gaps(
    df: DataFrame, time_column: str, by: Sequence[str], max_gap_hours: float
) -> DataFrame:
    """Summarize the gaps between consecutive distinct timestamps in each group.

    Returns `event_count`, `last_event`, `longest_gap_hours` and `late_gaps`, the number of gaps
    strictly longer than `max_gap_hours`.

    A streaming source has nearly as many distinct timestamps as rows, too many to sort in one task,
    so gaps are computed within one-minute buckets first and then between buckets.
    """
    minute = floor(unix_seconds(time_column) / 60)
    event_times = df.select(*by, time_column).dropna(subset=time_column).distinct()
    minute_window = Window.partitionBy(*by, "_minute").orderBy(time_column)
    minute_stats = (
        event_times.withColumn("_minute", minute)
        .withColumn(
            "_gap", hours_between(lag(time_column).over(minute_window), time_column)
        )
        .groupBy(*by, "_minute")
        .agg(
            F.count("*").alias("_events"),
            F.min(time_column).alias("_first"),
            F.max(time_column).alias("_last"),
            F.max("_gap").alias("_longest"),
            count_if(col("_gap") > max_gap_hours).alias("_late"),
        )
    )
    previous_event_time = lag("_last").over(Window.partitionBy(*by).orderBy("_minute"))
    return (
        minute_stats.withColumn("_gap", hours_between(previous_event_time, "_first"))
        .groupBy(*by)
        .agg(
            F.sum("_events").alias("event_count"),
            F.max("_last").alias("last_event"),
            F.max(greatest("_longest", "_gap")).alias("longest_gap_hours"),
            (F.sum("_late") + count_if(col("_gap") > max_gap_hours)).alias("late_gaps"),
        )
    )
