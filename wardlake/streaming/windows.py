"""Time window aggregations for streaming and batch DataFrames.

Each task partially aggregates to one row per window before the shuffle, so the load from a skewed
window is distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, stddev_samp, window

from wardlake.functions.numbers import finite_or_null

WINDOW_MINUTES = 5
LATE_MINUTES = 10
WINDOW_SIZE = f"{WINDOW_MINUTES} minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = f"{LATE_MINUTES} minutes"


def apply_watermark(
    df: DataFrame, time_column: str, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Accept rows up to `delay` behind the latest event time and evict state for older windows."""
    return df.withWatermark(time_column, delay)


def aggregate_by_window(
    df: DataFrame,
    time_column: str,
    *aggregates: Column,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Compute `aggregates` for each non-empty window [`window_start`, `window_end`)."""
    agg_df = df.groupBy(window(time_column, size, slide)).agg(*aggregates)
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return agg_df.select(*bounds, *agg_df.columns[1:])


def compute_sliding_window_stats(
    df: DataFrame,
    time_column: str,
    column: str,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Compute the mean, sample standard deviation and count of finite values per window.

    `record_count` counts all rows in the window, including those with null or non-finite values.
    """
    value = finite_or_null(column)
    return aggregate_by_window(
        df,
        time_column,
        avg(value).alias(f"avg_{column}"),
        stddev_samp(value).alias(f"std_{column}"),
        count(value).alias(f"{column}_count"),
        count("*").alias("record_count"),
        size=size,
        slide=slide,
    )
