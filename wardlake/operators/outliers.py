"""Z-score outlier detection: global, per group, and by iterative sigma clipping.

Null, NaN and infinite values are excluded from statistics, have no z-score and are never outliers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    row_number,
    stddev_samp,
    transform,
    try_divide,
)

from wardlake.functions.numbers import finite_or_null, holds, is_finite
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.sources.scratch import checkpoint

ZSCORE_THRESHOLD = 3.0


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation; exactly 0 for constant values despite rounding."""
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def column_moments(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return `value_count`, `mean` and sample standard `deviation`, per group or overall."""
    value = finite_or_null(column)
    return df.groupBy(*by).agg(
        count(value).alias("value_count"),
        avg(value).alias("mean"),
        sample_stddev(value).alias("deviation"),
    )


@dataclass(frozen=True)
class Baseline:
    """A column's overall moments, stored as constants so they can also be applied to streams."""

    value_count: int
    mean: float | None
    deviation: float | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Compute the baseline in one pass over the column."""
        return cls(*column_moments(df, column).first())

    def zscore(self, column: str) -> Column:
        """Return the z-score, or null for all rows if the standard deviation is 0 or undefined."""
        if not (self.deviation and math.isfinite(self.deviation)):
            return lit(None).cast("double")
        return (finite_or_null(column) - self.mean) / self.deviation

    def is_anomaly(self, column: str, threshold: float = ZSCORE_THRESHOLD) -> Column:
        """Return whether the absolute z-score strictly exceeds `threshold`; never null."""
        return holds(F.abs(self.zscore(column)) > threshold)


def add_zscore_flags(
    df: DataFrame,
    column: str,
    threshold: float = ZSCORE_THRESHOLD,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Add `<column>_zscore` and `<column>_is_anomaly`; `baseline` defaults to that of `df`."""
    baseline = baseline or Baseline.of(df, column)
    return df.withColumns(
        {
            f"{column}_zscore": baseline.zscore(column),
            f"{column}_is_anomaly": baseline.is_anomaly(column, threshold),
        }
    )


def anomaly_count(flagged: DataFrame, column: str) -> int:
    """Count the rows flagged by `add_zscore_flags`."""
    return flagged.where(col(f"{column}_is_anomaly")).count()


def top_anomalies(df: DataFrame, column: str, key: str, limit: int = 100) -> DataFrame:
    """Return the top `limit` anomalies by absolute z-score, ranked from 1; `key` breaks ties."""
    order = (F.abs(f"{column}_zscore").desc(), col(key))
    anomalies = add_zscore_flags(df, column).where(col(f"{column}_is_anomaly"))
    top = anomalies.orderBy(*order).limit(limit)
    # Each task keeps only its top rows, so this unpartitioned window gets at most `limit` rows.
    rank = row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("anomaly_rank"), *df.columns, f"{column}_zscore")


def find_group_anomalies(
    df: DataFrame, column: str, by: Sequence[str], threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the outliers within each group, with `peer_count`, `peer_mean` and `peer_zscore`."""
    group_stats = column_moments(df, column, by).toDF(
        *by, "peer_count", "peer_mean", "_deviation"
    )
    zscore = try_divide(col(column) - col("peer_mean"), col("_deviation"))
    return (
        join_lookup(
            df.where(is_finite(column)),
            checkpoint_with_size(group_stats.where(col("_deviation") > 0)),
            by,
        )
        .withColumn("peer_zscore", zscore)
        .where(F.abs("peer_zscore") > threshold)
        .drop("_deviation")
    )


def find_sigma_clipped_anomalies(
    df: DataFrame, column: str, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the rows removed by sigma clipping, with their `round_no` and z-score at removal.

    Extreme values inflate the standard deviation and mask milder outliers. Clipping drops the
    anomalies, recomputes the statistics, and repeats until convergence. The table is scanned only
    twice, since the iterations run on the count of each distinct value.
    """
    finite_df = df.where(is_finite(column))
    counts = checkpoint(
        finite_df.groupBy(col(column).cast("double").alias("value")).count()
    ).persist()
    try:
        baselines, stats = [], _DistributionStats.of(counts, pivot=0.0)
        while stats.has_anomalies(threshold):
            baselines.append(stats.baseline)
            is_in_range = col("value").between(stats.least, stats.greatest)
            remaining = counts.where(
                is_in_range & ~stats.baseline.is_anomaly("value", threshold)
            )
            stats = _DistributionStats.of(remaining, pivot=stats.baseline.mean)
    finally:
        counts.unpersist()
    zscores = array(*(baseline.zscore(column) for baseline in baselines)).cast(
        "array<double>"
    )
    removal_round = array_position(
        transform(zscores, lambda z: F.abs(z) > threshold), True
    )
    return (
        finite_df.where(~holds(col(column).between(stats.least, stats.greatest)))
        .withColumn("round_no", removal_round.cast("int"))
        .withColumn(f"{column}_zscore", get(zscores, col("round_no") - 1))
    )


@dataclass(frozen=True)
class _DistributionStats:
    """The baseline, minimum and maximum of a frequency table with `value` and `count` columns."""

    baseline: Baseline
    least: float | None
    greatest: float | None

    @classmethod
    def of(cls, counts: DataFrame, pivot: float, retry: bool = True) -> Self:
        """Compute statistics in one pass over values shifted by `pivot`, an estimated mean."""
        value, weight = col("value"), col("count")
        offset = value - pivot
        sums = F.sum(weight), F.sum(weight * offset), F.sum(weight * offset * offset)
        extremes = F.min(value), F.max(value)
        n, shifted_sum, shifted_sum_sq, min_value, max_value = counts.agg(
            *sums, *extremes
        ).first()
        if min_value == max_value:
            return cls(Baseline(n or 0, min_value, None), min_value, max_value)
        mean = pivot + shifted_sum / n
        sum_sq = shifted_sum_sq - shifted_sum * (shifted_sum / n)
        # A pivot far from the mean causes catastrophic cancellation; retry with the computed mean.
        if retry and sum_sq < shifted_sum_sq / 1000:
            return cls.of(counts, mean, retry=False)
        return cls(
            Baseline(n, mean, math.sqrt(max(sum_sq, 0) / (n - 1))), min_value, max_value
        )

    def has_anomalies(self, threshold: float) -> bool:
        mean = self.baseline.mean
        stddev = self.baseline.deviation
        return (
            bool(stddev)
            and max(mean - self.least, self.greatest - mean) / stddev > threshold
        )
