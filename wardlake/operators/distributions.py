"""Exact histograms, quantiles and box plots. Null, NaN and infinite values are excluded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from wardlake.functions.numbers import is_finite
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.operators.ranking import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int = 30
) -> DataFrame:
    """Return `value_count` per group and `bin_no`, using equal-width bins shared by all groups.

    The bins span the minimum to the maximum value. Each covers [`bin_low`, `bin_high`), except
    that the last also includes the maximum. Empty bins are omitted.
    """
    values = df.where(is_finite(column)).select(
        *by, col(column).cast("double").alias("_value")
    )
    extent = values.agg(
        struct(F.min("_value").alias("low"), F.max("_value").alias("high"))
    )
    low = col("_extent.low")
    span = col("_extent.high") - col("_extent.low")
    # Multiply before dividing to keep integers exact, so rounding can't put one in the wrong bin.
    bin_index = coalesce(floor(try_divide(bins * (col("_value") - low), span)), lit(0))
    return (
        values.withColumn("_extent", extent.scalar())
        .groupBy(
            *by, least(bin_index + 1, lit(bins)).cast("int").alias("bin_no"), "_extent"
        )
        .agg(count("*").alias("value_count"))
        .select(
            *by,
            "bin_no",
            (low + (col("bin_no") - 1) * span / bins).alias("bin_low"),
            (low + col("bin_no") * span / bins).alias("bin_high"),
            "value_count",
        )
    )


def exact_quantiles(
    df: DataFrame, column: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `value_count` and a linearly interpolated quantile per named probability.

    Spark's `percentile` holds all of a group's distinct values in one task's memory. This function
    counts and ranks them across the cluster, keeping only the two adjacent to each quantile.
    """
    value = col(column).cast("double").alias("_value")
    counts = (
        df.where(is_finite(column)).groupBy(*by, value).agg(count("*").alias("_count"))
    )
    ranked = add_running_totals(counts, by, ["_value"], col("_count"))

    def value_at(position: Column) -> Column:
        return F.max(when(col("weight_before") <= position, col("_value")))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("group_weight") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*by).agg(
        F.sum("_count").alias("value_count"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def box_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's `value_count`, quartiles, whiskers and `outlier_count`.

    The whiskers are the minimum and maximum values within the fences, Q1 - 1.5 * IQR and
    Q3 + 1.5 * IQR. Outliers lie strictly outside the fences.
    """
    value = col(column).cast("double")
    is_inlier = value.between(col("lower_fence"), col("upper_fence"))
    return (
        _with_fences(df.select(*by, column), column, by)
        .groupBy(*by, "value_count", *QUARTILES)
        .agg(
            F.min(when(is_inlier, value)).alias("lower_whisker"),
            F.max(when(is_inlier, value)).alias("upper_whisker"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )


def box_outliers(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return rows strictly outside their group's IQR fences, with both fences and the `side`."""
    value = col(column)
    side = when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )
    return (
        _with_fences(df, column, by)
        .select(*df.columns, "lower_fence", "upper_fence", side.alias("side"))
        .where(col("side").isNotNull())
    )


def _with_fences(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = exact_quantiles(df, column, by, QUARTILES).withColumns(
        {
            "lower_fence": col("q1") - fence_offset,
            "upper_fence": col("q3") + fence_offset,
        }
    )
    return join_lookup(df.where(is_finite(column)), checkpoint_with_size(fences), by)
