"""Single-pass profiling of large tables: column statistics and fixed-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

from wardlake.functions.numbers import finite_or_null, is_finite
from wardlake.operators.outliers import sample_stddev

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Frequency sketches are pre-aggregated into this many buckets, so no single task merges them all.
SKETCH_LANES = 256


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row of summary statistics per numeric or string column; others are skipped.

    `value_count` excludes null and non-finite values. Numeric columns get `mean_value`,
    `std_value`, `min_number` and `max_number`; string columns get `min_text` and `max_text`,
    ordered by code point.
    """

    def build_column_stats(field: StructField) -> Column:
        is_text = isinstance(field.dataType, StringType)
        text = col(field.name) if is_text else lit(None).cast("string")
        number = (lit(None) if is_text else finite_or_null(field.name)).cast("double")
        return struct(
            lit(field.name).alias("column_name"),
            count(text if is_text else number).alias("value_count"),
            (number if is_text else avg(number)).alias("mean_value"),
            (number if is_text else sample_stddev(number)).alias("std_value"),
            (number if is_text else F.min(number)).alias("min_number"),
            (number if is_text else F.max(number)).alias("max_number"),
            (F.min(text) if is_text else text).alias("min_text"),
            (F.max(text) if is_text else text).alias("max_text"),
        )

    fields = [df.schema[name] for name in columns or df.columns]
    column_stats = [
        build_column_stats(f)
        for f in fields
        if isinstance(f.dataType, NumericType | StringType)
    ]
    if not column_stats:
        raise ValueError("there is no numeric or text column to profile")
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return each group's approximate quantiles and exact `value_count`, `lowest` and `highest`.

    Each quantile is one of the group's finite values, with a relative rank within about
    `rank_error` of the requested probability.
    """
    estimates = percentile_approx(
        column, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        df.where(is_finite(column))
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            F.min(column).alias("lowest"),
            *(estimates[i].alias(name) for i, name in enumerate(probabilities)),
            F.max(column).alias("highest"),
        )
    )


def approx_distinct_by_period(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    period: str,
    rollup_label: str = "all",
) -> DataFrame:
    """Return `record_count` and `distinct_estimate` of the non-null values per group and period.

    Each group also gets a rollup row whose period is `rollup_label`. It merges the per-period
    sketches, so the table is scanned once and a value seen in several periods counts once.
    """
    # Sketches skip empty strings, so hash the values first to include them in the count.
    sketch = hll_sketch_agg(xxhash64(column), DISTINCT_SKETCH_BITS)
    period_sketches = (
        df.where(col(column).isNotNull())
        .groupBy(*by, period)
        .agg(count("*").alias("_rows"), sketch.alias("_sketch"))
    )
    return (
        period_sketches.withColumn(period, explode(array(period, lit(rollup_label))))
        .groupBy(*by, period)
        .agg(
            F.sum("_rows").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("_sketch")).alias("distinct_estimate"),
        )
    )


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values whose relative frequency among non-null rows is roughly `support` or higher.

    Every value at or above `support` is returned, and none below `support / 2`. Each row has the
    exact `total_records` and a `record_estimate` accurate to within `support / 4 * total_records`.
    Only sketches are shuffled, not the long tail of rare values.
    """
    # A sketch that tracks k items has a count error of at most 2.7 / k of all rows.
    max_items_tracked = lit(math.ceil(2.7 / (support / 4)))
    partial_sketches = (
        df.where(col(column).isNotNull())
        .select(column, (spark_partition_id() % SKETCH_LANES).alias("_lane"))
        .groupBy("_lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("_sketch"),
            count("*").alias("_rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; the sketch functions would fail on it.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("_sketch"), max_items_tracked).alias(
            "_sketch"
        ),
        F.sum("_rows").alias("total_records"),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("_sketch"), max_items_tracked
    )
    return (
        merged.select(inline(estimates), "total_records")
        .toDF(column, "record_estimate", "total_records")
        .where(col("record_estimate") >= 0.75 * support * col("total_records"))
    )
