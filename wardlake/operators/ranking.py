"""Running totals and ranks within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    spark_partition_id,
    struct,
    try_divide,
)

from wardlake.functions import ColumnOrName
from wardlake.functions.numbers import sum_or_zero
from wardlake.sources.scratch import checkpoint


def add_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Add `weight_before`, the total weight of the group's preceding rows, and `group_weight`.

    With a weight of 1, `weight_before` is the zero-based rank. Rows must be unique on `by` and
    `order_by`; aggregate duplicates first.

    A window over `by` would sort each group in one task. Instead, the rows are range-partitioned
    evenly and each partition is summed independently. Only the partition totals go through a
    window over the whole group.
    """
    # Range boundaries are sampled, so checkpoint to keep each row's partition ID stable.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partitioned = partitioned.withColumn("_cell", struct("_slice", *by))
    frame_bounds = (Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*(f"_cell.{name}" for name in by))
    preceding_partitions = group_window.orderBy("_cell._slice").rowsBetween(
        *frame_bounds
    )
    totals = partitioned.groupBy("_cell").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        "_cell",
        coalesce(F.sum("_total").over(preceding_partitions), lit(0)).alias("_offset"),
        F.sum("_total").over(group_window).alias("group_weight"),
    )

    preceding_rows = (
        Window.partitionBy("_cell").orderBy(*order_by).rowsBetween(*frame_bounds)
    )
    local_totals = partitioned.withColumn(
        "_within", coalesce(F.sum(weight).over(preceding_rows), lit(0))
    )
    return local_totals.join(offsets, "_cell").select(
        *df.columns,
        (col("_offset") + col("_within")).alias("weight_before"),
        "group_weight",
    )


def area_under_roc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `positives`, `negatives` and exact `auc` for a score and a 0/1 label.

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting half, and is null unless both classes are present. It is computed from counts per
    distinct score, so the pairs are never materialized. Rows with a null score are excluded.
    """
    scored = df.where(col(score).isNotNull())
    counts_by_score = scored.groupBy(*by, score).agg(
        count_if(col(label) == 1).alias("_yes"), count_if(col(label) == 0).alias("_no")
    )
    concordant_pairs = col("_yes") * (col("weight_before") + col("_no") / 2)
    positives = sum_or_zero("_yes")
    negatives = sum_or_zero("_no")
    return (
        add_running_totals(counts_by_score, by, [score], col("_no"))
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(
                F.sum(concordant_pairs), positives.cast("double") * negatives
            ).alias("auc"),
        )
    )
