"""Distributed prefix sums ordered by a hash key, for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

_RANGES_PER_PARTITION = 2


def add_prefix_sums(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    weight: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the per-group exclusive prefix sum of `weight` in `hash_col`, `ties` order.

    `hash_col` must be a 64-bit hash. Equal-width ranges then hold equal shares of every group, so
    range partitioning needs no sampling and is deterministic across task retries. Each range is
    sorted and summed independently; only the range totals go through a group-wide window.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_range = shiftright(
        hash_col, 64 - (num_partitions * _RANGES_PER_PARTITION).bit_length()
    )
    bucketed = df.withColumn(
        "_cell", struct(col(group_col).alias("group"), key_range.alias("range"))
    )

    def sum_preceding(value: Column, group: str, *order: str) -> Column:
        window = (
            Window.partitionBy(group)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    totals = bucketed.groupBy("_cell").agg(F.sum(weight).alias("_total"))
    offset = sum_preceding(col("_total"), "_cell.group", "_cell.range")
    return (
        bucketed.withColumn("_within", sum_preceding(weight, "_cell", hash_col, *ties))
        .join(totals.select("_cell", offset.alias("_offset")), "_cell")
        .select(*df.columns, (col("_offset") + col("_within")).alias("before"))
    )
