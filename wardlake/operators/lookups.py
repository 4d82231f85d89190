"""Join per-group aggregates back onto rows, using measured sizes to decide what to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NullType,
    StringType,
    StructType,
)

from wardlake.functions.numbers import sum_or_zero
from wardlake.sources.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 2**20
# A hot key accounts for at least this fraction of all rows, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001


@dataclass(frozen=True)
class SizedDataFrame:
    """A checkpointed DataFrame with upper bounds on its row count and in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.is_small else self.frame

    def where(self, condition: Column) -> Self:
        """Filter rows, keeping the same size bounds."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: Column | str) -> Self:
        """Select and optionally rename a subset of columns, keeping the same size bounds."""
        return replace(self, frame=self.frame.select(*columns))

    def union(self, other: Self) -> Self:
        """Union the two DataFrames and sum their size bounds."""
        rows = self.rows + other.rows
        size_bytes = self.size_bytes + other.size_bytes
        return replace(
            self, frame=self.frame.union(other.frame), rows=rows, size_bytes=size_bytes
        )


def checkpoint_with_size(df: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame, then count its rows and estimate its size in bytes."""
    checkpointed = checkpoint(df)
    row_bytes = _estimate_size_bytes(col("row"), df.schema)
    totals = checkpointed.select(struct("*").alias("row")).agg(
        count("*"), sum_or_zero(row_bytes)
    )
    rows, size_bytes = totals.first()
    return SizedDataFrame(checkpointed, rows, size_bytes)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = lit(16).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, AtomicType | NullType):
        return base_bytes
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda item: _estimate_size_bytes(item, kind.elementType)
        )
        return coalesce(
            aggregate(sizes, base_bytes, lambda total, size: total + size), base_bytes
        )
    raise TypeError(f"a column of type {kind.simpleString()} can't be measured")


def join_lookup(
    rows: DataFrame, lookup: SizedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup with one row per key onto `rows`, using null-safe equality.

    A small lookup is broadcast to avoid shuffling `rows`. For a large lookup, only the hot keys'
    entries are broadcast and the remaining rows use a shuffle join, which avoids skew. A stream's
    hot keys can't be detected in advance, so it is joined directly in each micro-batch.
    """
    if lookup.is_small or rows.isStreaming:
        return _left_join(rows, lookup.for_join(), keys)
    key_hash = xxhash64(*keys)
    hot_key_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    is_hot = key_hash.isin(hot_key_hashes)
    hot_joined = _left_join(
        rows.where(is_hot), broadcast(lookup.frame.where(is_hot)), keys
    )
    return hot_joined.unionByName(_left_join(rows.where(~is_hot), lookup.frame, keys))


def _left_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )
