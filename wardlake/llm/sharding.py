"""Assign rows to shards using consistent hashing with virtual nodes and bounded loads.

A row's key hashes to a point on the ring, and its home shard is that of the next virtual node
clockwise. If that shard is full, the row overflows to the following nodes. All rows in an arc (the
hash range between adjacent nodes) probe the same nodes, so overflow is computed from one count per
arc, regardless of data size. A row's rank within its arc then determines its shard and slot.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from wardlake.llm.documents import document_key, seeded_hash
from wardlake.llm.prefix_sums import add_prefix_sums

_RING_START, _RING_END = -(2**63), 2**63 - 1


class _VirtualNode(NamedTuple):
    """A virtual node. In ring order, node i marks the end of arc i."""

    point: int
    replica: int
    shard: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add each row's `shard`, its `slot` within that shard and the `home_shard` of its key.

    Without `slack`, shard sizes differ by at most one row. With it, a shard may exceed the mean by
    that fraction, and fewer rows overflow. Slots are contiguous from 0. Adding a shard or new rows
    reassigns few existing rows. The ring has `num_shards * virtual_nodes` arcs, which bounds the
    amount of data collected or broadcast.

    Rows with the same `key`, including null, share a home shard. They are co-located unless a shard
    fills up within their arc, so a heavily skewed key overflows clockwise. Duplicate rows and rows
    with a null id each get their own slot. Text length is not used for balancing.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    spark = docs.sparkSession
    ring = _build_hash_ring(spark, num_shards, virtual_nodes, seed)
    hashed_df = docs.select(
        seeded_hash(col(key), seed).alias("point"),
        seeded_hash(document_key(), seed + 1).alias("turn"),
        struct("*").alias("row"),
    )
    rows_with_arc = _with_arc(hashed_df, ring)
    arc_counts = dict(rows_with_arc.groupBy("arc").count().collect())
    allocations = _allocate_arcs_to_shards(
        ring,
        arc_counts,
        _compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    allocations = _create_literal_df(
        spark, allocations, "share_arc", "first", "count", "shard", "first_slot", "home"
    )

    offset = col("before") - col("first")
    is_in_allocation = (
        (col("arc") == col("share_arc")) & (offset >= 0) & (offset < col("count"))
    )
    row = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("first_slot") + offset)
        .withField("home_shard", col("home").cast("int"))
    )
    ranked_df = add_prefix_sums(rows_with_arc, "arc", "turn", lit(1), ties=["point"])
    return (
        ranked_df.join(broadcast(allocations), is_in_allocation)
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by shard to `path`, which must not already exist.

    Multiple tasks write each shard. Reading its files in name order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int, seed: int
) -> list[_VirtualNode]:
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"id % {virtual_nodes} AS replica", f"id DIV {virtual_nodes} AS shard"
    )
    hashed_nodes = nodes.select(
        xxhash64(lit(seed), "shard", "replica"), "replica", "shard"
    )
    return sorted(_VirtualNode(*node) for node in hashed_nodes.collect())


def _with_arc(hashed_df: DataFrame, ring: Sequence[_VirtualNode]) -> DataFrame:
    """Add the `arc` containing each `point`, using a range join binned by equal-width sectors."""
    ends = [*(node.point for node in ring), _RING_END]
    starts = [_RING_START, *(end + 1 for end in ends[:-1])]
    arcs = ((i % len(ring), *bounds) for i, bounds in enumerate(zip(starts, ends)))
    shift = 64 - len(ring).bit_length()
    sectors = explode(sequence(shiftright("start", shift), shiftright("end", shift)))
    arcs = _create_literal_df(hashed_df.sparkSession, arcs, "arc", "start", "end")
    arcs = arcs.withColumn("sector", sectors)
    point = col("point")
    is_on_arc = point.between(col("start"), col("end"))
    is_on_arc &= shiftright(point, shift) == col("sector")
    return hashed_df.join(broadcast(arcs), is_on_arc).select(*hashed_df.columns, "arc")


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_arcs_to_shards(
    ring: Sequence[_VirtualNode],
    arc_counts: Mapping[int, int],
    capacities: Sequence[int],
) -> Iterator[tuple[int, ...]]:
    """Yield allocations as (arc, first rank, row count, shard, first slot, home shard).

    Pending rows advance one node per round, so a shard takes its own arcs before any overflow.
    """
    loads = [0] * len(capacities)
    allocated = dict.fromkeys(arc_counts, 0)
    pending, distance = (
        sorted(arc_counts, key=lambda arc: (ring[arc].replica, ring[arc].shard)),
        0,
    )
    while pending:
        for arc in pending:
            shard = ring[(arc + distance) % len(ring)].shard
            if count := min(
                arc_counts[arc] - allocated[arc], capacities[shard] - loads[shard]
            ):
                yield arc, allocated[arc], count, shard, loads[shard], ring[arc].shard
                allocated[arc] += count
                loads[shard] += count
        pending, distance = [
            arc for arc in pending if allocated[arc] < arc_counts[arc]
        ], distance + 1


def _create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[int]], *columns: str
) -> DataFrame:
    """Create an integer DataFrame from a plan literal, so reading it starts no Python workers."""
    values = explode(from_json(lit(json.dumps(list(rows))), "array<array<long>>"))
    df = spark.range(1, numPartitions=1).select(values.alias("values"))
    return df.select(*(col("values")[i].alias(name) for i, name in enumerate(columns)))
