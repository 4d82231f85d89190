"""Exact top-k search over integer vectors, with one KD-tree per shard.

Vectors are hash-partitioned by id into bounded shards and queries into bounded blocks, so neither
side is broadcast and duplicate vectors cause no skew. Shards are searched in waves of increasing
size. Each query's kth best score so far becomes its threshold for the next wave, which prunes those
trees from the root and filters out most candidates before the shuffle.
"""

import math
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.functions.numbers import is_finite
from wardlake.llm.kernels import kd_tree
from wardlake.llm.kernels.kd_tree import INNER_PRODUCT, Metric
from wardlake.sources.scratch import checkpoint, store

# Approximate total number of vector components per shard and per query block.
SHARD_VALUES = 2**20
BLOCK_VALUES = 2**19
LEAF_ROWS = 128

_WAVE_GROWTH = 8
_FOUND = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) per component; null for a null vector or null/non-finite component."""
    doubles = vector.cast("array<double>")
    is_valid = forall(doubles, lambda x: x.isNotNull() & is_finite(x))
    return when(is_valid, transform(doubles, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class KdIndex:
    """A sharded KD-tree index over vectors of up to `width` dimensions."""

    nodes: DataFrame
    shards: int
    width: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_values: int = SHARD_VALUES,
        leaf_rows: int = LEAF_ROWS,
    ) -> Self:
        """Index each row's integer `vector` by its `vec_id`; other columns are ignored.

        Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
        duplicate rows remain separate candidates.
        """
        vectors = _usable(vectors)
        count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
        width = width or 1
        num_shards = math.ceil(count * width / shard_values)

        def build_tree(rows: pa.Table) -> pa.Table:
            points = kd_tree.to_padded_matrix(rows["vector"], width)
            tree = kd_tree.build(rows["vec_id"].to_numpy(), points, leaf_rows)
            return tree.append_column("shard", pa.repeat(rows["shard"][0], len(tree)))

        schema = from_arrow_schema(kd_tree.NODE_SCHEMA).add("shard", "long")
        sharded = vectors.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(max(num_shards, 1)))
        )
        nodes = store(
            sharded.groupBy("shard").applyInArrow(build_tree, schema), "kd-trees"
        )
        return cls(nodes, num_shards, width)

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: Metric = INNER_PRODUCT,
        exclude_self: bool = True,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query: `query_id`, `rank`, `vec_id` and `score`.

        Queries have a `vec_id` and a `vector`, are filtered and padded as in `build`, and are
        deduplicated by id. Ties go to the smaller id, and scores saturate at the 64-bit limits.
        With `exclude_self`, rows with the query's id are excluded.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        queries = _usable(queries).groupBy("vec_id").agg(F.min("vector"))
        queries = checkpoint(queries.toDF("query_id", "vector"))
        count, width = queries.agg(F.count("*"), F.max(size("vector"))).first()
        if self.shards and (width or 0) > self.width:
            raise ValueError(
                f"a query has {width} components, the index only {self.width}"
            )
        num_blocks = math.ceil(count * self.width / block_values)

        by_score = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(by_score)
        top_k = queries.limit(0).selectExpr(
            "query_id", "0L AS vec_id", "0L AS score", "0 AS rank"
        )
        wave = range(min(1, self.shards, num_blocks))
        while wave:
            bounds = top_k.where(col("rank") == k).drop("rank")
            with_bounds = queries.join(
                bounds.toDF("query_id", "bar_id", "bar_score"), "query_id", "left"
            )
            candidates = self._search_wave(
                with_bounds, wave, num_blocks, k, metric, exclude_self
            )
            ranked = candidates.union(top_k.drop("rank")).withColumn("rank", rank)
            top_k = checkpoint(ranked.where(col("rank") <= k))
            wave = range(wave.stop, min(wave.stop * _WAVE_GROWTH, self.shards))
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _search_wave(
        self,
        queries: DataFrame,
        shard_ids: range,
        num_blocks: int,
        k: int,
        metric: Metric,
        exclude_self: bool,
    ) -> DataFrame:
        """Search each (shard, query block) pair for candidates that beat the query's threshold."""
        width = self.width

        def search_block(tree: pa.Table, block: pa.Table) -> pa.Table:
            query_ids = block["query_id"].to_numpy()
            top_k = kd_tree.TopK(
                block["bar_score"].fill_null(kd_tree.LOWEST).to_numpy(),
                block["bar_id"].fill_null(kd_tree.HIGHEST).to_numpy(),
                k,
            )
            if len(tree) and len(block):
                vectors = kd_tree.to_padded_matrix(block["vector"], width)
                kd_tree.search(
                    tree, vectors, query_ids if exclude_self else None, top_k, metric
                )
            rows, ids, scores = top_k.found()
            return pa.table(
                {"query_id": query_ids[rows], "vec_id": ids, "score": scores}
            )

        trees = self.nodes.where(col("shard").between(shard_ids[0], shard_ids[-1]))
        trees = trees.withColumn("block", _each_of(range(num_blocks)))
        queries = queries.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        )
        queries = queries.withColumn("shard", _each_of(shard_ids))
        cogrouped = trees.groupBy("shard", "block").cogroup(
            queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(search_block, _FOUND)


def _usable(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    return typed.toDF("vec_id", "vector").where(
        col("vec_id").isNotNull() & has_no_nulls
    )


def _each_of(numbers: range) -> Column:
    return explode(
        sequence(lit(numbers[0]).cast("long"), lit(numbers[-1]).cast("long"))
    )
