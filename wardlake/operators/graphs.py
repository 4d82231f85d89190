"""Traversals of directed graphs stored as an edge DataFrame of `source` and `target` names.

Each traversal advances one level per iteration, for all nodes at once, until it converges, so
cycles are safe and depth is unlimited. Each level is checkpointed once, which keeps query plans
short and limits recomputation after executor loss to one iteration. A join side is broadcast only
if its measured size is small; otherwise adaptive query execution splits the skewed partitions of
high-degree nodes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from wardlake.operators.lookups import checkpoint_with_size


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from each node in the single-column `origins`.

    Returns one row per `origin` and reachable `node`, including the origin itself. `hops` is the
    shortest path length, and `via` is the node's predecessor on that path: the smallest name in
    case of a tie, and null at the origin.
    """
    sized_edges = checkpoint_with_size(_simplify_edges(edges))
    initial_exprs = ("origin AS node", "0 AS hops", "CAST(NULL AS STRING) AS via")
    frontier = visited = checkpoint_with_size(
        origins.toDF("origin").distinct().selectExpr("origin", *initial_exprs)
    )
    join_condition = col("node") == col("source")
    path_keys = ["origin", "node"]
    while frontier.rows:
        if frontier.size_bytes <= sized_edges.size_bytes:
            outgoing_edges = sized_edges.frame.join(frontier.for_join(), join_condition)
        else:
            outgoing_edges = frontier.frame.join(sized_edges.for_join(), join_condition)
        candidates = outgoing_edges.groupBy("origin", col("target").alias("node")).agg(
            (F.min("hops") + 1).alias("hops"), F.min("source").alias("via")
        )
        frontier = checkpoint_with_size(
            candidates.join(
                visited.select(*path_keys).for_join(), path_keys, "left_anti"
            )
        )
        visited = visited.union(frontier)
    return visited.frame


def build_stages(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `input_count` and earliest build `stage` (topological level).

    Nodes without inputs have stage 0; the others have their maximum input stage plus one. The stage
    is null for nodes in or downstream of a cycle. Self-loops don't count as inputs.
    """
    # pending[k] holds the edges whose source isn't built before stage k.
    pending = [checkpoint_with_size(_simplify_edges(edges))]
    while True:
        current_edges = pending[-1]
        blocked_nodes = current_edges.for_join().select(col("target").alias("source"))
        if not current_edges.is_small:
            blocked_nodes = blocked_nodes.distinct()
        next_edges = checkpoint_with_size(
            current_edges.frame.join(blocked_nodes, "source", "left_semi")
        )
        if next_edges.rows == current_edges.rows:
            break
        pending.append(next_edges)

    nodes = edges.select(explode(array("source", "target")), lit(0)).toDF(
        "node", "wait"
    )
    target_stages = (
        level.frame.select("target", lit(i)) for i, level in enumerate(pending, start=1)
    )
    stage = F.max("wait")
    return (
        reduce(DataFrame.union, target_stages, nodes)
        .groupBy("node")
        .agg(
            count_if(col("wait") == 1).alias("input_count"),
            when(stage < len(pending), stage).alias("stage"),
        )
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("source", "target")
        .where(col("source") != col("target"))
        .distinct()
    )
