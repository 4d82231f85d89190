"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new random ordering, labels every node with the minimum of itself and its
neighbours, and merges nodes that share a label. The graph shrinks by a constant fraction per
iteration regardless of topology. Edges of high-degree nodes are aggregated map-side before the
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by

from wardlake.llm.documents import seeded_hash
from wardlake.operators.lookups import SizedDataFrame, join_lookup, checkpoint_with_size


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` that is connected to another node, along with its `component`.

    `edges_df` must have two integer columns. Each component is labelled with one of its node IDs.
    Every iteration is checkpointed.
    """
    edges = checkpoint_with_size(_normalize_edges(edges_df.toDF("low", "high")))
    label_history = []
    while edges.rows:
        representative = min_by(
            "other", seeded_hash(col("other"), seed=len(label_history))
        )
        endpoint = explode(array("low", "high"))
        neighbours = edges.frame.withColumn("node", endpoint).withColumn(
            "other", endpoint
        )
        labels = checkpoint_with_size(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        edges = checkpoint_with_size(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges.frame, "low", labels), "high", labels
                )
            )
        )
        label_history.append(labels)
    if not label_history:
        return edges.frame.toDF("node", "component")

    # Propagate labels in reverse so each join is only as large as the graph at that iteration.
    labels = label_history.pop()
    while len(label_history) > 1:
        labels = checkpoint_with_size(
            _relabel_nodes(label_history.pop().frame, "component", labels)
        )
    return (
        _relabel_nodes(label_history[0].frame, "component", labels)
        if label_history
        else labels.frame
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("low") != col("high"))
    return non_loop_edges.selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: SizedDataFrame) -> DataFrame:
    """Replace node IDs in `column` with their component labels, leaving unmatched IDs unchanged."""
    lookup = labels.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined_df = join_lookup(df, lookup, [column])
    return joined_df.withColumn(column, coalesce("new_name", column)).drop("new_name")
