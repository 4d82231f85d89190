"""Dataset lineage logging and audits that traverse the lineage graph.

Audits treat every entry as a directed edge, regardless of when or how often it was recorded.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    split,
    substring_index,
    when,
)

from wardlake.functions.times import resolve_run_time
from wardlake.operators.graphs import build_stages, shortest_paths
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.schemas import LINEAGE_ENTRY_SCHEMA, TEXT, record
from wardlake.sources.files import HadoopFileSystems, join
from wardlake.sources.frames import create_dataframe

LANDING = "landing/patients"
BRONZE = "bronze/patients"
SILVER = "silver/patients"
GOLD = "gold/patient_summary"
COST_MODEL = "models/cost"
EXPORT_PREFIX = "exports/"
MASKING_TYPE = "MASK"

# Spark's default JSON format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


@dataclass(frozen=True)
class LineageStep:
    """A single transformation from a source dataset to a target dataset."""

    source_name: str
    target_name: str
    transform_type: str
    description: str | None = None


NIGHTLY_STEPS = (
    LineageStep(LANDING, BRONZE, "INGEST", "nightly run"),
    LineageStep(BRONZE, SILVER, "NORMALIZE", "nightly run"),
    LineageStep(SILVER, GOLD, "AGGREGATE", "nightly run"),
    LineageStep(SILVER, COST_MODEL, "TRAIN", "nightly run"),
)


def append_entries(entries: DataFrame, log_path: str) -> None:
    """Append timestamped entries to the log as new JSON files without modifying existing files."""
    writer = entries.select(*LINEAGE_ENTRY_SCHEMA.names).write
    writer.json(log_path, mode="append", timestampFormat=_TIME_FORMAT)


def record_lineage(
    spark: SparkSession,
    log_path: str,
    steps: Sequence[LineageStep],
    run_time: datetime | None = None,
) -> None:
    """Atomically write completed steps to a new JSON log file with a shared timestamp."""
    recorded_at = resolve_run_time(run_time).isoformat(timespec="microseconds")
    lines = (json.dumps({"recorded_at": recorded_at, **asdict(step)}) for step in steps)
    HadoopFileSystems(spark).claim(
        join(log_path, f"{uuid.uuid4().hex}.json"), "\n".join(lines)
    )


def read_lineage_history(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all lineage entries, returning an empty DataFrame if the log doesn't exist yet."""
    if not HadoopFileSystems(spark).exists(log_path):
        return create_dataframe(spark, [], LINEAGE_ENTRY_SCHEMA)
    return spark.read.json(log_path, LINEAGE_ENTRY_SCHEMA, timestampFormat=_TIME_FORMAT)


def summarize_layer_lineage(history: DataFrame) -> DataFrame:
    """Aggregate lineage by layer (the first segment of a dataset name) for visualization.

    Return the distinct edge count, entry count and latest time per layer pair and transform type.
    """
    edges = history.groupBy("source_name", "target_name", "transform_type").agg(
        count("*").alias("entries"), F.max("recorded_at").alias("latest")
    )
    return edges.groupBy(
        substring_index("source_name", "/", 1).alias("source_layer"),
        substring_index("target_name", "/", 1).alias("target_layer"),
        "transform_type",
    ).agg(
        count("*").alias("edge_count"),
        F.sum("entries").alias("entry_count"),
        F.max("latest").alias("last_recorded_at"),
    )


def find_downstream_impact(history: DataFrame, start: str = BRONZE) -> DataFrame:
    """Return each dataset downstream of `start` with its minimum hop count and predecessor."""
    reachable = shortest_paths(
        _select_edges(history), _create_names_df(history.sparkSession, start)
    )
    return reachable.where(col("hops") > 0).select(
        col("node").alias("dataset"), "hops", col("via").alias("reached_from")
    )


def trace_export_provenance(history: DataFrame, stop_at: str = SILVER) -> DataFrame:
    """Return the upstream datasets of each export, traversing no further than `stop_at`.

    `is_origin` flags the ancestors where the traversal ends.
    """
    source = col("source_name")
    target = col("target_name")
    inputs = history.where((target != stop_at) & (target != source))
    reversed_edges = inputs.select(target.alias("source"), source.alias("target"))
    exports = inputs.where(target.startswith(EXPORT_PREFIX)).select(target)
    ancestors = shortest_paths(reversed_edges, exports).where(col("hops") > 0)
    derived_nodes = inputs.select(
        target.alias("node"), lit(True).alias("has_input")
    ).distinct()
    return join_lookup(ancestors, checkpoint_with_size(derived_nodes), ["node"]).select(
        col("origin").alias("export_name"),
        col("node").alias("ancestor_name"),
        "hops",
        col("has_input").isNull().alias("is_origin"),
    )


def classify_export_exposure(history: DataFrame, sensitive: str = SILVER) -> DataFrame:
    """Classify each export by its exposure to the `sensitive` dataset.

    `status` is 'unmasked' if any path between them skips masking, 'masked' if every path includes
    masking, and 'unrelated' if no path exists. `unmasked_hops` is the length of the shortest
    unmasked path.
    """

    def prefix_node(prefix: str, column: str) -> Column:
        return concat(lit(f"{prefix}:"), column)

    def prefix_edges(prefix: str, entries: DataFrame) -> DataFrame:
        return entries.select(
            prefix_node(prefix, "source_name").alias("source"),
            prefix_node(prefix, "target_name").alias("target"),
        )

    # Union two copies of the graph, one without masking steps, so that a single traversal
    # computes both overall and unmasked reachability.
    non_masking_steps = history.where(col("transform_type") != MASKING_TYPE)
    edges = prefix_edges("any", history).union(prefix_edges("plain", non_masking_steps))
    origins = _create_names_df(
        history.sparkSession, f"any:{sensitive}", f"plain:{sensitive}"
    )
    reachable = shortest_paths(edges, origins).select(
        split("node", ":", 2)[1].alias("export_name"),
        "hops",
        when(col("origin").startswith("plain:"), col("hops")).alias("plain_hops"),
    )
    nodes = history.select(
        explode(array("source_name", "target_name")).alias("export_name")
    )
    status = when(count("plain_hops") > 0, "unmasked").when(count("hops") > 0, "masked")
    return (
        nodes.unionByName(reachable, allowMissingColumns=True)
        .where(col("export_name").startswith(EXPORT_PREFIX))
        .groupBy("export_name")
        .agg(
            status.otherwise("unrelated").alias("status"),
            F.min("plain_hops").alias("unmasked_hops"),
        )
    )


def compute_rebuild_order(history: DataFrame) -> DataFrame:
    """Assign rebuild stages in topological order, blocking datasets in or downstream of a cycle."""
    return build_stages(_select_edges(history)).select(
        col("node").alias("dataset"),
        "input_count",
        col("stage").alias("rebuild_stage"),
        col("stage").isNull().alias("is_blocked"),
    )


def _select_edges(history: DataFrame) -> DataFrame:
    return history.select("source_name", "target_name").toDF("source", "target")


def _create_names_df(spark: SparkSession, *names: str) -> DataFrame:
    return create_dataframe(
        spark, ({"name": name} for name in names), record(name=TEXT)
    )
