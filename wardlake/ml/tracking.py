"""Track training runs in an append-only log of parameters, metrics, models and errors."""

import secrets
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from wardlake.functions.numbers import is_finite
from wardlake.functions.times import resolve_run_time
from wardlake.operators.ranking import add_running_totals
from wardlake.schemas import RUN_ENTRY_SCHEMA
from wardlake.sources.frames import create_dataframe
from wardlake.sources.tables import append_table, read_table, read_version, upsert_table

# Maps logged parameter names to columns in the runs table.
PARAMETERS = {
    "numTrees": "num_trees",
    "features": "features",
    "model_type": "model_type",
}
# Sort sign per metric: 1 if lower is better, -1 if higher is better.
METRIC_SORT_SIGNS = {"rmse": 1, "auc": -1}

_ENTRY_ORDER = ("logged_at", "entry_id")
_OUTCOME_PARAMETERS = ("model_name", "usable_rows", "metric_name")


@dataclass
class Run:
    """An active training run. Entries are written immediately, so they survive a failure."""

    spark: SparkSession = field(repr=False)
    log_path: str = field(repr=False)
    name: str
    run_id: int = field(default_factory=lambda: secrets.randbits(62))
    metrics: dict[str, float | None] = field(default_factory=dict)
    model_path: str | None = None
    entry_count: int = 0

    def log_params(self, params: Mapping[str, Any]) -> None:
        """Log parameters as strings."""
        self._append(
            "param",
            *({"entry_name": k, "text_value": str(v)} for k, v in params.items()),
        )

    def log_metric(
        self, name: str, value: float | None, step: int | None = None
    ) -> None:
        """Log a metric. If it is logged more than once, the run summary uses the highest step."""
        self._append(
            "metric", {"entry_name": name, "metric_value": value, "metric_step": step}
        )
        self.metrics[name] = value

    def log_model(self, model_path: str) -> None:
        """Log the saved model's path, which marks the run as finished."""
        self._append("model", {"entry_name": "model_path", "text_value": model_path})
        self.model_path = model_path

    def log_error(self, error: BaseException) -> None:
        """Log the exception that caused the run to fail."""
        self._append(
            "error", {"entry_name": type(error).__name__, "text_value": str(error)}
        )

    def _append(self, kind: str, *entries: Mapping[str, Any]) -> None:
        common_fields = dict(
            run_id=self.run_id,
            run_name=self.name,
            entry_kind=kind,
            logged_at=resolve_run_time(),
        )
        indexed_entries = enumerate(entries, start=self.run_id + self.entry_count)
        rows = (
            {"entry_id": entry_id, **common_fields, **entry}
            for entry_id, entry in indexed_entries
        )
        append_table(
            create_dataframe(self.spark, rows, RUN_ENTRY_SCHEMA).coalesce(1),
            self.log_path,
        )
        self.entry_count += len(entries)


@contextmanager
def open_run(
    spark: SparkSession, log_path: str, name: str, params: Mapping[str, Any]
) -> Iterator[Run]:
    """Start a run and log its initial parameters. Exceptions are logged and re-raised."""
    run = Run(spark, log_path, name)
    run.log_params(params)
    try:
        yield run
    except Exception as error:
        run.log_error(error)
        raise


def read_entries(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all entries from a run log."""
    return read_table(spark, log_path, RUN_ENTRY_SCHEMA)


def summarize_runs(
    entries_df: DataFrame, param_cols: Mapping[str, str] = PARAMETERS
) -> DataFrame:
    """Return one row per run, including failed runs, with nulls for values that were not logged.

    Parameters and model paths use their latest entry. Metrics use the finite value with the
    highest step, with ties broken by the latest entry.
    """
    entry_order = struct(*_ENTRY_ORDER)
    step_order = struct(coalesce("metric_step", lit(0)), *_ENTRY_ORDER)
    kind = col("entry_kind")
    name = col("entry_name")

    def get_latest_text(condition: Column) -> Column:
        return max_by("text_value", when(condition, entry_order))

    def get_final_metric(metric: str) -> Column:
        condition = (kind == "metric") & (name == metric) & is_finite("metric_value")
        return max_by("metric_value", when(condition, step_order))

    return entries_df.groupBy("run_id").agg(
        min_by("run_name", entry_order).alias("run_name"),
        F.min("logged_at").alias("started_at"),
        count("*").alias("entry_count"),
        *(
            get_latest_text((kind == "param") & (name == parameter)).alias(column)
            for parameter, column in param_cols.items()
        ),
        get_latest_text(kind == "model").alias("model_path"),
        *(get_final_metric(metric).alias(metric) for metric in METRIC_SORT_SIGNS),
    )


def run_outcomes(entries_df: DataFrame) -> DataFrame:
    """Return each run's `status` and metric value, with `run_no` assigned by start time.

    A run is 'FINISHED' if it logged a saved model, and 'FAILED' otherwise.
    """
    runs_df = summarize_runs(entries_df, {name: name for name in _OUTCOME_PARAMETERS})
    has_model = col("model_path").isNotNull()
    metric = col("metric_name")
    return add_running_totals(runs_df, [], ["started_at", "run_id"], lit(1)).select(
        (col("weight_before") + 1).cast("int").alias("run_no"),
        "model_name",
        when(has_model, "FINISHED").otherwise("FAILED").alias("status"),
        has_model.alias("model_logged"),
        col("usable_rows").try_cast("long").alias("usable_rows"),
        metric,
        coalesce(*(when(metric == m, col(m)) for m in METRIC_SORT_SIGNS)).alias(
            "metric_value"
        ),
    )


def upsert_runs(entries_df: DataFrame, runs_path: str) -> DataFrame:
    """Upsert run summaries into the runs table by `run_id` and return the full table."""
    version = upsert_table(summarize_runs(entries_df), runs_path, ["run_id"])
    return read_version(entries_df.sparkSession, version)


def get_best_runs(entries_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` runs with a saved model per metric, breaking ties by lowest run ID."""
    metrics_df = (
        summarize_runs(entries_df)
        .unpivot(
            ["run_id", "model_path"],
            list(METRIC_SORT_SIGNS),
            "metric_name",
            "metric_value",
        )
        .dropna(subset=["model_path", "metric_value"])
    )
    sort_sign = coalesce(
        *(when(col("metric_name") == m, sign) for m, sign in METRIC_SORT_SIGNS.items())
    )
    loss = sort_sign * col("metric_value")
    rank_window = Window.partitionBy("metric_name").orderBy(loss, "run_id")
    # Spark pushes the rank limit down into each task, so only a few rows per task are shuffled.
    return (
        metrics_df.withColumn("run_rank", row_number().over(rank_window))
        .where(col("run_rank") <= top_n)
        .select("metric_name", "run_rank", "run_id", "metric_value", "model_path")
    )
