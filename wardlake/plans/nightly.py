"""End-to-end batch pipeline, from file ingestion to quality reports and cost model training."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardlake.functions.times import resolve_run_time
from wardlake.ml.scoring import predict_single_cost
from wardlake.plans.loads import LoadLog
from wardlake.plans.silver import read_silver
from wardlake.plans.stages import Stages
from wardlake.quality.anomalies import cost_alert
from wardlake.quality.validation import QualityError, publish_reports
from wardlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Smoke-test request scored against every newly saved cost model.
SAMPLE_REQUEST = {
    "age": 45,
    "gender": "F",
    "department": "CARDIOLOGY",
    "diagnosis_code": "I10",
}


@dataclass(frozen=True)
class RunSummary:
    """Lakehouse metrics and timings for a completed run."""

    bronze_rows: int
    silver_rows: int
    gold_rows: int
    total_billing: float | None
    anomaly_count: int
    silver_valid: bool
    gold_valid: bool
    sample_prediction: float | None
    stage_seconds: dict[str, float]
    elapsed_seconds: float


def run_lakehouse(
    spark: SparkSession,
    source_path: str,
    source_system: str,
    lake: Lake,
    at: datetime | None = None,
    strict: bool = False,
    extra_fields: StructType | None = None,
) -> RunSummary:
    """Ingest `source_path`, refresh and validate Silver and Gold, and retrain the cost model.

    The merge reads from the earliest date with unmerged loads or messages. A failed stage raises
    and aborts the run. Failed quality checks are reported, but only abort the run if `strict` is
    set. A rerun appends the delivery to Bronze again but produces the same Silver and Gold. Each
    stage is recorded in the lineage log as soon as it completes.
    """
    at = resolve_run_time(at)
    start_time = time.monotonic()
    stage_seconds = {}
    time_stage = partial(_time_stage, stage_seconds)
    runner = Stages(spark, lake, "nightly run", at)
    with time_stage("bronze"):
        runner.ingest(source_path, source_system, extra_fields)
        bronze_rows = LoadLog(spark, lake.bronze).total_rows()
    with time_stage("silver"):
        merge_report = runner.merge_new_days()
        silver = read_silver(spark, lake.silver)
    with time_stage("anomalies"):
        alert = cost_alert(silver).first()
        if alert.alert:
            log.warning("Silver holds %d cost anomalies", alert.anomaly_count)
    with time_stage("gold"):
        gold = runner.refresh_gold()
        gold_rows = gold.count()
    with time_stage("quality"):
        validation_results = publish_reports(
            {"silver": silver, "gold": gold}, lake.quality_reports, at
        )
        if strict and not all(validation_results.values()):
            raise QualityError(
                f"checks failed; see the reports in {lake.quality_reports}"
            )
    with time_stage("training"):
        forest = runner.train_cost_model().forest
    with time_stage("prediction"):
        sample_prediction = (
            predict_single_cost(spark, lake.cost_model, SAMPLE_REQUEST)
            if forest
            else None
        )

    elapsed_seconds = time.monotonic() - start_time
    log.info("Finished the run in %.1f s", elapsed_seconds)
    return RunSummary(
        bronze_rows=bronze_rows,
        silver_rows=merge_report.silver_rows,
        gold_rows=gold_rows,
        total_billing=merge_report.silver_billing,
        anomaly_count=alert.anomaly_count,
        silver_valid=validation_results["silver"],
        gold_valid=validation_results["gold"],
        sample_prediction=sample_prediction,
        stage_seconds=stage_seconds,
        elapsed_seconds=elapsed_seconds,
    )


@contextmanager
def _time_stage(seconds: dict[str, float], stage: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    seconds[stage] = time.monotonic() - start_time
    log.info("Finished %s in %.1f s", stage, seconds[stage])
