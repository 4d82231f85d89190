"""Validate layers, publish quality reports and quarantine invalid rows."""

import json
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    col,
    lit,
    map_filter,
    map_keys,
    map_values,
)
from pyspark.sql.types import BooleanType, MapType

from wardlake.functions.times import resolve_run_time
from wardlake.operators.checks import Check, failed_columns, failure_count, validate
from wardlake.quality.rules import LAYER_CHECKS, SILVER_CHECKS
from wardlake.schemas import LONG, TEXT, TIMESTAMP, record
from wardlake.sources.files import HadoopFileSystems, join
from wardlake.sources.scratch import checkpoint
from wardlake.sources.tables import read_version, replace_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = record(
    timestamp=TIMESTAMP, layer=TEXT, success=BooleanType(), metrics=MapType(TEXT, LONG)
)


class QualityError(RuntimeError):
    """Raised when a layer fails validation and the run is configured to stop on failure."""


def check_layer(
    df: DataFrame, layer: str, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Return one result row per check, logging failing columns without raising or modifying data."""
    results = checkpoint(validate(df, checks or LAYER_CHECKS[layer]))
    _violations_by_column(results, layer)
    return results


def publish_reports(
    layers: Mapping[str, DataFrame],
    reports_path: str,
    at: datetime | None = None,
    checks: Mapping[str, Sequence[Check]] = LAYER_CHECKS,
) -> dict[str, bool]:
    """Validate each layer, write `<layer>_<date>_<time>.json`, and return whether each passed.

    A report contains the run time, layer, pass/fail status and violation count per checked column.
    Reports from other run times are preserved.
    """
    at, passed_by_layer = resolve_run_time(at), {}
    for layer, df in layers.items():
        violations = _violations_by_column(validate(df, checks[layer]), layer)
        passed_by_layer[layer] = violations.total() == 0
        report = dict(
            zip(
                REPORT_SCHEMA.names,
                (at.isoformat(), layer, passed_by_layer[layer], violations),
            )
        )
        path = join(reports_path, f"{layer}_{at:%Y%m%d_%H%M%S}.json")
        HadoopFileSystems(df.sparkSession).write_line(path, json.dumps(report))
    return passed_by_layer


def _violations_by_column(results: DataFrame, layer: str) -> Counter[str]:
    violations: Counter[str] = Counter()
    for result in results.collect():
        violations[result.column_name] += result.violations
    if failing_columns := [column for column, count in violations.items() if count]:
        log.warning(
            "The %s layer fails its checks on %s", layer, ", ".join(failing_columns)
        )
    return violations


def read_reports(spark: SparkSession, reports_path: str) -> DataFrame:
    """Return one row per saved report, with its total violations and failed columns."""
    failing_columns = map_keys(
        map_filter("metrics", lambda _, violations: violations > 0)
    )
    total_violations = aggregate(
        map_values("metrics"), lit(0).cast("long"), lambda acc, x: acc + x
    )
    return spark.read.json(reports_path, REPORT_SCHEMA).select(
        "layer",
        col("timestamp").alias("reported_at"),
        col("_metadata.file_name").alias("report_name"),
        "success",
        total_violations.alias("total_violations"),
        array_join(array_sort(failing_columns), ",").alias("failed_columns"),
    )


def passing_rows(
    patients: DataFrame, checks: Sequence[Check] = SILVER_CHECKS
) -> DataFrame:
    """Return the rows that pass all checks."""
    return patients.where(failure_count(checks) == 0)


def failing_rows(
    patients: DataFrame, checks: Sequence[Check] = SILVER_CHECKS
) -> DataFrame:
    """Return the rows that fail any check, with `failed_columns` and `failure_count` added."""
    failure_details = {
        "failed_columns": failed_columns(checks),
        "failure_count": failure_count(checks),
    }
    return patients.withColumns(failure_details).where(col("failure_count") > 0)


def quarantine(
    patients: DataFrame,
    valid_path: str,
    quarantine_path: str,
    checks: Sequence[Check] = SILVER_CHECKS,
) -> DataFrame:
    """Overwrite the valid table with rows that pass all checks, and the quarantine table with the rest.

    All input columns are preserved; quarantined rows also get `failed_columns` and `failure_count`.
    Returns the union of both tables as written, with the `destination` of each row.
    """
    spark = patients.sparkSession
    valid_version = replace_table(passing_rows(patients, checks), valid_path)
    quarantine_version = replace_table(failing_rows(patients, checks), quarantine_path)
    valid_rows = read_version(spark, valid_version).withColumns(
        {
            "destination": lit("valid"),
            "failed_columns": lit(""),
            "failure_count": lit(0),
        }
    )
    quarantined_rows = read_version(spark, quarantine_version).withColumn(
        "destination", lit("quarantine")
    )
    return valid_rows.unionByName(quarantined_rows)
