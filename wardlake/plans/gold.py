"""Gold layer: patient, age, billing and admission metrics by department, gender and diagnosis."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from wardlake.functions.numbers import finite_or_null
from wardlake.functions.times import resolve_run_time
from wardlake.plans.silver import (
    PATIENT_KEY,
    RECENCY_COLUMNS,
    get_latest_records,
    read_silver,
)
from wardlake.sources.tables import read_version, replace_table

GRAIN = ("department", "gender", "diagnosis_code")


def summarize_patients(patients: DataFrame, by: Sequence[str] = GRAIN) -> DataFrame:
    """Aggregate patients to one row per group, keeping groups with null keys.

    Billing metrics cover all finite costs, including outliers.
    """
    cost = finite_or_null("cost")
    return patients.groupBy(*by).agg(
        count(PATIENT_KEY).alias("patient_count"),
        avg("age").alias("avg_age"),
        F.sum(cost).alias("total_billing"),
        avg(cost).alias("avg_billing"),
        F.max("admission_date").alias("latest_admission"),
        F.min("admission_date").alias("earliest_admission"),
    )


def summarize_history(bronze: DataFrame) -> DataFrame:
    """Aggregate the latest Bronze record per patient without materializing Silver."""
    projected = bronze.select(
        PATIENT_KEY, *RECENCY_COLUMNS, *GRAIN, "age", "cost", "admission_date"
    )
    return summarize_patients(get_latest_records(projected))


def refresh_gold(
    spark: SparkSession, silver_path: str, gold_path: str, at: datetime | None = None
) -> DataFrame:
    """Rebuild Gold from Silver, overwriting its data and schema, and return the new table."""
    summary = summarize_patients(read_silver(spark, silver_path))
    report = summary.withColumn("report_generation_time", lit(resolve_run_time(at)))
    return read_version(
        spark, replace_table(report, gold_path, partition_by="department")
    )
