"""Detect treatment costs more than three standard deviations from the mean."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from wardlake.functions.numbers import finite_or_null, sum_or_zero
from wardlake.operators.outliers import Baseline, anomaly_count, add_zscore_flags
from wardlake.plans.gold import GRAIN

log = logging.getLogger(__name__)


def flag_cost_anomalies(patients: DataFrame) -> DataFrame:
    """Add `cost_zscore` and `cost_is_anomaly` to every patient, and log how many are flagged."""
    flagged = add_zscore_flags(patients, "cost")
    num_anomalies = anomaly_count(flagged, "cost")
    log.log(
        logging.WARNING if num_anomalies else logging.INFO,
        "Flagged %d cost anomalies",
        num_anomalies,
    )
    return flagged


def cost_alert(patients: DataFrame) -> DataFrame:
    """Return one row of overall cost statistics, with the anomaly count and an `alert` if nonzero."""
    baseline = Baseline.of(patients, "cost")
    num_anomalies = count_if(baseline.is_anomaly("cost"))
    return patients.agg(
        count("*").alias("patient_count"),
        count(finite_or_null("cost")).alias("cost_count"),
        lit(baseline.mean).cast("double").alias("mean_cost"),
        lit(baseline.deviation).cast("double").alias("std_cost"),
        num_anomalies.alias("anomaly_count"),
        (num_anomalies > 0).alias("alert"),
    )


def anomaly_impact(patients: DataFrame) -> DataFrame:
    """Compute each Gold group's billing from anomalies and its average billing without them."""
    cost = finite_or_null("cost")
    is_anomaly = col("cost_is_anomaly")
    return (
        add_zscore_flags(patients, "cost")
        .groupBy(*GRAIN)
        .agg(
            count("*").alias("patient_count"),
            count_if(is_anomaly).alias("anomaly_count"),
            sum_or_zero(when(is_anomaly, cost)).alias("anomaly_billing"),
            F.sum(cost).alias("total_billing"),
            avg(cost).alias("avg_billing"),
            avg(when(~is_anomaly, cost)).alias("clean_avg_billing"),
        )
    )
