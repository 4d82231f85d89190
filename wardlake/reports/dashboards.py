"""Executive roll-ups of Gold, the Silver health score and scatter plot sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from wardlake.functions.numbers import is_finite, sum_or_zero
from wardlake.functions.sampling import deterministic_uniform
from wardlake.operators.checks import failure_count
from wardlake.operators.outliers import add_zscore_flags
from wardlake.quality.rules import SILVER_CHECKS


def summary_kpis(gold: DataFrame) -> DataFrame:
    """Return one row with total patients, average cost, revenue and department count (including null).

    `avg_treatment_cost` weights all Gold groups equally, regardless of size;
    `weighted_avg_cost` weights them by patient count.
    """
    avg_billing = col("avg_billing")
    patient_count = col("patient_count")
    billed_patients = F.sum(when(avg_billing.isNotNull(), patient_count))
    return gold.agg(
        sum_or_zero(patient_count).alias("total_patients"),
        avg(avg_billing).alias("avg_treatment_cost"),
        try_divide(F.sum(avg_billing * patient_count), billed_patients).alias(
            "weighted_avg_cost"
        ),
        F.sum("total_billing").alias("total_revenue"),
        count_distinct(struct("department")).alias("active_departments"),
    )


def patient_totals(gold: DataFrame, group_col: str = "department") -> DataFrame:
    """Count the patients and Gold groups for each value of `group_col`."""
    return gold.groupBy(group_col).agg(
        F.sum("patient_count").alias("patient_count"), count("*").alias("group_count")
    )


def revenue_share(gold: DataFrame, group_col: str = "department") -> DataFrame:
    """Return billing per `group_col` value and its share of the total (null if the total is 0)."""
    totals = gold.groupBy(group_col).agg(F.sum("total_billing").alias("total_billing"))
    total_revenue = totals.agg(F.sum("total_billing")).scalar()
    return totals.withColumn(
        "revenue_share", try_divide("total_billing", total_revenue)
    )


def health_score(silver: DataFrame) -> DataFrame:
    """Return one row with the share of patients that pass all checks and have no cost anomaly."""
    is_invalid = failure_count(SILVER_CHECKS) > 0
    is_anomaly = col("cost_is_anomaly")
    return add_zscore_flags(silver, "cost").agg(
        count("*").alias("patient_count"),
        count_if(is_invalid).alias("invalid_count"),
        count_if(is_anomaly).alias("anomaly_count"),
        avg((~is_invalid & ~is_anomaly).cast("int")).alias("health_score"),
    )


def sample_scatter_points(
    df: DataFrame,
    key: str,
    x: str,
    y: str,
    labels: Sequence[str] = (),
    fraction: float = 1.0,
) -> DataFrame:
    """Sample a `fraction` of the rows with finite coordinates for a scatter plot.

    Sampling depends only on `key`, so the same points are selected on every refresh.
    """
    is_sampled = deterministic_uniform(key, "scatter") < fraction
    return df.where(is_finite(x) & is_finite(y) & is_sampled).select(key, x, y, *labels)
