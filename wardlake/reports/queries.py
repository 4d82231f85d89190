"""Dashboard metric queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlake import sql_fragments as sql
from wardlake.operators.distributions import box_outliers, box_stats, histogram
from wardlake.plans.gold import summarize_patients
from wardlake.reports import dashboards
from wardlake.sources.datasets import load


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the executive summary."""
    return dashboards.summary_kpis(
        summarize_patients(load(spark, data_dir, "silver_patients"))
    )


EXECUTIVE_KPIS_SQL = f"""
SELECT coalesce(sum(patient_count), 0)::BIGINT AS total_patients,
    avg(avg_billing) AS avg_treatment_cost,
    sum(avg_billing * patient_count) / sum(patient_count) FILTER (avg_billing IS NOT NULL)
        AS weighted_avg_cost,
    sum(total_billing) AS total_revenue, count(DISTINCT [department]) AS active_departments
FROM {sql.GOLD}
"""


def patients_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold summary to patient counts per department."""
    return dashboards.patient_totals(
        summarize_patients(load(spark, data_dir, "silver_patients"))
    )


PATIENTS_BY_DEPARTMENT_SQL = f"""
SELECT department, sum(patient_count)::BIGINT AS patient_count, count(*) AS group_count
FROM {sql.GOLD} GROUP BY ALL
"""


def revenue_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's total billing and share of overall revenue."""
    return dashboards.revenue_share(
        summarize_patients(load(spark, data_dir, "silver_patients"))
    )


REVENUE_SHARE_BY_DEPARTMENT_SQL = f"""
SELECT *, total_billing / nullif(sum(total_billing) OVER (), 0) AS revenue_share
FROM (SELECT department, sum({sql.FINITE_COST}) AS total_billing FROM silver_patients GROUP BY ALL)
"""


def data_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality KPI: the share of silver patients neither invalid nor anomalous."""
    return dashboards.health_score(load(spark, data_dir, "silver_patients"))


DATA_HEALTH_SCORE_SQL = f"""
SELECT count(*) AS patient_count, count(*) FILTER (is_invalid) AS invalid_count,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    avg(((is_invalid OR is_anomaly) IS NOT TRUE)::INT) AS health_score
FROM (SELECT {sql.ANY_FAILURE} AS is_invalid, abs({sql.COST_ZSCORE}) > 3 AS is_anomaly
      FROM silver_patients)
"""


def age_histogram_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by gender and age bin, using the same 30 bins for all genders."""
    counts = histogram(
        load(spark, data_dir, "silver_patients"), "age", ["gender"], bins=30
    )
    return counts.withColumnRenamed("value_count", "patient_count")


AGE_HISTOGRAM_BY_GENDER_SQL = """
SELECT gender, bin_no, lo + (bin_no - 1) * span / 30 AS bin_low,
    lo + bin_no * span / 30 AS bin_high, count(*) AS patient_count
FROM (
    SELECT *, least(1 + coalesce(30 * (age - lo) // nullif(span, 0), 0), 30)::INT AS bin_no
    FROM (SELECT gender, age, min(age::BIGINT) OVER () AS lo, max(age) OVER () - lo AS span
          FROM silver_patients WHERE age IS NOT NULL))
GROUP BY ALL
"""


def _iqr_fences_sql(value_col: str, group_col: str) -> str:
    return f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT *, quantile_cont(v, 0.25) OVER peers AS q1,
              quantile_cont(v, 0.5) OVER peers AS median, quantile_cont(v, 0.75) OVER peers AS q3
          FROM (SELECT *, {value_col}::DOUBLE AS v FROM silver_patients) WHERE isfinite(v)
          WINDOW peers AS (PARTITION BY {group_col})))"""


def _box_stats_sql(value_col: str, group_col: str) -> str:
    return f"""
SELECT {group_col}, count(*) AS value_count, q1, median, q3,
    min(v) FILTER (v >= lower_fence) AS lower_whisker,
    max(v) FILTER (v <= upper_fence) AS upper_whisker,
    count(*) FILTER (v NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM {_iqr_fences_sql(value_col, group_col)} GROUP BY ALL
"""


def age_box_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for age by gender."""
    return box_stats(load(spark, data_dir, "silver_patients"), "age", ["gender"])


AGE_BOX_BY_GENDER_SQL = _box_stats_sql("age", "gender")


def cost_box_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for treatment cost by department."""
    return box_stats(load(spark, data_dir, "silver_patients"), "cost", ["department"])


COST_BOX_BY_DEPARTMENT_SQL = _box_stats_sql("cost", "department")


def cost_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose cost is outside their department's IQR fences."""
    patients = load(spark, data_dir, "silver_patients").select(
        "patient_id", "department", "cost"
    )
    return box_outliers(patients, "cost", ["department"])


COST_BOX_OUTLIERS_SQL = f"""
SELECT patient_id, department, cost, lower_fence, upper_fence,
    CASE WHEN cost < lower_fence THEN 'low' ELSE 'high' END AS side
FROM {_iqr_fences_sql("cost", "department")} WHERE cost NOT BETWEEN lower_fence AND upper_fence
"""


def cost_age_scatter_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a deterministic sample of patients for the cost vs. age scatter plot."""
    patients = load(spark, data_dir, "silver_patients")
    labels = ["department", "diagnosis_code"]
    return dashboards.sample_scatter_points(
        patients, "patient_id", "age", "cost", labels, fraction
    )
