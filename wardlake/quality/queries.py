"""Queries that run quality checks, anomaly reports and source audits on a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake import sql_fragments as sql
from wardlake.operators.distributions import QUARTILES
from wardlake.operators.outliers import (
    Baseline,
    find_sigma_clipped_anomalies,
    find_group_anomalies,
    top_anomalies,
)
from wardlake.operators.profiles import approx_quantiles, profile
from wardlake.operators.records import normalize_strings
from wardlake.operators.series import detect_volume_drift
from wardlake.plans.gold import summarize_patients
from wardlake.quality import anomalies, audits, validation
from wardlake.quality.csv_types import infer_field_types
from wardlake.sources.datasets import AS_OF, load
from wardlake.sources.scratch import new_folder


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each Silver check and whether the whole suite passed."""
    results = validation.check_layer(load(spark, data_dir, "silver_patients"), "silver")
    return results.drop("lowest", "highest")


SILVER_VALIDATION_SQL = f"""
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS suite_passed
FROM (
    SELECT unnest(['patient_id', 'admission_date', 'age', 'cost', 'gender', 'diagnosis_code'])
            AS column_name,
        unnest(['not_null', 'not_null', 'between', 'between', 'in_set', 'in_set']) AS check_kind,
        count(*) AS rows_checked,
        unnest([
            count(*) FILTER (patient_id IS NULL), count(*) FILTER (admission_date IS NULL),
            count(*) FILTER ({sql.BAD_AGE}), count(*) FILTER ({sql.BAD_COST}),
            count(*) FILTER ({sql.BAD_GENDER}), count(*) FILTER ({sql.BAD_DIAGNOSIS})
        ]) AS violations
    FROM silver_patients)
"""


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-check Gold's patient counts and billing totals, and report their min and max."""
    gold = summarize_patients(load(spark, data_dir, "silver_patients"))
    return validation.check_layer(gold, "gold").drop("check_kind")


GOLD_VALIDATION_SQL = f"""
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS suite_passed
FROM (
    SELECT 'patient_count' AS column_name, count(*) AS rows_checked,
        count(*) FILTER (patient_count NOT BETWEEN 1 AND 10000) AS violations,
        min(patient_count)::DOUBLE AS lowest, max(patient_count)::DOUBLE AS highest
    FROM {sql.GOLD}
    UNION ALL
    SELECT 'total_billing', count(*), count(*) FILTER (total_billing NOT BETWEEN 0 AND 100000000),
        min(total_billing), max(total_billing)
    FROM {sql.GOLD})
"""


def quality_report_publish(
    spark: SparkSession, data_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Write quality reports for Silver and Gold, then read them back."""
    silver = load(spark, data_dir, "silver_patients")
    reports_path = new_folder(spark, "reports")
    validation.publish_reports(
        {"silver": silver, "gold": summarize_patients(silver)}, reports_path, at
    )
    return validation.read_reports(spark, reports_path)


QUALITY_REPORT_PUBLISH_SQL = f"""
SELECT layer, {sql.RUN_TIME} AS reported_at, layer || '_20250401_000000.json' AS report_name,
    bool_and(passed) AS success, sum(violations)::BIGINT AS total_violations,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT passed), '')
        AS failed_columns
FROM (SELECT 'silver' AS layer, * FROM ({SILVER_VALIDATION_SQL})
      UNION ALL BY NAME
      SELECT 'gold' AS layer, * FROM ({GOLD_VALIDATION_SQL}))
GROUP BY layer
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Silver into valid and quarantine tables; return each patient's destination and failures."""
    silver = load(spark, data_dir, "silver_patients")
    routed = validation.quarantine(
        silver, new_folder(spark, "valid"), new_folder(spark, "invalid")
    )
    return routed.select("patient_id", "destination", "failed_columns", "failure_count")


SILVER_QUARANTINE_SQL = f"""
SELECT patient_id, CASE WHEN len(failed) = 0 THEN 'valid' ELSE 'quarantine' END AS destination,
    coalesce(array_to_string(failed, ','), '') AS failed_columns, len(failed)::INT AS failure_count
FROM (
    SELECT patient_id, list_filter([
        CASE WHEN patient_id IS NULL THEN 'patient_id' END,
        CASE WHEN admission_date IS NULL THEN 'admission_date' END,
        CASE WHEN {sql.BAD_AGE} THEN 'age' END,
        CASE WHEN {sql.BAD_COST} THEN 'cost' END,
        CASE WHEN {sql.BAD_GENDER} THEN 'gender' END,
        CASE WHEN {sql.BAD_DIAGNOSIS} THEN 'diagnosis_code' END
    ], lambda reason: reason IS NOT NULL) AS failed
    FROM silver_patients)
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric and string columns of Bronze and Silver: count, mean, stddev, min and max."""

    def profile_layer(layer: str, table: str) -> DataFrame:
        records = load(spark, data_dir, table).drop("record_seq")
        return profile(records).select(lit(layer).alias("layer"), "*")

    return profile_layer("bronze", "bronze_records").unionByName(
        profile_layer("silver", "silver_patients")
    )


COLUMN_PROFILE_SQL = f"""
WITH layers AS (
    SELECT 'bronze' AS layer, * FROM bronze_records
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_patients
    UNION ALL BY NAME SELECT unnest(['bronze', 'silver']) AS layer)
SELECT layer, column_name, count(v) AS value_count, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_number, max(v) AS max_number
FROM (SELECT layer, unnest(['age', 'cost']) AS column_name, unnest([age, {sql.FINITE_COST}]) AS v
      FROM layers)
GROUP BY ALL
UNION ALL BY NAME
SELECT layer, column_name, count(v) AS value_count, min(v) AS min_text, max(v) AS max_text
FROM layers UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    patient_id, name, gender, department, diagnosis_code, blood_pressure, source_system))
GROUP BY ALL
"""


def cost_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Silver patient with a cost z-score and an anomaly flag."""
    return anomalies.flag_cost_anomalies(load(spark, data_dir, "silver_patients"))


COST_ANOMALY_FLAGS_SQL = f"""
SELECT *, coalesce(abs(cost_zscore) > 3, false) AS cost_is_anomaly
FROM (SELECT *, {sql.COST_ZSCORE} AS cost_zscore FROM silver_patients)
"""


def cost_anomaly_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall cost statistics and anomaly count that drive the dashboard alert."""
    return anomalies.cost_alert(load(spark, data_dir, "silver_patients"))


COST_ANOMALY_ALERT_SQL = f"""
SELECT count(*) AS patient_count, count({sql.FINITE_COST}) AS cost_count, avg({sql.FINITE_COST}) AS mean_cost,
    stddev_samp({sql.FINITE_COST}) AS std_cost, count(*) FILTER (cost_is_anomaly) AS anomaly_count,
    anomaly_count > 0 AS alert
FROM ({COST_ANOMALY_FLAGS_SQL})
"""


def top_cost_anomalies(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the most extreme cost anomalies, ranked for clinical audit."""
    patients = load(spark, data_dir, "silver_patients").select(
        "patient_id", "age", "gender", "department", "cost", "diagnosis_code"
    )
    return top_anomalies(patients, "cost", "patient_id", count)


TOP_COST_ANOMALIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY abs(cost_zscore) DESC, patient_id))::INT AS anomaly_rank,
    patient_id, age, gender, department, cost, diagnosis_code, cost_zscore
FROM ({COST_ANOMALY_FLAGS_SQL}) WHERE cost_is_anomaly QUALIFY anomaly_rank <= 100
"""


def gold_anomaly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each Gold group's billing comes from cost anomalies."""
    return anomalies.anomaly_impact(load(spark, data_dir, "silver_patients"))


GOLD_ANOMALY_IMPACT_SQL = f"""
SELECT department, gender, diagnosis_code, count(*) AS patient_count,
    count(*) FILTER (cost_is_anomaly) AS anomaly_count,
    coalesce(sum(cost) FILTER (cost_is_anomaly), 0) AS anomaly_billing,
    sum({sql.FINITE_COST}) AS total_billing, avg({sql.FINITE_COST}) AS avg_billing,
    avg({sql.FINITE_COST}) FILTER (NOT cost_is_anomaly) AS clean_avg_billing
FROM ({COST_ANOMALY_FLAGS_SQL}) GROUP BY ALL
"""


def peer_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost anomalies per department and diagnosis, flagging those that are also global anomalies."""
    peer_group_cols = ["department", "diagnosis_code"]
    patients = load(spark, data_dir, "silver_patients").select(
        "patient_id", *peer_group_cols, "cost"
    )
    is_global = Baseline.of(patients, "cost").is_anomaly("cost")
    return find_group_anomalies(patients, "cost", peer_group_cols).withColumn(
        "is_global_anomaly", is_global
    )


PEER_COST_ANOMALIES_SQL = f"""
SELECT patient_id, department, diagnosis_code, cost, count(*) OVER peers AS peer_count,
    avg(cost) OVER peers AS peer_mean,
    (cost - avg(cost) OVER peers) / nullif(stddev_samp(cost) OVER peers, 0) AS peer_zscore,
    cost_is_anomaly AS is_global_anomaly
FROM ({COST_ANOMALY_FLAGS_SQL}) WHERE isfinite(cost)
WINDOW peers AS (PARTITION BY department, diagnosis_code)
QUALIFY abs(peer_zscore) > 3
"""


def cost_anomalies_iterated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost anomalies by iterative three-sigma clipping, excluding earlier ones in each round."""
    patients = load(spark, data_dir, "silver_patients").select("patient_id", "cost")
    return find_sigma_clipped_anomalies(patients, "cost")


COST_ANOMALIES_ITERATED_SQL = """
WITH RECURSIVE scored AS (
    SELECT patient_id, cost, 0 AS round_no, 0::DOUBLE AS cost_zscore, true AS goes_on
    FROM silver_patients WHERE isfinite(cost)
    UNION ALL
    SELECT *, max(abs(z)) OVER () > 3
    FROM (SELECT patient_id, cost, round_no + 1,
              (cost - avg(cost) OVER ()) / nullif(stddev_samp(cost) OVER (), 0) AS z
          FROM scored WHERE goes_on AND abs(cost_zscore) <= 3))
SELECT patient_id, cost, round_no, cost_zscore FROM scored WHERE abs(cost_zscore) > 3
"""


def admission_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze records per admission date, in date order, and flag spikes and drops."""
    bronze = load(spark, data_dir, "bronze_records")
    return detect_volume_drift(bronze, "admission_date").orderBy("admission_date")


_DRIFT_COLUMNS = """record_count, avg(record_count) OVER history AS moving_avg,
    stddev_samp(record_count) OVER history AS moving_std,
    coalesce(moving_std > 1e-9 AND abs(record_count - moving_avg) > 2 * moving_std + 1e-9, false)
        AS is_drift"""

ADMISSION_VOLUME_DRIFT_SQL = f"""
SELECT admission_date, {_DRIFT_COLUMNS}
FROM (SELECT admission_date, count(*) AS record_count FROM bronze_records GROUP BY ALL)
WINDOW history AS (ORDER BY admission_date NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""


def source_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each source system's daily volume, including days without data."""
    return audits.detect_delivery_drift(load(spark, data_dir, "bronze_records"))


SOURCE_VOLUME_DRIFT_SQL = f"""
WITH calendar AS (
    SELECT source_system, unnest(generate_series(
        min(ingestion_date), (SELECT max(ingestion_date) FROM bronze_records), INTERVAL 1 DAY
    ))::DATE AS ingestion_date
    FROM {sql.NORMALIZED_BRONZE} GROUP BY source_system),
counts AS (
    SELECT c.source_system, c.ingestion_date, count(b.record_seq) AS record_count
    FROM calendar c LEFT JOIN {sql.NORMALIZED_BRONZE} b
        ON b.source_system IS NOT DISTINCT FROM c.source_system
        AND b.ingestion_date = c.ingestion_date
    GROUP BY ALL)
SELECT source_system, ingestion_date, {_DRIFT_COLUMNS} FROM counts
WINDOW history AS (
    PARTITION BY source_system ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality check failures per source system and ingestion date."""
    return audits.build_quality_scorecard(load(spark, data_dir, "bronze_records"))


SOURCE_QUALITY_SCORECARD_SQL = f"""
SELECT source_system, ingestion_date, count(*) AS row_count,
    count(*) FILTER (patient_id IS NULL) AS null_id,
    count(*) FILTER (admission_date IS NULL) AS null_admission,
    count(*) FILTER ({sql.BAD_AGE}) AS bad_age, count(*) FILTER ({sql.BAD_COST}) AS bad_cost,
    count(*) FILTER ({sql.BAD_GENDER}) AS bad_gender,
    count(*) FILTER ({sql.BAD_DIAGNOSIS}) AS bad_diagnosis,
    count(*) FILTER ({sql.ANY_FAILURE} IS NOT TRUE) / count(*) AS clean_share
FROM {sql.NORMALIZED_BRONZE} GROUP BY ALL
"""


def source_freshness(
    spark: SparkSession, data_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Check each source system against the freshness limit, as of `at` and over its history."""
    return audits.check_freshness(load(spark, data_dir, "bronze_records"), at)


SOURCE_FRESHNESS_SQL = f"""
SELECT source_system, count(*) AS load_count, max(loaded) AS last_load,
    (epoch_us({sql.RUN_TIME}) - epoch_us(last_load)) / 3.6e9 AS hours_since_load,
    hours_since_load > 24 AS is_stale, max(gap) AS longest_gap_hours,
    count(*) FILTER (gap > 24) AS late_gaps
FROM (
    SELECT *, (epoch_us(loaded) - lag(epoch_us(loaded)) OVER loads) / 3.6e9 AS gap
    FROM (SELECT DISTINCT source_system, ingestion_timestamp AS loaded FROM {sql.NORMALIZED_BRONZE})
    WINDOW loads AS (PARTITION BY source_system ORDER BY loaded))
GROUP BY source_system
"""


def bronze_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load that duplicate an earlier load from the same source."""
    return audits.detect_duplicate_loads(load(spark, data_dir, "bronze_records"))


BRONZE_REPEATED_LOADS_SQL = f"""
SELECT source AS source_system, ingestion_timestamp, count(*) AS row_count,
    count(*) FILTER (is_resent) AS resent_rows, bool_and(is_resent) AS is_repeat
FROM (
    SELECT {sql.normalize_string("source_system")} AS source, ingestion_timestamp,
        ingestion_timestamp > min(ingestion_timestamp) OVER (
            PARTITION BY source, patient_id, name, age, gender, department, diagnosis_code,
                admission_date, blood_pressure, cost) AS is_resent
    FROM bronze_records)
GROUP BY ALL
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each source's Bronze rows and billing into dropped, superseded and kept."""
    return audits.reconcile(load(spark, data_dir, "bronze_records"))


LAYER_RECONCILIATION_SQL = f"""
SELECT source_system, count(*) AS bronze_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    coalesce(sum({sql.FINITE_COST}) FILTER (fate = 'dropped'), 0) AS dropped_billing,
    coalesce(sum({sql.FINITE_COST}) FILTER (fate = 'superseded'), 0) AS superseded_billing,
    coalesce(sum({sql.FINITE_COST}) FILTER (fate = 'kept'), 0) AS kept_billing
FROM (
    SELECT *, CASE WHEN patient_id IS NULL THEN 'dropped'
                   WHEN row_number() OVER newest = 1 THEN 'kept' ELSE 'superseded' END AS fate
    FROM {sql.NORMALIZED_BRONZE}
    WINDOW newest AS (PARTITION BY patient_id ORDER BY ingestion_timestamp DESC, record_seq DESC))
GROUP BY ALL
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in the landing CSV files and flag conflicts between files."""
    files = load(spark, data_dir, "landing_files")
    return infer_field_types(files, load(spark, data_dir, "landing_lines"))


CSV_SCHEMA_INFERENCE_SQL = r"""
WITH texts AS (
    SELECT file_id, true AS is_header, header_line AS line FROM landing_files
    WHERE lower(file_name) LIKE '%.csv' AND header_line <> ''
    UNION ALL SELECT file_id, false, line_text FROM landing_lines),
cells AS (
    SELECT file_id, is_header, field_no::INT AS field_no,
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS v
    FROM (SELECT file_id, is_header, unnest(parts) AS cell,
              generate_subscripts(parts, 1) AS field_no
          FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
                FROM texts))),
seen AS (
    SELECT file_id, field_no, count(*) AS n, CASE
        WHEN bool_and(v SIMILAR TO '[+-]?\d+' AND try_cast(v AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(v SIMILAR TO '[+-]?\d+' AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(v SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
        WHEN bool_and(v SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(v AS DATE) IS NOT NULL)
            THEN 'date' END AS fitting
    FROM cells WHERE NOT is_header AND v <> '' GROUP BY ALL),
typed AS (
    SELECT file_id, field_no, v AS field_name, coalesce(n, 0) AS value_count,
        coalesce(fitting, 'string') AS inferred_type
    FROM cells LEFT JOIN seen USING (file_id, field_no) WHERE is_header)
SELECT *, value_count > 0 AND EXISTS (
    SELECT 1 FROM typed other
    WHERE other.field_name = typed.field_name AND other.file_id <> typed.file_id
        AND other.value_count > 0 AND other.inferred_type <> typed.inferred_type) AS conflicting
FROM typed
"""


def approx_cost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost quartiles and the 99th percentile per department over the full Bronze history."""
    records = normalize_strings(load(spark, data_dir, "bronze_records"))
    estimates = approx_quantiles(
        records, "cost", ["department"], {**QUARTILES, "p99": 0.99}
    )
    return estimates.withColumnsRenamed({"lowest": "min_cost", "highest": "max_cost"})


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per source system, by month and overall."""
    return audits.estimate_distinct_patients(load(spark, data_dir, "bronze_records"))


def approx_frequent_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs that account for at least 0.1% of Bronze records."""
    return audits.find_placeholder_ids(load(spark, data_dir, "bronze_records"))
