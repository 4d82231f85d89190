"""Queries that run the Bronze, Silver and Gold jobs against a dataset directory."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake import sql_fragments as sql
from wardlake.plans import gold, silver
from wardlake.plans.bronze import restore_bronze
from wardlake.plans.flows import lineage_totals, run_release, run_stream_to_gold
from wardlake.plans.stages import Stages
from wardlake.schemas import DOUBLE, INT, LONG, record
from wardlake.sources.datasets import AS_OF, load, table_path
from wardlake.sources.frames import create_dataframe
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import new_folder

MONTH_STARTS = (date(2025, 2, 1), date(2025, 3, 1))

_MERGE_RUN = record(
    run_no=INT,
    records_read=LONG,
    inserted=LONG,
    updated=LONG,
    silver_rows=LONG,
    silver_billing=DOUBLE,
)


def lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lakehouse seeded with the dataset's Silver table."""
    lake = Lake.scratch(spark)
    silver.restore_silver(load(spark, data_dir, "silver_patients"), lake.silver)
    return lake


def silver_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create Silver from Bronze alone, and return the stored table."""
    lake = Lake.scratch(spark)
    silver.refresh_silver(spark, table_path(data_dir, "bronze_records"), lake.silver)
    return silver.read_silver(spark, lake.silver)


SILVER_INITIAL_LOAD_SQL = f"SELECT {sql.SILVER_COLUMNS} FROM {sql.LATEST_BRONZE}"


def silver_merge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into the existing Silver table, and return the stored table."""
    lake = lake_with_silver(spark, data_dir)
    silver.refresh_silver(spark, table_path(data_dir, "bronze_records"), lake.silver)
    return silver.read_silver(spark, lake.silver)


SILVER_MERGE_REFRESH_SQL = f"""
WITH latest AS {sql.LATEST_BRONZE}
SELECT {sql.SILVER_COLUMNS} FROM latest
UNION ALL
SELECT {sql.SILVER_COLUMNS} FROM silver_patients ANTI JOIN latest USING (patient_id)
"""


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Run an incremental merge per cutoff date plus a final one, and return metrics for each run."""
    lake = lake_with_silver(spark, data_dir)
    bronze_path = table_path(data_dir, "bronze_records")
    runs = [
        {
            "run_no": run_no,
            **asdict(silver.merge_new_days(spark, bronze_path, lake.silver, cutoff)),
        }
        for run_no, cutoff in enumerate([*cutoffs, None], start=1)
    ]
    return create_dataframe(spark, runs, _MERGE_RUN)


SILVER_INCREMENTAL_REFRESH_SQL = f"""
WITH records AS (
    SELECT *, CASE WHEN ingestion_date < DATE '2025-02-01' THEN 1
                   WHEN ingestion_date < DATE '2025-03-01' THEN 2 ELSE 3 END AS run
    FROM {sql.NORMALIZED_BRONZE}),
versions AS (
    SELECT patient_id, cost, 0 AS run FROM silver_patients
    UNION ALL
    SELECT patient_id, cost, run FROM records WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, run ORDER BY ingestion_timestamp DESC, record_seq DESC) = 1),
spans AS (
    SELECT *, lag(run) OVER w AS replaced_run, lead(run, 1, 4) OVER w AS next_run
    FROM versions WINDOW w AS (PARTITION BY patient_id ORDER BY run))
SELECT run_no,
    (SELECT count(*) FROM records WHERE run = run_no) AS records_read,
    (SELECT count(*) FROM spans WHERE run = run_no AND replaced_run IS NULL) AS inserted,
    (SELECT count(replaced_run) FROM spans WHERE run = run_no) AS updated,
    (SELECT count(*) FROM spans WHERE run <= run_no AND run_no < next_run) AS silver_rows,
    (SELECT sum({sql.FINITE_COST}) FROM spans WHERE run <= run_no AND run_no < next_run) AS silver_billing
FROM (VALUES (1), (2), (3)) runs(run_no)
"""


def silver_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action the next merge would take for each patient in Bronze."""
    bronze = load(spark, data_dir, "bronze_records")
    return silver.preview_merge(bronze, load(spark, data_dir, "silver_patients"))


SILVER_MERGE_PREVIEW_SQL = f"""
SELECT patient_id,
    CASE WHEN is_new THEN 'insert' WHEN changes <> '' THEN 'update' ELSE 'unchanged' END
        AS merge_action,
    CASE WHEN NOT is_new THEN changes END AS changed_columns, overwrites_newer
FROM (
    SELECT b.patient_id, s.patient_id IS NULL AS is_new,
        coalesce(s.ingestion_timestamp > b.ingestion_timestamp, false) AS overwrites_newer,
        concat_ws(',',
            CASE WHEN b.name IS DISTINCT FROM s.name THEN 'name' END,
            CASE WHEN b.age IS DISTINCT FROM s.age THEN 'age' END,
            CASE WHEN b.gender IS DISTINCT FROM s.gender THEN 'gender' END,
            CASE WHEN b.department IS DISTINCT FROM s.department THEN 'department' END,
            CASE WHEN b.diagnosis_code IS DISTINCT FROM s.diagnosis_code THEN 'diagnosis_code' END,
            CASE WHEN b.admission_date IS DISTINCT FROM s.admission_date THEN 'admission_date' END,
            CASE WHEN b.blood_pressure IS DISTINCT FROM s.blood_pressure THEN 'blood_pressure' END,
            CASE WHEN b.cost IS DISTINCT FROM s.cost THEN 'cost' END,
            CASE WHEN b.source_system IS DISTINCT FROM s.source_system THEN 'source_system' END
        ) AS changes
    FROM {sql.LATEST_BRONZE} b LEFT JOIN silver_patients s ON b.patient_id = s.patient_id)
"""


def batch_and_stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Silver table from the batch and streaming records, and return it."""
    lake = replace(Lake.scratch(spark), bronze=table_path(data_dir, "bronze_records"))
    runner = Stages(spark, lake)
    messages_path = table_path(data_dir, "patient_messages")
    runner.take_messages("parquet", messages_path, new_folder(spark, "progress"))
    runner.refresh_silver()
    return silver.read_silver(spark, lake.silver)


BATCH_AND_STREAM_SILVER_SQL = f"""
SELECT {sql.SILVER_COLUMNS}
FROM (
    SELECT *, 0 AS channel FROM {sql.NORMALIZED_BRONZE}
    UNION ALL BY NAME
    SELECT patient_id, age, gender, department, diagnosis_code, cost,
        arrived_at AS ingestion_timestamp, 'STREAM' AS source_system,
        make_timestamp(epoch_us(arrived_at))::DATE AS ingestion_date,
        message_id AS record_seq, 1 AS channel
    FROM {sql.NORMALIZED_MESSAGES})
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY ingestion_timestamp DESC, channel DESC, record_seq DESC) = 1
"""


def stream_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages into Bronze, merge into the existing Silver, and return the rebuilt Gold."""
    lake = lake_with_silver(spark, data_dir)
    messages_path = table_path(data_dir, "patient_messages")
    restore_bronze(load(spark, data_dir, "bronze_records"), lake.bronze)
    summary = run_stream_to_gold(
        spark, "parquet", messages_path, lake, new_folder(spark, "progress")
    )
    return summary.drop("report_generation_time")


STREAM_TO_GOLD_RUN_SQL = f"""
WITH latest AS ({BATCH_AND_STREAM_SILVER_SQL})
SELECT {sql.SUMMARY_COLUMNS}
FROM (FROM latest UNION ALL BY NAME FROM silver_patients ANTI JOIN latest USING (patient_id))
GROUP BY ALL
"""


def governed_release_run(
    spark: SparkSession, data_dir: str, salt: str = "study-7:"
) -> DataFrame:
    """Run the research release on the admission history, and return its lineage with totals."""
    lake = Lake.scratch(spark)
    restore_bronze(load(spark, data_dir, "admission_history"), lake.bronze)
    run_release(spark, lake, salt)
    return lineage_totals(spark, lake)


GOVERNED_RELEASE_RUN_SQL = f"""
WITH bronze_records AS (FROM admission_history),
silver AS (SELECT *, coalesce({sql.ANY_FAILURE}, false) AS fails FROM {sql.LATEST_BRONZE}),
totals(name, row_count, billing) AS (
    SELECT 'bronze/patients', count(*), sum({sql.FINITE_COST}) FROM admission_history
    UNION ALL SELECT 'silver/patients', count(*), sum({sql.FINITE_COST}) FROM silver
    UNION ALL SELECT 'silver/quarantine', count(*), sum({sql.FINITE_COST}) FROM silver WHERE fails
    UNION ALL SELECT unnest(['silver/valid', 'exports/research']), count(*), sum({sql.FINITE_COST})
        FROM silver WHERE NOT fails
    UNION ALL SELECT 'gold/patient_summary', count(*), sum(total_billing)
        FROM (SELECT {sql.SUMMARY_COLUMNS} FROM silver GROUP BY ALL))
SELECT stages.*, s.row_count AS source_rows, t.row_count AS target_rows, t.billing AS target_billing
FROM (VALUES ('NORMALIZE', 'bronze/patients', 'silver/patients'),
             ('AGGREGATE', 'silver/patients', 'gold/patient_summary'),
             ('FILTER', 'silver/patients', 'silver/valid'),
             ('QUARANTINE', 'silver/patients', 'silver/quarantine'),
             ('MASK', 'silver/valid', 'exports/research')
     ) stages(transform_type, source_name, target_name)
    JOIN totals s ON s.name = source_name JOIN totals t ON t.name = target_name
"""


def gold_patient_summary(
    spark: SparkSession, data_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Rebuild Gold from Silver, and return the stored table."""
    silver_path = table_path(data_dir, "silver_patients")
    return gold.refresh_gold(spark, silver_path, Lake.scratch(spark).gold, at)


GOLD_PATIENT_SUMMARY_SQL = (
    f"SELECT *, {sql.RUN_TIME} AS report_generation_time FROM {sql.GOLD}"
)


def bronze_to_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gold summary directly from each patient's latest Bronze record."""
    return gold.summarize_history(load(spark, data_dir, "bronze_records"))


BRONZE_TO_GOLD_SUMMARY_SQL = (
    f"SELECT {sql.SUMMARY_COLUMNS} FROM {sql.LATEST_BRONZE} GROUP BY ALL"
)
