"""Privacy and lineage audit queries that run on a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake import sql_fragments as sql
from wardlake.governance import lineage, privacy
from wardlake.sources.datasets import AS_OF, load
from wardlake.sources.scratch import new_folder


def mask_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a hashed ID and an age range to each Silver record, retaining the original values."""
    return privacy.mask_patients(load(spark, data_dir, "silver_patients"))


MASK_PATIENTS_SQL = f"""
SELECT *, sha256(patient_id) AS patient_id_hash, {sql.age_range()} AS age_range
FROM silver_patients
"""


def redact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze records with sensitive columns redacted."""
    return privacy.redact(load(spark, data_dir, "bronze_records"))


REDACT_COLUMNS_SQL = """
SELECT * REPLACE (
    '[REDACTED]' AS name, '[REDACTED]' AS admission_date, '[REDACTED]' AS blood_pressure)
FROM bronze_records
"""


def research_extract(
    spark: SparkSession, data_dir: str, salt: str = "study-7:"
) -> DataFrame:
    """Export the record history using a study-specific salt and return the saved extract."""
    bronze_df = load(spark, data_dir, "bronze_records")
    return privacy.export_for_research(bronze_df, new_folder(spark, "extract"), salt)


RESEARCH_EXTRACT_SQL = f"""
SELECT DISTINCT ON (record_seq) sha256('study-7:' || patient_id) AS patient_token,
    '[REDACTED]' AS name, {sql.age_range()} AS age_range, gender, department, diagnosis_code,
    year(admission_date)::INT AS admission_year, cost
FROM {sql.NORMALIZED_BRONZE} WHERE patient_id IS NOT NULL
"""


def masked_cohort_sizes(
    spark: SparkSession, data_dir: str, least_size: int = 5
) -> DataFrame:
    """Compute cohort sizes after masking ages and flag cohorts at risk of re-identification."""
    return privacy.compute_cohort_sizes(
        load(spark, data_dir, "silver_patients"), least_size
    )


MASKED_COHORT_SIZES_SQL = f"""
SELECT {sql.age_range()} AS age_range, gender, department, count(*) AS patient_count,
    count(DISTINCT diagnosis_code) AS diagnosis_count, count(*) < 5 AS too_small
FROM silver_patients GROUP BY ALL
"""


def lineage_record_history(
    spark: SparkSession, data_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Append a nightly run to a copy of the lineage history and read back the full log."""
    log_path = new_folder(spark, "lineage")
    lineage.append_entries(load(spark, data_dir, "lineage_log"), log_path)
    lineage.record_lineage(spark, log_path, lineage.NIGHTLY_STEPS, at)
    return lineage.read_lineage_history(spark, log_path)


LINEAGE_RECORD_HISTORY_SQL = f"""
SELECT * FROM lineage_log
UNION ALL
SELECT {sql.RUN_TIME}, *, 'nightly run' FROM (VALUES
    ('landing/patients', 'bronze/patients', 'INGEST'),
    ('bronze/patients', 'silver/patients', 'NORMALIZE'),
    ('silver/patients', 'gold/patient_summary', 'AGGREGATE'),
    ('silver/patients', 'models/cost', 'TRAIN'))
"""


def lineage_layer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data flow between layers for the governance page's diagram."""
    return lineage.summarize_layer_lineage(load(spark, data_dir, "lineage_log"))


LINEAGE_LAYER_FLOW_SQL = """
SELECT split_part(source_name, '/', 1) AS source_layer,
    split_part(target_name, '/', 1) AS target_layer, transform_type,
    count(DISTINCT [source_name, target_name]) AS edge_count, count(*) AS entry_count,
    max(recorded_at) AS last_recorded_at
FROM lineage_log GROUP BY ALL
"""


def _build_bfs_sql(name: str, edges_sql: str, origins_sql: str) -> str:
    """Build a recursive CTE for breadth-first search, keyed by origin and node."""
    return f"""{name}(origin, node, hops, via) USING KEY (origin, node) AS (
    SELECT DISTINCT origin, origin, 0, NULL::VARCHAR FROM ({origins_sql}) origins(origin)
    UNION ALL
    SELECT w.origin, e.head, min(w.hops) + 1, min(e.tail)
    FROM {name} w JOIN ({edges_sql}) e(tail, head) ON e.tail = w.node
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.{name} seen WHERE seen.origin = w.origin AND seen.node = e.head)
    GROUP BY w.origin, e.head)"""


_EDGES_SQL = "SELECT DISTINCT source_name, target_name FROM lineage_log"


def lineage_downstream_impact(
    spark: SparkSession, data_dir: str, start: str = lineage.BRONZE
) -> DataFrame:
    """Find every downstream dataset, model and export affected by bad data in `start`."""
    return lineage.find_downstream_impact(load(spark, data_dir, "lineage_log"), start)


LINEAGE_DOWNSTREAM_IMPACT_SQL = f"""
WITH RECURSIVE {_build_bfs_sql("walk", _EDGES_SQL, "SELECT 'bronze/patients'")}
SELECT node AS dataset, hops, via AS reached_from FROM walk WHERE hops > 0
"""


def lineage_export_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each export's upstream datasets back to Silver or an external source."""
    return lineage.trace_export_provenance(load(spark, data_dir, "lineage_log"))


LINEAGE_EXPORT_PROVENANCE_SQL = f"""
WITH RECURSIVE inputs AS (
    SELECT DISTINCT target_name AS made, source_name AS made_from FROM lineage_log
    WHERE target_name NOT IN (source_name, 'silver/patients')),
{_build_bfs_sql("walk", "SELECT * FROM inputs", "SELECT made FROM inputs WHERE made LIKE 'exports/%'")}
SELECT origin AS export_name, node AS ancestor_name, hops,
    node NOT IN (SELECT made FROM inputs) AS is_origin
FROM walk WHERE hops > 0
"""


def lineage_unmasked_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exports that receive Silver patient data through a path with no masking step."""
    return lineage.classify_export_exposure(load(spark, data_dir, "lineage_log"))


LINEAGE_UNMASKED_EXPORTS_SQL = f"""
WITH RECURSIVE {_build_bfs_sql("anyhow", _EDGES_SQL, "SELECT 'silver/patients'")},
{_build_bfs_sql("plain", _EDGES_SQL + " WHERE transform_type <> 'MASK'", "SELECT 'silver/patients'")}
SELECT node AS export_name,
    CASE WHEN plain.hops IS NOT NULL THEN 'unmasked'
         WHEN anyhow.hops IS NOT NULL THEN 'masked' ELSE 'unrelated' END AS status,
    plain.hops AS unmasked_hops
FROM (SELECT DISTINCT unnest([source_name, target_name]) AS node FROM lineage_log)
    LEFT JOIN anyhow USING (node) LEFT JOIN plain USING (node)
WHERE node LIKE 'exports/%'
"""


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's stage in a full rebuild and flag datasets blocked by cycles."""
    return lineage.compute_rebuild_order(load(spark, data_dir, "lineage_log"))


LINEAGE_REBUILD_ORDER_SQL = f"""
WITH RECURSIVE edges AS ({_EDGES_SQL} WHERE source_name <> target_name),
datasets AS (
    SELECT dataset, count(source_name) AS input_count
    FROM (SELECT DISTINCT unnest([source_name, target_name]) AS dataset FROM lineage_log)
        LEFT JOIN edges ON target_name = dataset
    GROUP BY dataset),
built(dataset, stage) USING KEY (dataset) AS (
    SELECT dataset, 0 FROM datasets WHERE input_count = 0
    UNION ALL
    SELECT d.dataset, max(b.stage) + 1
    FROM recurring.built b JOIN edges e ON e.source_name = b.dataset
        JOIN datasets d ON d.dataset = e.target_name
    WHERE d.dataset NOT IN (SELECT dataset FROM recurring.built)
    GROUP BY d.dataset, d.input_count HAVING count(*) = d.input_count)
SELECT dataset, input_count, stage AS rebuild_stage, stage IS NULL AS is_blocked
FROM datasets LEFT JOIN built USING (dataset)
"""
