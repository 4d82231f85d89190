"""Shared pieces of the DuckDB statements that stand beside the queries.

Each statement says what its query returns in the plainest way, with no regard for scale. The
tests run both and compare the rows; no job uses the statements.
"""

from wardlake.schemas import SILVER_SCHEMA


def normalize_string(column: str) -> str:
    """Upper-cased text without outer spaces."""
    return f"upper(trim({column}, ' '))"


def age_range(age: str = "age") -> str:
    """The five-year range of an age."""
    low = f"(floor({age} / 5) * 5)::BIGINT"
    return f"{low} || '-' || ({low} + 4)"


def json_object(text: str) -> str:
    """The text if it is a JSON object, else null."""
    is_object = f"CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END"
    return f"CASE WHEN {is_object} THEN {text} END"


def json_int(document: str, key: str) -> str:
    """A field that is a 32-bit JSON integer, else null."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '{key}' AS INT) END"""


def json_number(document: str, key: str) -> str:
    """A field that is a JSON number, else null."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN ({document} ->> '{key}')::DOUBLE END"""


def explode_sliding_windows(rows: str, time: str) -> str:
    """The rows, once for each of the five windows that hold their time."""
    return f"""(
    SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT r.*, to_timestamp((floor(epoch({time}) / 60) - back) * 60) AS window_start
          FROM (SELECT *, unnest(range(5)) AS back FROM {rows}) r))"""


RUN_TIME = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
SILVER_COLUMNS = ", ".join(SILVER_SCHEMA.names)
FINITE_COST = "CASE WHEN isfinite(cost) THEN cost END"

BAD_AGE = "age NOT BETWEEN 0 AND 120"
BAD_COST = "cost NOT BETWEEN 0 AND 1000000"
BAD_GENDER = "gender NOT IN ('M', 'F', 'O')"
BAD_DIAGNOSIS = (
    "diagnosis_code NOT IN ('I10', 'E11.9', 'F32.9', 'M54.5', 'J06.9', 'Z00.00')"
)
ANY_FAILURE = f"""(patient_id IS NULL OR admission_date IS NULL
    OR {BAD_AGE} OR {BAD_COST} OR {BAD_GENDER} OR {BAD_DIAGNOSIS})"""

NORMALIZED_BRONZE = f"""(
    SELECT * REPLACE (
        {normalize_string("patient_id")} AS patient_id, {normalize_string("name")} AS name, {normalize_string("gender")} AS gender,
        {normalize_string("department")} AS department, {normalize_string("diagnosis_code")} AS diagnosis_code,
        {normalize_string("blood_pressure")} AS blood_pressure, {normalize_string("source_system")} AS source_system)
    FROM bronze_records)"""

LATEST_BRONZE = f"""(
    SELECT * FROM {NORMALIZED_BRONZE} WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY ingestion_timestamp DESC, record_seq DESC) = 1)"""

SUMMARY_COLUMNS = f"""department, gender, diagnosis_code, count(*) AS patient_count,
    avg(age) AS avg_age, sum({FINITE_COST}) AS total_billing, avg({FINITE_COST}) AS avg_billing,
    max(admission_date) AS latest_admission, min(admission_date) AS earliest_admission"""

GOLD = f"(SELECT {SUMMARY_COLUMNS} FROM silver_patients GROUP BY ALL)"

COST_MEAN = f"(SELECT avg({FINITE_COST}) FROM silver_patients)"
COST_STDDEV = f"(SELECT nullif(stddev_samp({FINITE_COST}), 0) FROM silver_patients)"
COST_ZSCORE = f"({FINITE_COST} - {COST_MEAN}) / {COST_STDDEV}"

DECODED_MESSAGES = f"""(
    SELECT message_id, arrived_at, body IS NULL AS is_malformed,
        body ->> 'patient_id' AS patient_id, {json_int("body", "age")} AS age,
        body ->> 'gender' AS gender, body ->> 'department' AS department,
        {json_number("body", "cost")} AS cost, body ->> 'diagnosis_code' AS diagnosis_code,
        body ->> 'timestamp' AS message_timestamp
    FROM (SELECT *, {json_object("payload")} AS body FROM patient_messages))"""

NORMALIZED_MESSAGES = f"""(
    SELECT * REPLACE (
        {normalize_string("patient_id")} AS patient_id, {normalize_string("gender")} AS gender,
        {normalize_string("department")} AS department, {normalize_string("diagnosis_code")} AS diagnosis_code)
    FROM {DECODED_MESSAGES})"""
