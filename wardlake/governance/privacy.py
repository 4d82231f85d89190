"""Mask and redact patient data before it is shared.

These steps lower the risk of re-identification. They don't make a dataset anonymous or compliant
with any regulation. Use `compute_cohort_sizes` to assess the remaining risk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit, year

from wardlake.functions.privacy import bucketize, pseudonymize
from wardlake.operators.records import normalize_strings, drop_missing_keys
from wardlake.sources.tables import read_version, replace_table

REDACTED = "[REDACTED]"
SENSITIVE_COLUMNS = ("name", "admission_date", "blood_pressure", "ssn")

_CLINICAL_COLUMNS = ("gender", "department", "diagnosis_code")


def mask_patients(
    df: DataFrame, salt: str | None = None, drop_source: bool = False
) -> DataFrame:
    """Add `patient_id_hash` and a five-year `age_range`, each only if its source column exists.

    The original `patient_id` and `age` columns are retained unless `drop_source` is set.
    """
    if "patient_id" in df.columns:
        df = df.withColumn("patient_id_hash", pseudonymize("patient_id", salt))
    if "age" in df.columns:
        df = df.withColumn("age_range", bucketize("age"))
    return df.drop("patient_id", "age") if drop_source else df


def redact(df: DataFrame, columns: Sequence[str] = SENSITIVE_COLUMNS) -> DataFrame:
    """Replace all values in `columns`, including nulls, with `REDACTED`. Ignore missing columns."""
    return df.withColumns(
        {name: lit(REDACTED) for name in df.columns if name in columns}
    )


def research_view(records: DataFrame, salt: str) -> DataFrame:
    """Remove direct identifiers from cleaned records.

    IDs are tokenized with a study-specific `salt`, so a patient's records can be linked within a
    study but not across studies. Ages are generalized to ranges and admission dates to years.
    """
    if not salt:
        raise ValueError(
            "a research extract needs a salt, or its tokens can be reversed"
        )
    return records.select(
        pseudonymize("patient_id", salt).alias("patient_token"),
        lit(REDACTED).alias("name"),
        bucketize("age").alias("age_range"),
        *_CLINICAL_COLUMNS,
        year("admission_date").alias("admission_year"),
        "cost",
    )


def export_for_research(
    bronze_df: DataFrame, extract_path: str, salt: str
) -> DataFrame:
    """Write the `research_view` of the record history and return the saved extract.

    Duplicate Bronze rows are exported only once.
    """
    selected_df = bronze_df.select(
        "record_seq", "patient_id", "age", *_CLINICAL_COLUMNS, "admission_date", "cost"
    )
    # Duplicates match on all columns, so `distinct` can deduplicate by hashing rather than sorting.
    records = normalize_strings(
        drop_missing_keys(selected_df, ["patient_id"]).distinct()
    )
    version = replace_table(research_view(records, salt), extract_path)
    return read_version(bronze_df.sparkSession, version)


def compute_cohort_sizes(patients: DataFrame, min_size: int = 5) -> DataFrame:
    """Count patients and distinct diagnoses per age range, gender and department.

    These three quasi-identifiers can narrow a person down to a cohort, so cohorts with fewer than
    `min_size` patients are flagged as `too_small` to publish.
    """
    patient_count = count("*")
    return patients.groupBy(
        bucketize("age").alias("age_range"), "gender", "department"
    ).agg(
        patient_count.alias("patient_count"),
        count_distinct("diagnosis_code").alias("diagnosis_count"),
        (patient_count < min_size).alias("too_small"),
    )
