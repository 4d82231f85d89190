"""Build readmission labels from a proxy rule, follow-up outcomes or admission history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lead,
    lit,
    mode,
    nullif,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    when,
)

from wardlake.functions.numbers import finite_or_null, holds
from wardlake.operators.records import (
    latest_per_key,
    normalize_strings,
    drop_missing_keys,
)
from wardlake.plans.silver import PATIENT_KEY, RECENCY_COLUMNS

LABEL_COLUMN = "readmitted"
ADMISSION_KEYS = (PATIENT_KEY, "admission_date")


def readmission_rule(age_threshold: int = 65, cost_threshold: float = 15_000) -> Column:
    """Return the proxy label: 1 if age or cost exceeds its threshold, otherwise 0.

    A missing value fails only its own condition. The label is derived from two model features
    (target leakage), so a good score against it has no clinical meaning.
    """
    return holds(
        (col("age") > age_threshold) | (finite_or_null("cost") > cost_threshold)
    ).cast("int")


def label_readmission(patients_df: DataFrame) -> DataFrame:
    """Add the proxy label unless a `readmitted` column already exists."""
    return (
        patients_df
        if LABEL_COLUMN in patients_df.columns
        else patients_df.withColumn(LABEL_COLUMN, readmission_rule())
    )


def with_observed_label(patients_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add `readmitted`: 1 if any follow-up outcome is 1, else 0 if any is 0, else null."""
    valid_df = outcomes_df.where(col(LABEL_COLUMN).isin(0, 1))
    labels_df = valid_df.groupBy(PATIENT_KEY).agg(
        F.max(LABEL_COLUMN).alias(LABEL_COLUMN)
    )
    return patients_df.join(labels_df, PATIENT_KEY, "left")


def build_admission_labels(bronze_df: DataFrame, within_days: int = 30) -> DataFrame:
    """Return one row per patient and admission date, labelled 1 if readmitted in `within_days`.

    Duplicates and corrections are removed before the window, which limits skew: even a placeholder
    ID with a third of all records contributes at most one row per calendar day.
    """
    return _label_admissions(
        _clean_admission_records(bronze_df).select(*ADMISSION_KEYS).distinct(),
        within_days,
    )


def build_admission_examples(bronze_df: DataFrame, within_days: int = 30) -> DataFrame:
    """Build labelled training examples from the latest record of each admission.

    Admissions less than `within_days` before the latest ingestion date are excluded: they are
    right-censored, and labelling them negative would understate the risk. Blank and shared patient
    IDs are also excluded, since the next admission under such an ID belongs to someone else.
    """
    admissions_df = latest_per_key(
        _clean_admission_records(bronze_df), ADMISSION_KEYS, RECENCY_COLUMNS
    )
    cutoff_date = date_sub(bronze_df.agg(F.max("ingestion_date")).scalar(), within_days)
    return (
        _label_admissions(admissions_df, within_days)
        .withColumn("is_person", (col(PATIENT_KEY) != "") & _has_consistent_identity())
        .where(col("is_person") & (col("admission_date") <= cutoff_date))
        .drop("is_person")
    )


def _has_consistent_identity() -> Column:
    """Check whether a majority of a patient ID's records agree on name, or on age within a year.

    Missing names and invalid ages are ignored, so an ID with only those counts as one person.
    """
    patient_window = Window.partitionBy(PATIENT_KEY)
    name = _name_key()
    age = when(col("age").between(0, 120), col("age"))
    name_count = count(name).over(patient_window)
    age_count = count(age).over(patient_window)
    name_matches = count_if(
        name == mode(name, deterministic=True).over(patient_window)
    ).over(patient_window)
    age_matches = count_if(
        F.abs(age - mode(age, deterministic=True).over(patient_window)) <= 1
    ).over(patient_window)
    # Also compare with the name count, so a few matching ages can't outweigh many different names.
    has_consistent_age = (2 * age_matches > age_count) & (2 * age_matches >= name_count)
    return (
        (2 * name_matches > name_count)
        | has_consistent_age
        | (name_count + age_count == 0)
    )


def _name_key() -> Column:
    """Normalize `name` to sorted tokens without punctuation or quoted nicknames; null if empty."""
    without_nickname = regexp_replace("name", r'(?<=\s)"[^"]*"', "")
    tokens = regexp_extract_all(without_nickname, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return nullif(array_join(sort_array(tokens), " "), lit(""))


def _clean_admission_records(bronze_df: DataFrame) -> DataFrame:
    return normalize_strings(drop_missing_keys(bronze_df, ADMISSION_KEYS))


def _label_admissions(admissions_df: DataFrame, within_days: int) -> DataFrame:
    patient_window = Window.partitionBy(PATIENT_KEY).orderBy("admission_date")
    days_to_next = datediff(
        lead("admission_date").over(patient_window), "admission_date"
    )
    prior_admissions = (row_number().over(patient_window) - 1).cast("long")
    history_df = admissions_df.withColumns(
        {"prior_admissions": prior_admissions, "days_to_next": days_to_next}
    )
    return history_df.withColumn(
        LABEL_COLUMN, holds(col("days_to_next") <= within_days).cast("int")
    )
