"""Audits of the Bronze history, per source system.

Source system names are spelled inconsistently, so they are upper-cased and trimmed throughout.
Rows with no source system are grouped as a separate source.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    log10,
    when,
    xxhash64,
)

from wardlake.functions.numbers import finite_or_null, sum_or_zero
from wardlake.functions.times import hours_between, format_month, resolve_run_time
from wardlake.operators.checks import failure_count
from wardlake.operators.lookups import HOT_KEY_SHARE
from wardlake.operators.profiles import approx_distinct_by_period, frequent_values
from wardlake.operators.records import normalize_strings
from wardlake.operators.series import event_gaps, detect_volume_drift
from wardlake.plans.silver import PATIENT_KEY, RECENCY_COLUMNS, get_latest_records
from wardlake.quality.rules import FRESHNESS_LIMIT_HOURS, RECORD_CHECKS, SILVER_CHECKS
from wardlake.schemas import PATIENT

SOURCE_COLUMN = "source_system"


def build_quality_scorecard(bronze: DataFrame) -> DataFrame:
    """Count the rows that fail each check after normalization, per source and ingestion date.

    A row may fail several checks; `clean_share` is the fraction of rows that pass all of them.
    """
    return (
        normalize_strings(bronze)
        .groupBy(SOURCE_COLUMN, "ingestion_date")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(check.violated()).alias(name)
                for name, check in RECORD_CHECKS.items()
            ),
            avg((failure_count(SILVER_CHECKS) == 0).cast("int")).alias("clean_share"),
        )
    )


def detect_delivery_drift(bronze: DataFrame) -> DataFrame:
    """Flag spikes and drops in each source's daily volume, counting days without data as 0."""
    return detect_volume_drift(
        normalize_strings(bronze), "ingestion_date", [SOURCE_COLUMN], fill_gaps=True
    )


def check_freshness(
    bronze: DataFrame,
    at: datetime | None = None,
    limit_hours: float = FRESHNESS_LIMIT_HOURS,
) -> DataFrame:
    """Report whether each source is stale at `at` and how many gaps between loads exceeded the limit."""
    hours_since_load = hours_between("last_event", lit(resolve_run_time(at)))
    load_stats = event_gaps(
        normalize_strings(bronze), "ingestion_timestamp", [SOURCE_COLUMN], limit_hours
    )
    return load_stats.select(
        SOURCE_COLUMN,
        col("event_count").alias("load_count"),
        col("last_event").alias("last_load"),
        hours_since_load.alias("hours_since_load"),
        (hours_since_load > limit_hours).alias("is_stale"),
        "longest_gap_hours",
        "late_gaps",
    )


def detect_duplicate_loads(bronze: DataFrame) -> DataFrame:
    """Count the rows in each load that its source already sent; `is_repeat` marks fully resent loads.

    A row is new only in the first load containing its nine patient field values. One shuffle
    co-locates duplicates, avoiding pairwise comparison of loads. Hot keys are pre-aggregated per
    load so that data skew can't overload a task.
    """
    load_key = [SOURCE_COLUMN, "ingestion_timestamp"]
    record_key = [SOURCE_COLUMN, *PATIENT.names]
    records = normalize_strings(bronze, [SOURCE_COLUMN]).select(
        *load_key, *PATIENT.names
    )
    key_hash = xxhash64(*record_key)
    hot_hashes = (
        records.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    hot_counts = (
        records.where(is_hot).groupBy(*records.columns).agg(count("*").alias("rows"))
    )
    record_counts = (
        records.where(~is_hot).withColumn("rows", lit(1)).unionByName(hot_counts)
    )
    first_ingested_at = F.min("ingestion_timestamp").over(
        Window.partitionBy(*record_key)
    )
    new_rows = sum_or_zero(when(col("is_new"), col("rows")))
    return (
        record_counts.withColumn(
            "is_new", col("ingestion_timestamp") == first_ingested_at
        )
        .groupBy(*load_key)
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - new_rows).alias("resent_rows"),
            (new_rows == 0).alias("is_repeat"),
        )
    )


def reconcile(bronze: DataFrame) -> DataFrame:
    """Break down each source's row count and billing by Bronze-to-Silver outcome.

    A row is dropped for a missing ID, kept as its patient's latest record, or superseded. Every row
    with an ID is first counted as superseded, then signed adjustments reclassify the latest ones as
    kept. This avoids joining the deduplicated records back to the history.
    """
    records = bronze.select(
        PATIENT_KEY,
        *RECENCY_COLUMNS,
        SOURCE_COLUMN,
        finite_or_null("cost").alias("cost"),
    )
    initial_outcome = when(col(PATIENT_KEY).isNull(), "dropped").otherwise("superseded")
    initial_entries = normalize_strings(records).select(
        SOURCE_COLUMN, "cost", initial_outcome, lit(1)
    )
    outcome_deltas = explode(
        create_map(lit("superseded"), lit(-1), lit("kept"), lit(1))
    )
    adjustments = get_latest_records(records).select(
        SOURCE_COLUMN, "cost", outcome_deltas
    )
    signed_entries = initial_entries.union(adjustments).toDF(
        SOURCE_COLUMN, "cost", "fate", "sign"
    )
    # Sum costs by order of magnitude so that offsetting a huge cost can't lose precision in small ones.
    subtotals = (
        signed_entries.groupBy(SOURCE_COLUMN, "fate", floor(log10(F.abs("cost"))))
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(col("sign") * col("cost")).alias("billing"),
        )
        .where(col("rows") > 0)
    )
    totals = (
        sum_or_zero(when(col("fate") == outcome, col(metric))).alias(
            f"{outcome}_{metric}"
        )
        for metric in ("rows", "billing")
        for outcome in ("dropped", "superseded", "kept")
    )
    return subtotals.groupBy(SOURCE_COLUMN).agg(
        F.sum("rows").alias("bronze_rows"), *totals
    )


def estimate_distinct_patients(bronze: DataFrame) -> DataFrame:
    """Estimate each source's distinct patient count, per `load_month` and for 'all' months."""
    records = normalize_strings(bronze).withColumn(
        "load_month", format_month("ingestion_date")
    )
    estimates = approx_distinct_by_period(
        records, PATIENT_KEY, [SOURCE_COLUMN], "load_month"
    )
    return estimates.withColumnRenamed("distinct_estimate", "patient_estimate")


def find_placeholder_ids(bronze: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find IDs frequent enough to be placeholders shared by many patients, whom Silver would merge."""
    return frequent_values(normalize_strings(bronze), PATIENT_KEY, min_share)
