"""Load datasets: directories with one `<table>.parquet` per lakehouse input table.

Each package's `queries` module runs that package's jobs against a dataset directory. The dataset
is treated as read-only; jobs write their output to a new scratch directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake import schemas
from wardlake.sources.files import join

# Default run timestamp for queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 4, 1, tzinfo=UTC)

TABLE_SCHEMAS = {
    "landing_files": schemas.LANDING_FILE_SCHEMA,  # source files awaiting ingestion
    "landing_lines": schemas.LANDING_LINE_SCHEMA,  # lines of those files, excluding headers
    "bronze_records": schemas.BRONZE_SCHEMA,  # raw history, with multiple records per patient
    "admission_history": schemas.BRONZE_SCHEMA,  # a year of another hospital group's raw records
    "silver_patients": schemas.SILVER_SCHEMA,  # curated table before its next refresh
    "patient_messages": schemas.MESSAGE_SCHEMA,  # contents of the message topic
    "readmission_outcomes": schemas.OUTCOME_SCHEMA,  # follow-ups: 1 if readmitted within 30 days
    "score_requests": schemas.SCORE_REQUEST_SCHEMA,  # single-patient prediction requests
    "score_batches": schemas.SCORE_BATCH_SCHEMA,  # batch prediction requests
    "lineage_log": schemas.LINEAGE_ENTRY_SCHEMA,  # recorded transformations
    "run_entries": schemas.RUN_ENTRY_SCHEMA,  # training run log entries
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a dataset table's Parquet file or directory."""
    return join(data_dir, f"{table}.parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))
