"""Parse patient messages into records. Supports both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.operators.records import expand_json, normalize_strings, add_audit_columns
from wardlake.schemas import PAYLOAD_SCHEMA

STREAM_SOURCE = "STREAM"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Expand the JSON `payload` into columns without normalizing the values.

    Missing or mistyped fields become null. A payload that is not a JSON object has all fields set
    to null and is flagged `is_malformed`; it never fails the stream. The sender's timestamp
    remains a string.
    """
    decoded_df = expand_json(messages, "payload", PAYLOAD_SCHEMA)
    return decoded_df.withColumnRenamed("timestamp", "message_timestamp")


def clean_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and normalize their string columns using the same rules as Silver."""
    string_columns = ["patient_id", "gender", "department", "diagnosis_code"]
    return normalize_strings(decode_messages(messages), string_columns)


def as_bronze_records(messages: DataFrame) -> DataFrame:
    """Decode messages and add the Bronze audit columns.

    The ingestion timestamp is the broker arrival time, which, unlike processing time, does not
    change on replay.
    """
    bronze_df = add_audit_columns(
        decode_messages(messages), STREAM_SOURCE, col("arrived_at")
    )
    return bronze_df.drop("arrived_at", "is_malformed")
