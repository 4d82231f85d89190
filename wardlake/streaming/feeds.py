"""Stateless streaming jobs that append one row per message to a table, exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.governance.privacy import mask_patients
from wardlake.ml.forests import Forest
from wardlake.ml.scoring import score_cost
from wardlake.operators.outliers import Baseline, add_zscore_flags
from wardlake.operators.records import drop_missing_keys
from wardlake.streaming.messages import (
    as_bronze_records,
    clean_messages,
    decode_messages,
)
from wardlake.streaming.sinks import StreamRun, stream_to_table


def start_ingestion(
    messages: DataFrame, bronze_path: str, run: StreamRun
) -> StreamingQuery:
    """Append all messages, including malformed ones, to a dedicated Bronze table.

    The merges in `wardlake.plans.silver` combine this table with the data loaded from files.
    """
    return stream_to_table(
        as_bronze_records(messages), bronze_path, run, "ingestion_date"
    )


def start_masked_feed(
    messages: DataFrame, feed_path: str, run: StreamRun, salt: str | None = None
) -> StreamingQuery:
    """Publish messages that have a patient ID, omitting the raw ID, exact age and payload.

    IDs are normalized before hashing so that the hashes match those of masked Silver rows.
    """
    valid_df = drop_missing_keys(clean_messages(messages), ["patient_id"])
    masked_df = mask_patients(valid_df, salt).select(
        "message_id",
        "arrived_at",
        "patient_id_hash",
        "age_range",
        "gender",
        "department",
        "diagnosis_code",
        "cost",
    )
    return stream_to_table(masked_df, feed_path, run)


def start_cost_alerts(
    messages: DataFrame, baseline: Baseline, alerts_path: str, run: StreamRun
) -> StreamingQuery:
    """Write an alert for each message whose cost is anomalous relative to a fixed `baseline`."""
    alerts_df = (
        add_zscore_flags(clean_messages(messages), "cost", baseline=baseline)
        .where("cost_is_anomaly")
        .select(
            "message_id",
            "arrived_at",
            "patient_id",
            "department",
            "cost",
            "cost_zscore",
        )
    )
    return stream_to_table(alerts_df, alerts_path, run)


def start_cost_scoring(
    messages: DataFrame, model_path: str, predictions_path: str, run: StreamRun
) -> StreamingQuery:
    """Write the predicted and billed cost for each message that has all model features.

    The model is loaded once at startup; restart the job to pick up a newer version.
    """
    model = Forest.load(messages.sparkSession, model_path)
    scored_df = score_cost(model, decode_messages(messages)).where("scored")
    predictions_df = scored_df.select("message_id", "cost", "predicted_cost")
    return stream_to_table(predictions_df, predictions_path, run)
