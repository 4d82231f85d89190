"""Schemas for the records that the lakehouse ingests and stores."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def record(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by the nullable `fields`."""
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in fields.items())]
    )


PATIENT = record(
    patient_id=TEXT,
    name=TEXT,
    age=INT,
    gender=TEXT,
    department=TEXT,
    diagnosis_code=TEXT,
    admission_date=DATE,
    blood_pressure=TEXT,
    cost=DOUBLE,
)
_AUDIT_FIELDS = {
    "ingestion_timestamp": TIMESTAMP,
    "source_system": TEXT,
    "ingestion_date": DATE,
}
# record_seq breaks ties between a patient's records with the same ingestion timestamp.
LANDING_FIELDS = {**_AUDIT_FIELDS, "record_seq": LONG}
SILVER_SCHEMA = record(PATIENT, **_AUDIT_FIELDS)
BRONZE_SCHEMA = record(PATIENT, **LANDING_FIELDS)

LANDING_FILE_SCHEMA = record(
    file_id=LONG,
    file_name=TEXT,
    source_system=TEXT,
    received_at=TIMESTAMP,
    header_line=TEXT,
)
LANDING_LINE_SCHEMA = record(file_id=LONG, line_no=LONG, line_text=TEXT)

MESSAGE_SCHEMA = record(message_id=LONG, arrived_at=TIMESTAMP, payload=TEXT)
PAYLOAD_SCHEMA = record(
    patient_id=TEXT,
    age=INT,
    gender=TEXT,
    department=TEXT,
    cost=DOUBLE,
    diagnosis_code=TEXT,
    timestamp=TEXT,
)
STREAMED_SCHEMA = record(
    message_id=LONG,
    **{
        field.name: field.dataType
        for field in PAYLOAD_SCHEMA
        if field.name in PATIENT.names
    },
    message_timestamp=TEXT,
    **_AUDIT_FIELDS,
)

OUTCOME_SCHEMA = record(patient_id=TEXT, readmitted=INT, observed_on=DATE)

_REQUEST_FIELDS = {
    "age": INT,
    "gender": TEXT,
    "department": TEXT,
    "diagnosis_code": TEXT,
}
SCORE_REQUEST_SCHEMA = record(
    request_id=LONG, requested_at=TIMESTAMP, **_REQUEST_FIELDS
)
SCORE_BATCH_SCHEMA = record(
    batch_id=LONG, requested_at=TIMESTAMP, patients=ArrayType(record(**_REQUEST_FIELDS))
)

LINEAGE_ENTRY_SCHEMA = record(
    recorded_at=TIMESTAMP,
    source_name=TEXT,
    target_name=TEXT,
    transform_type=TEXT,
    description=TEXT,
)
RUN_ENTRY_SCHEMA = record(
    entry_id=LONG,
    run_id=LONG,
    run_name=TEXT,
    entry_kind=TEXT,
    entry_name=TEXT,
    text_value=TEXT,
    metric_value=DOUBLE,
    metric_step=INT,
    logged_at=TIMESTAMP,
)
