"""A small edge-case dataset with many ties, nulls, duplicates, non-finite numbers and unusual text.

All data is synthetic, and the malformed lines and payloads are intentional.
"""

import csv
import io
import json
import math
from datetime import date, timedelta
from random import Random

from tests.support import parse_utc
from wardlake.schemas import PATIENT, PAYLOAD_SCHEMA

PATIENT_IDS = [
    None,
    "",
    "  ",
    "PAT_1",
    " pat_1 ",
    "PAT_1\t",
    "pat_é",
    "PAT_😀",
    "PAT_Ａ",
]
NAMES = [None, "", 'Test "T" Person, Jr.', " zoë ", "TEST\\PERSON", "x" * 3000]
GENDERS = [None, "", "M", "F", "F", "O", " f", "M\t", "FEMALE"]
DEPARTMENTS = [
    None,
    "",
    "CARDIOLOGY",
    "CARDIOLOGY",
    " cardiology",
    "EAR/NOSE",
    "007",
    "PÉDIATRIE",
]
UNSAFE_PARTITION_VALUES = [
    "W" * 300,
    "__HIVE_DEFAULT_PARTITION__",
    "~A",
    "A=B%2F",
    "A._COPYING_",
]
DIAGNOSIS_CODES = [None, "", "I10", "I10", "i10 ", "E11.9", "X99"]
SOURCES = [None, "", "EHR", "EHR", " ehr ", "LAB", "007", "KLINIK Ü"]
AGES = [None, -1, 0, 4, 5, 45, 65, 66, 120, 121, 250]
EDGE_CASE_COSTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -250.0,
    15000.0,
    15000.01,
    1e6,
    1000000.5,
]

MALFORMED_JSON = [
    None,
    "",
    "  ",
    "heartbeat",
    "{}",
    "[]",
    "null",
    "7",
    '{"patient_id":"P"',
    "{} x",
]
MALFORMED_CSV = [
    None,
    "",
    "   ",
    ",,,",
    "PAT_2,short",
    '"PAT_3","",7.5',
    "a,b,1,c,d,e,f,g,2,extra",
]
MISTYPED_VALUES = {
    "age": ["52", 41.5, "unknown", 3_000_000_000, True],
    "cost": ["12.5", "n/a", "NaN", 7],
    "admission_date": ["2025-02-30", "2025-1-5", "14/03/2025", 20250105],
    "timestamp": [
        None,
        "30/03/2025 10:15",
        "2025-02-30T08:15:00Z",
        "2025-03-29T08:15:00+02:00",
    ],
    "patient_id": [12345],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    silver_rows = _generate_silver_rows(rng)
    files, lines = _generate_landing_tables(rng)
    return {
        "landing_files": files,
        "landing_lines": lines,
        "bronze_records": _generate_bronze_rows(rng, silver_rows),
        "silver_patients": silver_rows,
        "patient_messages": _generate_messages(rng),
        "readmission_outcomes": [
            {
                "patient_id": _random_patient_id(rng),
                "readmitted": rng.choice([0, 0, 1, 9, None]),
            }
            for _ in range(400)
        ],
        "score_requests": [
            {
                "request_id": i,
                "requested_at": parse_utc("2025-03-30"),
                **_random_patient_fields(rng),
            }
            for i in range(80)
        ],
        "score_batches": _generate_prediction_batches(rng),
        "lineage_log": _generate_lineage_entries(rng),
        "run_entries": _generate_run_entries(rng),
        "admission_history": _generate_bronze_rows(rng, silver_rows),
    }


def _random_patient_id(rng: Random) -> str | None:
    return rng.choice(["PAT_0", rng.choice(PATIENT_IDS), f"PAT_{rng.randrange(300)}"])


def _random_patient_fields(rng: Random) -> dict:
    typical_cost = round(rng.lognormvariate(8, 1), rng.choice([-3, 2]))
    typical_date = date(2025, 1, 1) + timedelta(days=rng.randrange(90))
    return {
        "patient_id": _random_patient_id(rng),
        "name": rng.choice(NAMES),
        "age": rng.choice(AGES),
        "gender": rng.choice(GENDERS),
        "department": rng.choice(
            DEPARTMENTS if rng.random() < 0.9 else UNSAFE_PARTITION_VALUES
        ),
        "diagnosis_code": rng.choice(DIAGNOSIS_CODES),
        "admission_date": rng.choice([None, date(1970, 1, 1), *[typical_date] * 8]),
        "blood_pressure": rng.choice([None, "120/80", " 99/60"]),
        "cost": rng.choice(EDGE_CASE_COSTS) if rng.random() < 0.2 else typical_cost,
    }


def _random_ingestion_metadata(rng: Random) -> dict:
    offset_days = rng.choice([0, 1, 2, 4, 5, 6, 9, 30, 31, 58, 59, 91])
    offset_micros = rng.choice([0, 0, 1, 59_999_999, 300_000_000, 86_399_999_999])
    ingested_at = parse_utc("2025-01-01") + timedelta(
        days=offset_days, microseconds=offset_micros
    )
    source = rng.choice(SOURCES)
    return {
        "ingestion_timestamp": ingested_at,
        "source_system": source,
        "ingestion_date": ingested_at.date(),
    }


def _generate_silver_rows(rng: Random) -> list[dict]:
    ids = dict.fromkeys([*PATIENT_IDS[1:], *(f"PAT_{i}" for i in range(250))])
    return [
        {
            **_random_patient_fields(rng),
            **_random_ingestion_metadata(rng),
            "patient_id": id_,
        }
        for id_ in ids
    ]


def _generate_bronze_rows(rng: Random, silver_rows: list[dict]) -> list[dict]:
    records = [
        {**_random_patient_fields(rng), **_random_ingestion_metadata(rng)}
        for _ in range(500)
    ]
    reingestion_metadata = {
        "ingestion_timestamp": parse_utc("2025-03-20"),
        "ingestion_date": date(2025, 3, 20),
    }
    records += [
        {**record, **reingestion_metadata} for record in records[:25]
    ] + silver_rows[:60]
    rng.shuffle(records)
    sequenced_records = [
        {**record, "record_seq": seq} for seq, record in enumerate(records)
    ]
    return sequenced_records + rng.choices(sequenced_records, k=80)


def _corrupt_fields(rng: Random, fields: dict) -> dict:
    """Simulate dirty input by randomly dropping fields and injecting values of the wrong type."""
    if fields["cost"] is not None and not math.isfinite(fields["cost"]):
        fields["cost"] = None
    for name in fields.keys() & {rng.choice(list(MISTYPED_VALUES))}:
        if rng.random() < 0.4:
            fields[name] = rng.choice(MISTYPED_VALUES[name])
    return {name: value for name, value in fields.items() if rng.random() < 0.95}


def _generate_messages(rng: Random) -> list[dict]:
    messages = []
    for i in range(300):
        arrived_at = parse_utc("2025-03-29T23:30") + timedelta(
            seconds=20 * rng.randrange(270)
        )
        arrived_at = (
            _random_ingestion_metadata(rng)["ingestion_timestamp"]
            if i % 10 == 0
            else arrived_at
        )
        sent_at = arrived_at - timedelta(minutes=rng.choice([0, 0, 3, 40]))
        fields = {
            **_random_patient_fields(rng),
            "timestamp": f"{sent_at:%Y-%m-%dT%H:%M:%SZ}",
        }
        body = {
            **_corrupt_fields(
                rng, {name: fields[name] for name in PAYLOAD_SCHEMA.names}
            ),
            "more": {"a": [1]},
        }
        payload = MALFORMED_JSON[i] if i < len(MALFORMED_JSON) else json.dumps(body)
        messages.append(
            {"message_id": i * 7 % 300, "arrived_at": arrived_at, "payload": payload}
        )
    return messages


def _generate_landing_tables(rng: Random) -> tuple[list[dict], list[dict]]:
    default_header = ",".join(PATIENT.names)
    file_specs = [
        ("a.csv", default_header, 40),
        ("a.csv", default_header, 10),
        ("b [1].CSV", 'cost,"patient_id",ward,,Age,age,name', 40),
        ("counts.csv", "age,admission_date", 1),
        ("bare.csv", default_header, 0),
        ("headless.csv", None, 3),
        ("c.json", None, 40),
        ("d.JSON", None, 0),
        ("e.csv.bak", default_header, 5),
        ("csv", default_header, 5),
    ]
    files = []
    lines = [{"file_id": 99, "line_no": 1, "line_text": "unlisted"}]
    for file_id, (name, header, num_records) in enumerate(file_specs, start=1):
        files.append(
            {
                "file_id": file_id,
                "file_name": name,
                "source_system": rng.choice(SOURCES[1:]),
                "received_at": parse_utc("2025-04-01T23:59:59.999999")
                + timedelta(hours=file_id // 3),
                "header_line": header,
            }
        )
        records = [
            _corrupt_fields(rng, _random_patient_fields(rng))
            for _ in range(num_records)
        ]
        if name.lower().endswith(".json"):
            texts = [json.dumps(record, default=str) for record in records]
            texts += MALFORMED_JSON if num_records > 10 else []
        else:
            texts = [
                _format_csv_line(record, header or default_header) for record in records
            ]
            texts += [*MALFORMED_CSV, header] if num_records > 10 else []
        for line_no, text in enumerate(texts + texts[:2], start=2):
            lines.append({"file_id": file_id, "line_no": line_no, "line_text": text})
    rng.shuffle(lines)
    return files, lines


def _format_csv_line(record: dict, header: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        map(record.get, next(csv.reader([header])))
    )
    return buffer.getvalue()


def _generate_prediction_batches(rng: Random) -> list[dict]:
    base_patient = {
        "age": 45,
        "gender": " f",
        "department": "cardiology",
        "diagnosis_code": "new",
    }
    batches = [
        None,
        [],
        [None],
        [base_patient, None],
        [base_patient, {**base_patient, "age": None}],
    ]
    batches += [
        [{**base_patient, "age": age} for age in rng.choices(AGES[1:], k=k)]
        for k in (1, 3, 200)
    ]
    return [
        {
            "batch_id": batch_id,
            "requested_at": parse_utc("2025-03-30"),
            "patients": patients,
        }
        for batch_id, patients in enumerate(batches)
    ]


def _generate_lineage_entries(rng: Random) -> list[dict]:
    edge_specs = """
        landing/a bronze/patients INGEST; bronze/patients silver/patients NORMALIZE;
        silver/patients silver/patients COMPACT; silver/patients studies/a MASK;
        studies/a exports/masked EXPORT; silver/patients studies/b MASK;
        silver/patients studies/b FILTER; studies/b exports/twice:named EXPORT;
        silver/patients studies/😀 mask; silver/patients studies/Ａ JOIN;
        studies/😀 studies/c JOIN; studies/Ａ studies/c JOIN; studies/c studies/d DERIVE;
        studies/d studies/c BACKFILL; studies/d exports/late EXPORT; studies/a exports/late EXPORT;
        registry/r studies/e FILTER; studies/e exports/outside EXPORT;
        exports/outside exports/again EXPORT; exports/again exports/outside EXPORT;
        exports/alone exports/alone EXPORT; exports/first studies/e JOIN; registry/r studies/a JOIN
    """
    columns = ("source_name", "target_name", "transform_type")
    edges = [dict(zip(columns, spec.split())) for spec in edge_specs.split(";")]
    descriptions = [None, "", 'two\nlines, "quoted" \\ é😀\r', "null"]
    return [
        {
            **edge,
            "recorded_at": _random_ingestion_metadata(rng)["ingestion_timestamp"],
            "description": rng.choice(descriptions),
        }
        for edge in edges + rng.choices(edges, k=40)
    ]


def _generate_run_entries(rng: Random) -> list[dict]:
    entry_keys = [
        ("param", name) for name in ("numTrees", "numtrees", "features", "model_type")
    ]
    entry_keys += [("metric", "rmse"), ("metric", "auc"), ("model", "model_path")] * 3
    entries = []
    for entry_id in rng.sample(range(1000), 300):
        kind, name = rng.choice([*entry_keys, ("Metric", "rmse"), ("model", "other")])
        entries.append(
            {
                "entry_id": entry_id,
                "run_id": rng.choice([0, rng.randrange(40), rng.randrange(40)]),
                "run_name": rng.choice([None, "cost", "risk"]),
                "entry_kind": kind,
                "entry_name": name,
                "text_value": rng.choice([None, "", "20", f"models/{entry_id}"]),
                "metric_value": rng.choice(
                    [None, math.nan, math.inf, 0.5, 0.5, 0.75, 9.0]
                ),
                "metric_step": rng.choice([None, -1, 0, 1, 1]),
                "logged_at": parse_utc("2025-01-01")
                + timedelta(hours=rng.randrange(3)),
            }
        )
    return entries
