"""Tests for ingesting files into Bronze. All data, including malformed lines, is synthetic."""

import gzip
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Barrier

import pytest

from tests.support import collect_dicts, collect_as_map, get_physical_plan, parse_utc
from wardlake.plans.bronze import (
    profile_delivered_columns,
    ingest,
    read_bronze,
    read_delivered,
)
from wardlake.plans.loads import LoadLog
from wardlake.schemas import PATIENT
from wardlake.sources import deliveries
from wardlake.sources.files import HadoopFileSystems
from wardlake.sources.readers import read_csv, read_json
from wardlake.sources.synthetic import generate_synthetic_patients

INGESTION_TIME = parse_utc("2025-04-01T23:30")
NULL_PATIENT = dict.fromkeys(PATIENT.names)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def bronze(tmp_path):
    return str(tmp_path / "bronze")


def write_landing_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def collect_bronze_rows(spark, bronze, columns=PATIENT.names):
    return collect_dicts(
        read_bronze(spark, bronze).orderBy("record_seq").select(*columns)
    )


def test_csv_fields_are_matched_by_header_and_parsed_strictly(spark, landing, bronze):
    source = write_landing_file(
        landing / "a[1] 100%.CSV",
        "\N{BYTE ORDER MARK}cost,ward,name,patient_id,age,admission_date",
        '12.5,W1,"Test ""T"", \\ Person", pat_1 ,45,2025-03-01\r',
        "",
        "   ",
        '"$1,250.00",W2,"",PAT_2,41.5,2025-02-30' + ",surplus" * 30_000,
        "#7",
    )
    ingest(spark, source, "ehr", bronze, INGESTION_TIME)
    first_row = {
        "name": 'Test "T", \\ Person',
        "age": 45,
        "admission_date": date(2025, 3, 1),
    }
    assert collect_bronze_rows(spark, bronze) == [
        {**NULL_PATIENT, **first_row, "patient_id": " pat_1 ", "cost": 12.5},
        {**NULL_PATIENT, "patient_id": "PAT_2"},
        NULL_PATIENT,
    ]


def test_tab_lines_and_repeated_headers_are_ingested_as_rows(spark, landing, bronze):
    source = write_landing_file(
        landing / "a.csv", "", "patient_id", "\t", " \t ", "patient_id", "  ", "A"
    )
    assert ingest(spark, source, "ehr", bronze, INGESTION_TIME).first().rows_landed == 4
    assert [row["patient_id"] for row in collect_bronze_rows(spark, bronze)] == [
        "\t",
        " \t ",
        "patient_id",
        "A",
    ]


def test_csvs_with_different_headers_use_one_scan_without_extra_reads(
    spark, landing, monkeypatch
):
    monkeypatch.delattr(HadoopFileSystems, "first_line")
    paths = [
        write_landing_file(landing / f"{n}.csv", "x," * n + "age", "," * n + str(n))
        for n in range(9)
    ]
    records_df = read_csv(spark, paths, PATIENT)
    assert "Union" not in get_physical_plan(records_df)
    assert sorted(row.age for row in records_df.collect()) == list(range(9))


def test_csv_is_read_in_place_without_staging_copy(spark, landing):
    records_df = read_csv(
        spark, [write_landing_file(landing / "a.csv", "age", "1", "1")], PATIENT
    )
    assert [path.rpartition("/")[2] for path in records_df.inputFiles()] == ["a.csv"]
    assert [row.age for row in records_df.collect()] == [1, 1]


@pytest.mark.parametrize("place", [0, 900])
def test_repeated_header_keeps_row_position_in_any_file_split(
    spark, landing, bronze, configure, place
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    names = [*map(str, range(place)), "name", *map(str, range(place, 1000))]
    ingest(
        spark,
        write_landing_file(landing / "a.csv", "name", *names),
        "ehr",
        bronze,
        INGESTION_TIME,
    )
    assert [row["name"] for row in collect_bronze_rows(spark, bronze)] == names


def test_concurrent_ingests_succeed_with_unique_record_seq(
    spark, landing, bronze, monkeypatch
):
    barrier = Barrier(3, timeout=120)
    original_begin = LoadLog.begin
    monkeypatch.setattr(
        LoadLog, "begin", lambda *args: (barrier.wait(), original_begin(*args))[1]
    )
    sources = [
        write_landing_file(landing / f"{name}.csv", "patient_id", name, name)
        for name in "ABC"
    ]
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda source: ingest(spark, source, "ehr", bronze, INGESTION_TIME),
                sources,
            )
        )
    patient_id_by_seq = collect_as_map(
        read_bronze(spark, bronze), "record_seq", "patient_id"
    )
    assert sorted(patient_id_by_seq.values()) == list("AABBCC")
    assert LoadLog(spark, bronze).total_rows() == 6


def test_schema_inference_preserves_values_with_conflicting_types(
    spark, landing, bronze
):
    csv_file = write_landing_file(
        landing / "a.csv", "age,Age,day,a.b", "+4,x,2025-01-02,1", "5,,2025-01-03,2.5"
    )
    json_file = write_landing_file(
        landing / "b.json",
        '{"age": "unknown", "device": {"build": 27}, "big": 9223372036854775808, "day": null}',
        '{"age": 6, "device": {}, "big": 1, "code": "7", "list": [1]}',
        '{"age": 7} and more',
    )
    for source in (csv_file, json_file, write_landing_file(landing / "c.json", "{}")):
        ingest(spark, source, "ehr", bronze, INGESTION_TIME, infer=True)
    assert sorted(
        row[2:] for row in profile_delivered_columns(spark, bronze).collect()
    ) == [
        ("Age", "other", 1, None),
        ("a.b", "number", 2, 3.5),
        ("age", "integer", 2, 9.0),
        ("age", "other", 2, None),
        ("big", "number", 2, 2.0**63),
        ("code", "other", 1, None),
        ("day", "date", 2, None),
        ("device", "nested", 2, None),
        ("list", "other", 1, None),
    ]
    delivered = (
        read_delivered(spark, bronze).orderBy("record_seq").select("delivered.*")
    )
    delivered = delivered.selectExpr(
        "age_integer", "age_other", "device_nested:build::int"
    ).collect()
    assert delivered[1:4] == [(5, None, None), (None, "unknown", 27), (None, "6", None)]
    assert [row["age"] for row in collect_bronze_rows(spark, bronze)] == [
        4,
        5,
        None,
        6,
        None,
        None,
    ]


def test_each_nonblank_json_line_produces_one_row(spark, landing, bronze):
    source = write_landing_file(
        landing / "a.json",
        '{"patient_id": "P\\u00c9", "age": "52", "cost": 3, "admission_date": "2025-03-01"}',
        '[{"patient_id": "A"}, {"patient_id": "B"}]',
        " ",
        '{"patient_id": "C", "age": 4',
        '{"age": 4, "admission_date": "2025-3-1", "ward": "W1"}',
        '{"age": 5, "admission_date": "20180"}',
    )
    ingest(spark, source, "clinic", bronze, INGESTION_TIME)
    assert collect_bronze_rows(spark, bronze) == [
        {
            **NULL_PATIENT,
            "patient_id": "PÉ",
            "cost": 3.0,
            "admission_date": date(2025, 3, 1),
        },
        NULL_PATIENT,
        NULL_PATIENT,
        {**NULL_PATIENT, "age": 4},
        {**NULL_PATIENT, "age": 5},
    ]


def test_reingesting_a_file_appends_duplicate_rows(spark, landing, bronze, tmp_path):
    source = write_landing_file(landing / "a.csv", "patient_id", "PAT_1")
    for _ in range(2):
        assert (
            ingest(spark, source, " Ehr", bronze, INGESTION_TIME).first().rows_landed
            == 1
        )
    audit_fields = {
        "ingestion_timestamp": INGESTION_TIME,
        "source_system": " Ehr",
        "ingestion_date": INGESTION_TIME.date(),
    }
    assert collect_bronze_rows(spark, bronze, audit_fields) == [
        audit_fields,
        audit_fields,
    ]
    assert (tmp_path / "bronze" / "ingestion_date=2025-04-01").is_dir()


def test_unsupported_or_missing_file_raises(spark, landing, bronze):
    with pytest.raises(ValueError, match="neither"):
        ingest(
            spark,
            write_landing_file(landing / "a.txt", "patient_id", "PAT_1"),
            "ehr",
            bronze,
        )
    with pytest.raises(ValueError, match="names that start with"):
        ingest(
            spark,
            write_landing_file(landing / "_a.csv", "patient_id", "PAT_1"),
            "ehr",
            bronze,
        )
    with pytest.raises(FileNotFoundError):
        ingest(spark, str(landing / "absent.csv"), "ehr", bronze)


def test_rejected_file_does_not_abort_directory_ingestion(spark, landing, bronze):
    write_landing_file(landing / "a.csv", "age,patient_id", "1,A")
    write_landing_file(landing / "b.csv.bak", "patient_id", "B")
    write_landing_file(landing / "c.json", '{"patient_id": "C"}', "oops")
    write_landing_file(landing / "d.csv")
    write_landing_file(landing / "e.csv", "patient_id,age", "E,2")
    (landing / "f.csv.gz").write_bytes(gzip.compress(b"patient_id\nF\n"))
    file_results = (
        ingest(spark, str(landing), "ehr", bronze, INGESTION_TIME)
        .orderBy("file_id")
        .collect()
    )
    assert [row.rows_landed for row in file_results] == [1, 0, 2, 0, 1, 0]
    assert [row.accepted for row in file_results] == [
        True,
        False,
        True,
        True,
        True,
        False,
    ]
    assert [row["patient_id"] for row in collect_bronze_rows(spark, bronze)] == [
        "A",
        "C",
        None,
        "E",
    ]


def test_compressed_part_files_are_read_and_unrecognized_header_is_logged(
    spark, landing, bronze, caplog
):
    write_landing_file(landing / "a.csv" / "part-0.csv", "patient_id;age", "A;1")
    (landing / "a.csv" / "part-1.csv.gz").write_bytes(
        gzip.compress(b"age,patient_id\n2,B\n")
    )
    ingest(spark, str(landing), "ehr", bronze, INGESTION_TIME)
    assert collect_bronze_rows(spark, bronze) == [
        NULL_PATIENT,
        {**NULL_PATIENT, "patient_id": "B", "age": 2},
    ]
    assert "part-0.csv names no known field" in caplog.text


def test_manifest_sets_source_system_timestamp_and_order_per_file(
    spark, landing, bronze
):
    for name in ("a.csv", "upload-17", "unlisted.csv"):
        write_landing_file(landing / name, "patient_id", name)
    overrides = {"source_system": "lab", "received_at": "2025-03-01T00:00:00.000001Z"}
    entries = [
        {"file_id": 9, "file_name": "a.csv"},
        {"file_id": 4, "file_name": "b.csv", "stored_as": "upload-17", **overrides},
    ]
    write_landing_file(landing / deliveries.MANIFEST, *map(json.dumps, entries))
    ingest(spark, str(landing), "ehr", bronze, INGESTION_TIME)
    rows = collect_bronze_rows(
        spark, bronze, ["patient_id", "source_system", "ingestion_timestamp"]
    )
    assert [tuple(row.values()) for row in rows] == [
        ("upload-17", "lab", parse_utc("2025-03-01T00:00:00.000001")),
        ("a.csv", "ehr", INGESTION_TIME),
    ]


def test_manifest_with_duplicate_file_is_rejected(spark, landing, bronze):
    entries = [{"file_id": file_id, "file_name": "a.csv"} for file_id in (1, 2)]
    write_landing_file(landing / deliveries.MANIFEST, *map(json.dumps, entries))
    with pytest.raises(ValueError, match="its own"):
        ingest(spark, str(landing), "ehr", bronze)


def test_record_seq_preserves_line_order_across_splits_and_part_files(
    spark, landing, bronze, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    configure("spark.sql.files.openCostInBytes", "0")
    monkeypatch.setattr(deliveries, "DELIVERIES_PER_READ", 2)
    write_landing_file(landing / "a.csv", "age", *range(1500))
    write_landing_file(landing / "b.csv" / "part-0")
    write_landing_file(landing / "b.csv" / "part-1", "age", *range(1500, 2000))
    write_landing_file(
        landing / "b.csv" / "part-2",
        "name,age",
        *(f",{age}" for age in range(2000, 2100)),
    )
    write_landing_file(landing / "b.csv" / "_SUCCESS", "age", -1)
    write_landing_file(
        landing / "c.json", *(json.dumps({"age": age}) for age in range(2100, 2500))
    )
    file_results_df = ingest(spark, str(landing), "ehr", bronze, INGESTION_TIME)
    assert collect_as_map(file_results_df, "file_id", "rows_landed") == {
        1: 1500,
        2: 600,
        3: 400,
    }
    rows = collect_bronze_rows(spark, bronze, ["age", "record_seq"])
    assert [row["age"] for row in rows] == list(range(2500))
    assert len({row["record_seq"] for row in rows}) == 2500


def test_types_are_inferred_without_a_schema(spark, landing):
    csv_file = write_landing_file(landing / "a.csv", "age,day", "4,2025-01-01")
    assert read_csv(spark, [csv_file]).dtypes == [("age", "int"), ("day", "date")]
    json_file = write_landing_file(landing / "a.json", '{"age": 4}')
    assert read_json(spark, [json_file]).dtypes == [("age", "bigint")]


def test_synthetic_patients_are_deterministic_with_one_percent_outliers(spark):
    def generate(seed):
        return generate_synthetic_patients(spark, 10_000, seed, date(2025, 4, 1))

    rows = collect_dicts(generate(1))
    assert generate(1).schema.simpleString() == PATIENT.simpleString()
    assert rows == collect_dicts(generate(1)) != collect_dicts(generate(2))
    assert len({row["patient_id"] for row in rows}) == 10_000
    assert all((row["age"] > 100) == (row["cost"] > 15_000) for row in rows)
    assert 60 < sum(row["age"] > 100 for row in rows) < 140
