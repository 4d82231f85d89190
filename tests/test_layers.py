"""Tests for Silver and Gold across multiple runs, quality reports, and the full batch pipeline."""

import json
from dataclasses import astuple, replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_as_map,
    make_patient,
    parse_utc,
)
from wardlake.governance.lineage import classify_export_exposure, read_lineage_history
from wardlake.ml.tracking import read_entries, summarize_runs
from wardlake.plans import bronze
from wardlake.plans.bronze import ingest, read_bronze, restore_bronze
from wardlake.plans.flows import lineage_totals, run_release, run_stream_to_gold
from wardlake.plans.gold import summarize_patients, refresh_gold
from wardlake.plans.loads import LoadLog
from wardlake.plans.nightly import run_lakehouse
from wardlake.plans.silver import (
    compact_silver,
    merge_new_days,
    read_silver,
    refresh_silver,
)
from wardlake.plans.stages import Stages
from wardlake.quality.anomalies import flag_cost_anomalies
from wardlake.quality.audits import reconcile
from wardlake.quality.validation import (
    QualityError,
    check_layer,
    publish_reports,
    quarantine,
    read_reports,
)
from wardlake.reports.dashboards import summary_kpis
from wardlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from wardlake.sources.frames import create_dataframe
from wardlake.sources.lake import Lake
from wardlake.sources.tables import append_table, read_table, replace_table
from wardlake.sources.versions import Versions

RUN_TIME = parse_utc("2025-04-01T02:03:04")


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))


def append_to_bronze(spark, lake, *records):
    append_table(
        create_dataframe(spark, records, BRONZE_SCHEMA), lake.bronze, "ingestion_date"
    )


def stop(*_):
    raise InterruptedError


def read_silver_costs(spark, lake):
    return collect_as_map(read_silver(spark, lake.silver), "patient_id", "cost")


def test_silver_refresh_overwrites_newer_rows_and_is_idempotent(spark, lake):
    existing_rows = [
        make_patient("PAT_1", "2025-03-01"),
        make_patient("pat_2", cost=2.0),
    ]
    replace_table(
        create_dataframe(spark, existing_rows, SILVER_SCHEMA),
        lake.silver,
        "source_system",
    )
    append_to_bronze(
        spark,
        lake,
        make_patient(" pat_1 ", cost=None, source_system="lab"),
        make_patient(None),
    )
    for _ in range(2):
        refresh_silver(spark, lake.bronze, lake.silver)
        assert read_silver_costs(spark, lake) == {"PAT_1": None, "pat_2": 2.0}


def test_silver_refresh_filters_by_start_date(spark, lake):
    append_to_bronze(
        spark, lake, make_patient("A", "2025-01-01"), make_patient("B", "2025-01-02")
    )
    refresh_silver(spark, lake.bronze, lake.silver, since=date(2025, 1, 2))
    assert list(read_silver_costs(spark, lake)) == ["B"]


def test_incremental_merge_skips_already_merged_partitions(spark, lake):
    append_to_bronze(
        spark, lake, make_patient("A", "2025-01-01"), make_patient(None, "2025-01-01")
    )
    append_to_bronze(
        spark,
        lake,
        make_patient("A", "2025-01-05", cost=5.0),
        make_patient("B", "2025-01-06", cost=6.0),
    )
    first_merge = merge_new_days(
        spark, lake.bronze, lake.silver, before=date(2025, 1, 5)
    )
    assert astuple(first_merge) == (2, 1, 0, 1, 100.0)
    for file in Path(lake.bronze, "ingestion_date=2025-01-01").glob("*.parquet"):
        file.write_text("made unreadable on purpose")
    compact_silver(spark, lake.silver)
    assert astuple(merge_new_days(spark, lake.bronze, lake.silver)) == (
        2,
        1,
        1,
        2,
        11.0,
    )
    assert astuple(merge_new_days(spark, lake.bronze, lake.silver)) == (
        0,
        0,
        0,
        2,
        11.0,
    )


def test_merge_interrupted_before_publish_is_retried_on_next_run(
    spark, lake, monkeypatch
):
    append_to_bronze(spark, lake, make_patient("A", "2025-01-01"))
    merge_new_days(spark, lake.bronze, lake.silver)
    append_to_bronze(spark, lake, make_patient("A", "2025-01-02", cost=2.0))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Versions, "publish", stop)
        merge_new_days(spark, lake.bronze, lake.silver)
    assert read_silver_costs(spark, lake) == {"A": 100.0}
    assert merge_new_days(spark, lake.bronze, lake.silver).records_read == 1
    assert read_silver_costs(spark, lake) == {"A": 2.0}


@pytest.fixture
def deliver_and_merge(spark, lake, tmp_path):
    def run(ingested_at, *lines):
        (tmp_path / "more.csv").write_text("\n".join(["patient_id,cost", *lines]))
        ingest(
            spark,
            str(tmp_path / "more.csv"),
            "ehr",
            lake.bronze,
            parse_utc(ingested_at),
        )
        return merge_new_days(spark, lake.bronze, lake.silver)

    return run


def test_correction_with_same_ingestion_timestamp_updates_record(
    spark, lake, deliver_and_merge
):
    deliver_and_merge("2025-01-09", "A,1", "B,2", "C,3")
    deliver_and_merge("2025-01-09", "C,999")
    assert read_silver_costs(spark, lake) == {"A": 1.0, "B": 2.0, "C": 999.0}


def test_backdated_load_is_merged_without_overwriting_newer_records(
    spark, lake, deliver_and_merge
):
    deliver_and_merge("2025-01-09", "A,9")
    deliver_and_merge("2025-01-03", "A,3", "B,3")
    assert read_silver_costs(spark, lake) == {"A": 9.0, "B": 3.0}
    assert deliver_and_merge("2025-01-10", "C,10").records_read == 1


def test_load_interrupted_after_write_is_merged_into_silver(
    spark, lake, deliver_and_merge, monkeypatch
):
    deliver_and_merge("2025-01-09", "A,1")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(LoadLog, "finish", stop)
        deliver_and_merge("2025-01-09", "B,2")
    deliver_and_merge("2025-01-10", "C,3")
    assert read_silver_costs(spark, lake) == {"A": 1.0, "B": 2.0, "C": 3.0}
    assert (
        len(collect_as_map(read_bronze(spark, lake.bronze), "record_seq", "patient_id"))
        == 3
    )
    assert deliver_and_merge("2025-01-11", "D,4").records_read == 1
    assert LoadLog(spark, lake.bronze).total_rows() == 4


def test_load_completed_out_of_order_is_merged(
    spark, lake, deliver_and_merge, monkeypatch, tmp_path
):
    def append_after_later_load(*args, **kwargs):
        monkeypatch.undo()
        deliver_and_merge("2025-01-12", "C,3")
        append_table(*args, **kwargs)

    (tmp_path / "slow.csv").write_text("patient_id,cost\nB,2")
    monkeypatch.setattr(bronze, "append_table", append_after_later_load)
    ingest(
        spark, str(tmp_path / "slow.csv"), "lab", lake.bronze, parse_utc("2025-01-09")
    )
    merge_new_days(spark, lake.bronze, lake.silver)
    assert read_silver_costs(spark, lake) == {"B": 2.0, "C": 3.0}


def test_text_stream_messages_reach_gold_exactly_once(
    spark, lake, deliver_and_merge, tmp_path
):
    topic_dir = tmp_path / "topic"
    checkpoint_dir = str(tmp_path / "progress")
    topic_dir.mkdir()
    (topic_dir / "1.txt").write_text(
        '{"patient_id": " m ", "department": "icu", "cost": 5}\nbroken\n'
    )
    gold_df = run_stream_to_gold(spark, "text", str(topic_dir), lake, checkpoint_dir)
    assert collect_as_map(gold_df, "department", "total_billing") == {"ICU": 5.0}

    deliver_and_merge("2999-01-01", "A,1")
    (topic_dir / "2.txt").write_text('{"patient_id": "N", "cost": 7}\n')
    runner = Stages(spark, lake)
    runner.take_messages("text", str(topic_dir), checkpoint_dir)
    assert [runner.merge_new_days().records_read for _ in range(2)] == [4, 0]
    assert read_silver_costs(spark, lake) == {"A": 1.0, "M": 5.0, "N": 7.0}


def test_release_records_lineage_for_completed_stages_and_masks_export(
    spark, lake, delivery
):
    restore_bronze(
        create_dataframe(
            spark, [make_patient("A"), make_patient("B", cost=-1.0)], BRONZE_SCHEMA
        ),
        lake.bronze,
    )
    with pytest.raises(FileExistsError):
        run_release(spark, replace(lake, quarantine=delivery), "made-up salt")
    logged_transforms = collect_as_map(
        read_lineage_history(spark, lake.lineage), "transform_type", "target_name"
    )
    assert sorted(logged_transforms) == ["AGGREGATE", "FILTER", "NORMALIZE"]

    run_release(spark, lake, "made-up salt")
    assert set(map(tuple, lineage_totals(spark, lake).collect())) == {
        ("NORMALIZE", "bronze/patients", "silver/patients", 2, 2, 99.0),
        ("AGGREGATE", "silver/patients", "gold/patient_summary", 2, 1, 99.0),
        ("FILTER", "silver/patients", "silver/valid", 2, 1, 100.0),
        ("QUARANTINE", "silver/patients", "silver/quarantine", 2, 1, -1.0),
        ("MASK", "silver/valid", "exports/research", 1, 1, 100.0),
    }
    exposure_df = classify_export_exposure(read_lineage_history(spark, lake.lineage))
    assert collect_as_map(exposure_df, "export_name", "status") == {
        "exports/research": "masked"
    }
    assert not {"patient_id", "age"} & set(
        read_table(spark, lake.research_export).columns
    )


def test_lake_path_with_glob_characters_is_rejected():
    with pytest.raises(ValueError, match="glob"):
        Lake.under("/data/lake [old]")


def test_gold_refresh_drops_departments_no_longer_in_silver(spark, lake):
    for departments in (["A", "B"], ["B", "", None]):
        patients = [
            make_patient(str(i), department=name) for i, name in enumerate(departments)
        ]
        replace_table(create_dataframe(spark, patients, SILVER_SCHEMA), lake.silver)
        refresh_gold(spark, lake.silver, lake.gold, RUN_TIME)
        gold_df = read_table(spark, lake.gold)
        assert collect_as_map(gold_df, "department", "patient_count") == dict.fromkeys(
            departments, 1
        )


def test_summary_kpis_include_unweighted_and_weighted_average_cost(spark):
    patients = [
        make_patient("A", department=None),
        *(make_patient(patient_id, cost=200.0) for patient_id in "BCD"),
    ]
    kpis = summary_kpis(
        summarize_patients(create_dataframe(spark, patients, SILVER_SCHEMA))
    ).first()
    assert tuple(kpis) == (4, 150.0, 175.0, 700.0, 2)


def test_superseded_billing_keeps_precision_with_large_retained_cost(spark):
    records = [
        make_patient("A", "2025-01-01", cost=1234.56),
        make_patient("A", "2025-01-02", cost=1e18),
    ]
    source_totals = reconcile(create_dataframe(spark, records, BRONZE_SCHEMA)).first()
    assert (source_totals.superseded_billing, source_totals.kept_billing) == (
        1234.56,
        1e18,
    )


def test_failed_columns_and_anomaly_count_are_logged(spark, caplog):
    rows = [
        *(make_patient(str(i)) for i in range(20)),
        make_patient("X", age=121, cost=2e6),
    ]
    patients_df = create_dataframe(spark, rows, SILVER_SCHEMA)
    check_layer(patients_df, "silver")
    flag_cost_anomalies(patients_df)
    assert "fails its checks on age, cost" in caplog.text
    assert "Flagged 1 cost anomalies" in caplog.text


def test_quality_reports_from_earlier_runs_are_retained(spark, lake):
    valid_df, invalid_df = (
        create_dataframe(spark, [make_patient("A", gender=gender)], SILVER_SCHEMA)
        for gender in "Ff"
    )
    earlier_time = parse_utc("2025-03-31")
    assert publish_reports(
        {"silver": valid_df}, lake.quality_reports, earlier_time
    ) == {"silver": True}
    assert publish_reports({"silver": invalid_df}, lake.quality_reports, RUN_TIME) == {
        "silver": False
    }
    reports_df = read_reports(spark, lake.quality_reports)
    assert collect_as_map(reports_df, "reported_at", "failed_columns") == {
        earlier_time: "",
        RUN_TIME: "gender",
    }
    report = json.loads(
        Path(lake.quality_reports, "silver_20250401_020304.json").read_text()
    )
    assert (
        report["success"],
        report["metrics"]["gender"],
        report["metrics"]["age"],
    ) == (False, 1, 0)


def test_quarantine_stores_full_rows_and_rerun_overwrites_both_tables(spark, tmp_path):
    valid_path = str(tmp_path / "valid")
    invalid_path = str(tmp_path / "invalid")
    for valid_id, invalid_id in ("AB", "BA"):
        patients_df = create_dataframe(
            spark,
            [make_patient(valid_id), make_patient(invalid_id, age=-1)],
            SILVER_SCHEMA,
        )
        quarantine(patients_df, valid_path, invalid_path)
        valid_row, invalid_row = collect_dicts(patients_df)
        failure_fields = {"failed_columns": "age", "failure_count": 1}
        assert collect_dicts(read_table(spark, valid_path)) == [valid_row]
        assert collect_dicts(read_table(spark, invalid_path)) == [
            {**invalid_row, **failure_fields}
        ]


@pytest.fixture
def delivery(tmp_path):
    """Write a CSV of 40 synthetic patients; the last row updates PAT_0 to outlier age and cost."""
    lines = ["patient_id,age,gender,department,diagnosis_code,admission_date,cost"]
    lines += [
        f"PAT_{i},{i},{'fm'[i % 2]},cardiology,I10,2025-03-01,100" for i in range(40)
    ]
    lines += [" pat_0 ,200,F,ONCOLOGY,I10,2025-03-02,90000"]
    path = tmp_path / "patients.csv"
    path.write_text("\n".join(lines))
    return str(path)


def test_pipeline_runs_end_to_end_and_rerun_leaves_silver_and_gold_unchanged(
    spark, lake, delivery
):
    first_run = run_lakehouse(spark, delivery, "ehr", lake, RUN_TIME)
    assert astuple(first_run)[:7] == (41, 40, 3, 93_900.0, 1, False, True)
    assert 100 <= first_run.sample_prediction <= 90_000
    assert 0 < sum(first_run.stage_seconds.values()) <= first_run.elapsed_seconds
    assert collect_as_map(
        read_reports(spark, lake.quality_reports), "layer", "failed_columns"
    ) == {
        "silver": "age",
        "gold": "",
    }
    rows_by_path = {
        path: collect_dicts(read_table(spark, path))
        for path in (lake.silver, lake.gold)
    }

    second_run = run_lakehouse(spark, delivery, "ehr", lake, RUN_TIME)
    assert (second_run.bronze_rows, second_run.sample_prediction) == (
        82,
        first_run.sample_prediction,
    )
    for path, rows in rows_by_path.items():
        assert_same_rows(collect_dicts(read_table(spark, path)), rows)
    assert read_lineage_history(spark, lake.lineage).count() == 8
    assert summarize_runs(read_entries(spark, lake.run_log)).count() == 2


def test_layer_write_failure_aborts_pipeline(spark, lake, delivery):
    with pytest.raises(FileExistsError):
        run_lakehouse(spark, delivery, "ehr", replace(lake, gold=delivery), RUN_TIME)
    assert read_silver(spark, lake.silver).count() == 40
    assert collect_as_map(
        read_lineage_history(spark, lake.lineage), "source_name", "target_name"
    ) == {
        delivery: "bronze/patients",
        "bronze/patients": "silver/patients",
    }
    assert (
        not Path(lake.quality_reports).exists() and not Path(lake.cost_model).exists()
    )


def test_failed_quality_checks_abort_pipeline_in_strict_mode(spark, lake, delivery):
    with pytest.raises(QualityError):
        run_lakehouse(spark, delivery, "ehr", lake, RUN_TIME, strict=True)
    assert Path(lake.quality_reports).exists() and not Path(lake.cost_model).exists()
