"""Tests that run queries on small synthetic datasets and check hand-computed results."""

import math

import pytest
from pyspark.sql.functions import collect_set, lit

from tests import support
from tests.support import assert_same_rows, collect_dicts, parse_utc, write_dataset
from wardlake.governance import queries as governance
from wardlake.ml import queries as ml
from wardlake.plans import queries as plans
from wardlake.quality import queries as quality
from wardlake.reports import queries as reports

FIRST = "2025-01-01T08:00"
SECOND = "2025-01-02T08:00"
THIRD = "2025-01-03T08:00"


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes input tables and returns a query assertion helper."""

    def assert_query_rows(query, *expected_rows):
        result_df = query(spark, str(tmp_path))
        expected = [
            dict(zip(result_df.columns, row, strict=True)) for row in expected_rows
        ]
        assert_same_rows(collect_dicts(result_df), expected)

    def write_tables(**tables):
        write_dataset(tmp_path, tables)
        return assert_query_rows

    return write_tables


def patient(*args, **fields):
    """Build a valid patient record whose admission date is independent of its ingestion time."""
    return support.make_patient(
        *args, **{"admission_date": parse_utc(FIRST).date(), **fields}
    )


def make_patients_with_costs(id_prefix, costs, **fields):
    return [
        patient(f"{id_prefix}{i}", cost=cost, **fields) for i, cost in enumerate(costs)
    ]


def test_merge_preview_treats_nans_as_equal_and_null_as_distinct_from_empty(given):
    silver_rows = [
        patient("A", cost=math.nan),
        patient("B", SECOND, gender=None),
        patient("ONLY"),
    ]
    bronze_rows = [
        patient(" a", cost=math.nan, name="test patient "),
        patient("B", record_seq=1, gender=None),
        patient("B", record_seq=2, gender="", age=41),
        patient("NEW"),
        patient(None),
    ]
    given(silver_patients=silver_rows, bronze_records=bronze_rows)(
        plans.silver_merge_preview,
        ("A", "unchanged", "", False),
        ("B", "update", "age,gender", True),
        ("NEW", "insert", None, False),
    )


def test_repeated_loads_match_only_earlier_loads_from_same_source(given):
    bronze_rows = [
        *[patient("A", cost=math.nan, name=None)] * 2,
        patient("A", SECOND, cost=math.nan, name=None, source_system=" ehr"),
        patient("A", SECOND, cost=math.nan, name=None, source_system=None),
        patient("A", THIRD, cost=math.nan, name=None),
        patient("a", THIRD, cost=math.nan, name=None),
    ]
    given(bronze_records=bronze_rows)(
        quality.bronze_repeated_loads,
        ("EHR", parse_utc(FIRST), 2, 0, False),
        ("EHR", parse_utc(SECOND), 1, 1, True),
        (None, parse_utc(SECOND), 1, 0, False),
        ("EHR", parse_utc(THIRD), 2, 1, False),
    )


@pytest.mark.parametrize("is_hot", [True, False])
def test_repeated_load_counts_are_identical_for_hot_and_rare_keys(
    spark, given, monkeypatch, is_hot
):
    def fake_freq_items(keys_df, columns, min_support):
        return keys_df.where(lit(is_hot)).agg(collect_set(*columns))

    monkeypatch.setattr(type(spark.range(0)), "freqItems", fake_freq_items)
    bronze_rows = [
        *[patient(None, cost=math.nan, name=None)] * 3,
        *[patient(None, SECOND, cost=math.nan, name=None)] * 4,
        patient("A", cost=0.0),
        patient("A", SECOND, cost=-0.0),
        *[patient(None, THIRD, cost=math.nan, name="")] * 2,
        patient("A", THIRD, cost=0.0),
    ]
    given(bronze_records=bronze_rows)(
        quality.bronze_repeated_loads,
        ("EHR", parse_utc(FIRST), 4, 0, False),
        ("EHR", parse_utc(SECOND), 5, 5, True),
        ("EHR", parse_utc(THIRD), 3, 1, False),
    )


def test_scorecard_accepts_boundary_values_and_nulls_but_not_nan_or_empty_strings(
    given,
):
    bronze_rows = [
        patient("A", age=120, cost=1e6, gender=" f "),
        patient("", age=None, cost=None, gender=None, diagnosis_code=None),
        patient(None, age=121, cost=math.nan, gender=""),
        patient("B", admission_date=None, diagnosis_code="I10\t"),
    ]
    given(bronze_records=bronze_rows)(
        quality.source_quality_scorecard,
        ("EHR", parse_utc(FIRST).date(), 4, 1, 1, 1, 1, 1, 1, 0.5),
    )


def test_csv_inference_picks_narrowest_type_and_ignores_empty_columns_in_conflicts(
    given,
):
    common_fields = {"source_system": "EHR", "received_at": parse_utc(FIRST)}
    files = [
        {"file_id": 1, "file_name": "a.CSV", "header_line": "n,day,x", **common_fields},
        {"file_id": 2, "file_name": "b.csv", "header_line": "day,n", **common_fields},
    ]
    raw_lines = [(1, "2147483647,2024-02-29,1"), (1, '"-1",,1e3'), (2, ",2147483648")]
    lines = [
        {"file_id": file_id, "line_no": i, "line_text": text}
        for i, (file_id, text) in enumerate(raw_lines, 2)
    ]
    given(landing_files=files, landing_lines=lines)(
        quality.csv_schema_inference,
        (1, 1, "n", 2, "int", True),
        (1, 2, "day", 1, "date", False),
        (1, 3, "x", 2, "double", False),
        (2, 1, "day", 0, "string", False),
        (2, 2, "n", 1, "bigint", True),
    )


def test_column_profile_skips_non_finite_costs_and_orders_strings_by_code_point(given):
    def profile_cost_and_name(spark, data_dir):
        return quality.column_profile(spark, data_dir).where(
            "column_name IN ('cost', 'name')"
        )

    values = zip((1.0, 3.0, 5.0, math.inf, math.nan), ("", "Z", "a", None, "É"))
    given(
        silver_patients=[
            patient(str(cost), cost=cost, name=name) for cost, name in values
        ]
    )(
        profile_cost_and_name,
        ("silver", "cost", 3, 3.0, 2.0, 1.0, 5.0, None, None),
        ("silver", "name", 4, None, None, None, None, "", "É"),
        *(("bronze", name, 0, *[None] * 6) for name in ("cost", "name")),
    )


def test_cost_anomalies_strictly_exceed_three_stddevs_and_break_ties_by_id(given):
    # The 51 finite costs have a mean of 0 and a sample standard deviation of exactly 1.
    edge_case_rows = make_patients_with_costs(
        "X", [4.0, -4.0, 3.0, -3.0, math.nan], department=None
    )
    assert_query_rows = given(
        silver_patients=[*edge_case_rows, *make_patients_with_costs("P", [0.0] * 47)]
    )
    assert_query_rows(
        quality.top_cost_anomalies,
        (1, "X0", 40, "F", None, 4.0, "I10", 4.0),
        (2, "X1", 40, "F", None, -4.0, "I10", -4.0),
    )
    assert_query_rows(reports.data_health_score, (52, 3, 2, 48 / 52))


def test_peer_groups_detect_anomalies_missed_by_global_threshold(given):
    # One nonzero cost among fifteen zeros has a z-score of 3.75. Across all 32 finite costs,
    # only the larger of the two is an outlier.
    low_cost_rows = make_patients_with_costs("A", [16.0, *[0.0] * 15], department=None)
    high_cost_rows = make_patients_with_costs(
        "B", [1600.0, *[0.0] * 15, math.inf], department=""
    )
    assert_query_rows = given(silver_patients=[*low_cost_rows, *high_cost_rows])
    assert_query_rows(
        quality.peer_cost_anomalies,
        ("A0", None, "I10", 16.0, 16, 1.0, 3.75, False),
        ("B0", "", "I10", 1600.0, 16, 100.0, 3.75, True),
    )
    assert_query_rows(
        quality.gold_anomaly_impact,
        (None, "F", "I10", 16, 0, 0.0, 16.0, 1.0, 1.0),
        ("", "F", "I10", 17, 1, 1600.0, 1600.0, 100.0, 0.0),
    )


def test_value_on_iqr_fence_is_whisker_not_outlier(given):
    # The quartiles fall at indices 2.25 and 6.75, which puts the IQR fences at -7 and 41.
    values = [-8, -7, 10, 14, 15, 16, 20, 24, 41, 42]
    null_group_rows = [
        patient(f"P{v}", cost=float(v), age=v, gender=None, department=None)
        for v in values
    ]
    assert_query_rows = given(
        silver_patients=[*null_group_rows, patient("ALONE", age=100)]
    )
    for query, single_row_group in (
        (reports.cost_box_by_department, "CARDIOLOGY"),
        (reports.age_box_by_gender, "F"),
    ):
        assert_query_rows(
            query,
            (None, 10, 11.0, 15.5, 23.0, -7.0, 41.0, 2),
            (single_row_group, 1, *[100.0] * 5, 0),
        )
    assert_query_rows(
        reports.cost_box_outliers,
        ("P-8", None, -8.0, -7.0, 41.0, "low"),
        ("P42", None, 42.0, -7.0, 41.0, "high"),
    )


def test_departments_are_not_normalized_and_revenue_shares_can_be_negative(given):
    patients = [
        *make_patients_with_costs("A", [100.0, math.inf], department="A"),
        patient("M", cost=50.0, department="A", gender="M"),
        patient("B", cost=-50.0, department="a"),
        patient("C", cost=None, department=None),
    ]
    assert_query_rows = given(silver_patients=patients)
    assert_query_rows(
        reports.patients_by_department, ("A", 3, 2), ("a", 1, 1), (None, 1, 1)
    )
    expected_shares = [("A", 150.0, 1.5), ("a", -50.0, -0.5), (None, None, None)]
    assert_query_rows(reports.revenue_share_by_department, *expected_shares)


def test_cohort_of_five_meets_minimum_size(given):
    codes_by_age = {
        40: "I10",
        41: "i10",
        42: None,
        43: "I10",
        44: "I10",
        45: None,
        -1: "",
        None: "I10",
    }
    patients = [
        patient(str(age), age=age, diagnosis_code=code)
        for age, code in codes_by_age.items()
    ]
    given(silver_patients=patients)(
        governance.masked_cohort_sizes,
        ("40-44", "F", "CARDIOLOGY", 5, 2, False),
        ("45-49", "F", "CARDIOLOGY", 1, 0, True),
        ("-5--1", "F", "CARDIOLOGY", 1, 1, True),
        (None, "F", "CARDIOLOGY", 1, 1, True),
    )


def test_missing_field_takes_precedence_over_unseen_category(given):
    valid_request = {
        "age": -5,
        "gender": " f",
        "department": "cardiology",
        "diagnosis_code": "i10",
    }
    overrides = [
        {},
        {"gender": "", "diagnosis_code": "I10\t"},
        {"age": None, "department": "X"},
    ]
    requests = [
        {"request_id": i, **valid_request, **override}
        for i, override in enumerate(overrides)
    ]
    given(silver_patients=[patient("A")], score_requests=requests)(
        ml.score_request_validation,
        (0, "ok", "", ""),
        (1, "unseen", "", "gender,diagnosis_code"),
        (2, "incomplete", "age", "department"),
    )


def test_baselines_fall_back_to_overall_mean(given):
    silver_rows = [
        patient("A", cost=10.0),
        patient("B", cost=30.0, gender="M"),
        patient("C", cost=50.0, department=None),
        patient("D", cost=math.nan),
    ]
    bronze_rows = [
        patient(None, cost=10.0, department=" cardiology"),
        patient("E", cost=50.0, department=None, gender="M"),
        patient("F", cost=40.0, department="NEW"),
    ]
    given(silver_patients=silver_rows, bronze_records=bronze_rows)(
        ml.cost_baseline_rmse,
        ("overall", 3, 0, math.sqrt((400 + 400 + 100) / 3)),
        ("department", 3, 1, math.sqrt((100 + 0 + 100) / 3)),
        ("group", 3, 2, math.sqrt((0 + 400 + 100) / 3)),
    )


def test_category_indexing_uses_valid_rows_and_breaks_ties_by_code_point(given):
    patients = [
        patient("A", gender="M", department="a"),
        patient("B", gender="M", department="Z"),
        patient("C", gender="F", department="", cost=-1.0),
        *make_patients_with_costs("X", [math.nan, None], gender="F", department="a"),
    ]
    given(silver_patients=patients)(
        ml.cost_feature_vectors,
        ("A", [40.0, 0.0, 2.0, 0.0], 100.0),
        ("B", [40.0, 0.0, 1.0, 0.0], 100.0),
        ("C", [40.0, 1.0, 0.0, 0.0], -1.0),
    )


def test_rule_agreement_treats_any_observed_readmission_as_positive(given):
    patients = [
        patient("HIT", age=66),
        patient("FALSE ALARM", age=None, cost=15_000.5),
        patient("MISS", age=65, cost=15_000.0),
        patient("FINE", cost=math.inf),
        patient("UNKNOWN", age=90),
    ]
    labels = [
        ("HIT", 0),
        ("HIT", 1),
        ("FALSE ALARM", 0),
        ("MISS", 1),
        ("FINE", 0),
        ("FINE", None),
    ]
    outcomes = [
        {"patient_id": patient_id, "readmitted": label}
        for patient_id, label in [*labels, ("UNKNOWN", 9)]
    ]
    given(silver_patients=patients, readmission_outcomes=outcomes)(
        ml.readmission_rule_agreement, ("CARDIOLOGY", 5, 3, 1, 1, 1, 1, 1)
    )


def test_training_runs_rank_by_last_finite_metric_and_break_ties_by_id(given):
    metrics = [(1, "rmse", 5.0, 2), (1, "rmse", 1.0, None), (1, "rmse", math.nan, 3)]
    metrics += [(2, "rmse", 9.0, 0), (2, "rmse", 5.0, None), (3, "rmse", 0.1, 0)]
    metrics += [(1, "auc", 0.6, 0), (2, "auc", 0.9, 0)]
    columns = ("run_id", "entry_name", "metric_value", "metric_step")
    entries = [
        {"entry_kind": "metric", **dict(zip(columns, metric))} for metric in metrics
    ]
    entries += [
        {
            "run_id": run_id,
            "entry_kind": "model",
            "entry_name": "model_path",
            "text_value": path,
        }
        for run_id, path in ((1, "old"), (1, "one"), (2, "two"), (3, "gone"), (3, None))
    ]
    run_entries = [
        {"entry_id": i, "logged_at": parse_utc(FIRST), **entry}
        for i, entry in enumerate(entries)
    ]
    given(run_entries=run_entries)(
        ml.best_training_runs,
        ("rmse", 1, 1, 5.0, "one"),
        ("rmse", 2, 2, 5.0, "two"),
        ("auc", 1, 2, 0.9, "two"),
        ("auc", 2, 1, 0.6, "one"),
    )


def test_layer_flow_counts_distinct_edges_and_total_entries(given):
    columns = ("source_name", "target_name", "transform_type", "recorded_at")
    entries = [
        ("landing/a", "bronze/p", "INGEST", parse_utc(FIRST)),
        ("landing/a", "bronze/p", "INGEST", parse_utc(THIRD)),
        ("landing/b/c", "bronze/p", "INGEST", parse_utc(SECOND)),
        ("plain", "bronze/p", "FILTER", parse_utc(FIRST)),
    ]
    given(lineage_log=[dict(zip(columns, entry)) for entry in entries])(
        governance.lineage_layer_flow,
        ("landing", "bronze", "INGEST", 2, 3, parse_utc(THIRD)),
        ("plain", "bronze", "FILTER", 1, 1, parse_utc(FIRST)),
    )
