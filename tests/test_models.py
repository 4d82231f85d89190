"""Tests for model training, persistence and scoring, using test metrics and save/load round trips."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from random import Random
from statistics import fmean

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.support import (
    collect_dicts,
    collect_as_map,
    compute_pairwise_auc,
    make_patient,
    read_table_rows,
    write_parquet,
)
from wardlake.ml import queries, scoring
from wardlake.ml.evaluation import (
    compute_calibration,
    monitor_cost_model,
    rank_feature_importance,
)
from wardlake.ml.features import index_categories, split
from wardlake.ml.forests import (
    COST_FOREST,
    READMISSION_FOREST,
    Forest,
    ModelNotFoundError,
    fit_forest,
)
from wardlake.ml.labels import build_admission_examples, label_readmission
from wardlake.ml.tracking import (
    upsert_runs,
    open_run,
    read_entries,
    run_outcomes,
    summarize_runs,
)
from wardlake.ml.training import (
    fit_on_train_split,
    retrain_models,
    select_cost_model,
    train_admission_model,
    train_cost_model,
    train_readmission_model,
)
from wardlake.schemas import BRONZE_SCHEMA, INT, SILVER_SCHEMA, record
from wardlake.sources.datasets import load, table_path
from wardlake.sources.frames import create_dataframe
from wardlake.sources.lake import Lake


def rmse(pairs):
    return math.sqrt(fmean((predicted - actual) ** 2 for predicted, actual in pairs))


def features(row, spec=COST_FOREST):
    """Return a row's normalized feature values, or None if any is missing or non-finite."""
    values = [row[name] for name in spec.features] if row else [None]
    if any(
        v is None or (isinstance(v, float) and not math.isfinite(v)) for v in values
    ):
        return None
    return tuple(v.strip(" ").upper() if isinstance(v, str) else v for v in values)


def read_rows_with_valid_features(data_dir, table="silver_patients"):
    rows = read_table_rows(data_dir, table)
    return [row for row in rows if features(row) and features(row, READMISSION_FOREST)]


def to_consistent_dict(pairs):
    """Build a dict from key-value pairs, asserting that no key has conflicting values."""
    distinct = set(pairs)
    assert len(dict(distinct)) == len(distinct)
    return dict(distinct)


def assert_test_split_ratio(rows):
    test_count = sum(row["is_test"] for row in rows)
    assert abs(test_count - len(rows) / 5) <= 4 * math.sqrt(0.16 * len(rows))


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic Silver data where cost depends on department and age, and the label on gender."""
    rng, rows = Random(5), []
    for i in range(3000):
        age = rng.randrange(90)
        department = rng.choice("ABC")
        gender = rng.choice("MF")
        cost = (
            {"A": 1000, "B": 9000, "C": 4000}[department] + 50 * age + rng.gauss(0, 300)
        )
        fields = {"age": age, "department": department, "gender": gender, "cost": cost}
        readmitted = int(rng.random() < (0.9 if gender == "M" else 0.1))
        rows.append(
            make_patient(
                f"P{i}", f"2025-01-0{1 + i % 4}", readmitted=readmitted, **fields
            )
        )
    path = tmp_path_factory.mktemp("planted") / "silver.parquet"
    return write_parquet(path, rows, record(SILVER_SCHEMA, readmitted=INT))


@pytest.fixture(scope="module")
def awkward_forest(spark, awkward_dir):
    return fit_forest(load(spark, awkward_dir, "silver_patients"), COST_FOREST)


def test_cost_model_learns_synthetic_signal_and_round_trips(spark, planted, lake):
    trained = train_cost_model(spark, planted, lake.cost_model, lake.run_log)
    test_rows = collect_dicts(trained.scored.where("is_test"))
    mean = fmean(row["cost"] for row in test_rows)
    test_rmse = rmse((row["prediction"], row["cost"]) for row in test_rows)
    assert test_rmse < 0.3 * rmse((mean, row["cost"]) for row in test_rows)

    loaded = Forest.load(spark, lake.cost_model)
    assert loaded.spec == COST_FOREST
    assert (
        loaded.predict(trained.scored, "again")
        .where("NOT again <=> prediction")
        .count()
        == 0
    )
    logged_run = summarize_runs(read_entries(spark, lake.run_log)).first()
    assert (logged_run.run_name, logged_run.num_trees) == ("cost-forest", "20")
    assert logged_run.features == "age,gender,department,diagnosis_code"
    assert (logged_run.rmse, logged_run.model_path) == (
        pytest.approx(test_rmse),
        trained.run.model_path,
    )


def test_seeded_forest_is_deterministic_regardless_of_partitioning(spark, planted):
    patients = spark.read.parquet(planted)

    def fit_and_predict(train_df, spec):
        return collect_as_map(
            fit_forest(train_df, spec).predict(patients, "guess"), "patient_id", "guess"
        )

    expected = fit_and_predict(patients, COST_FOREST)
    assert fit_and_predict(patients.repartition(5), COST_FOREST) == pytest.approx(
        expected
    )
    assert fit_and_predict(patients, replace(COST_FOREST, seed=1)) != pytest.approx(
        expected
    )


def test_encodes_exactly_the_training_categories(spark):
    rows = [
        make_patient(f"P{i}", department=f"P{i}", cost=float(i)) for i in range(400)
    ]
    patients = create_dataframe(spark, rows, SILVER_SCHEMA)
    forest = fit_on_train_split(patients, COST_FOREST)
    encoding_df = forest.encoding.categories.frame.where("column_name = 'department'")
    encoded_categories = {row.category for row in encoding_df.collect()}
    test_ids = {
        row.patient_id
        for row in split(patients, "patient_id").where("is_test").collect()
    }
    assert encoded_categories == {row["department"] for row in rows} - test_ids
    assert (
        forest.predict(patients, "guess").where("guess BETWEEN 0 AND 399").count()
        == 400
    )


def test_cost_model_handles_high_cardinality_departments(spark, lake, tmp_path):
    rng = Random(11)
    rows = []
    costs_by_dept = defaultdict(list)
    for i in range(20_000):
        cost = rng.gauss(9000 if i % 2 else 2000, 3000)
        fields = {"age": rng.randrange(90), "gender": rng.choice("MF"), "cost": cost}
        rows.append(make_patient(f"P{i}", department=f"D{i % 200}", **fields))
        costs_by_dept[i % 200].append(cost)
    silver_path = write_parquet(tmp_path / "silver.parquet", rows, SILVER_SCHEMA)
    scored = collect_dicts(
        train_cost_model(spark, silver_path, lake.cost_model, lake.run_log).scored
    )
    baseline_rmse = rmse(
        (mean, cost)
        for costs in costs_by_dept.values()
        for mean in [fmean(costs)]
        for cost in costs
    )
    assert (
        rmse((row["prediction"], row["cost"]) for row in scored) <= 1.02 * baseline_rmse
    )


def test_predictions_match_when_categories_exceed_broadcast_threshold(
    spark, planted, request
):
    patients = spark.read.parquet(planted)

    def fit_and_predict():
        predictions_df = fit_forest(patients, COST_FOREST).predict(patients, "guess")
        return collect_as_map(predictions_df, "patient_id", "guess")

    expected = fit_and_predict()
    request.getfixturevalue("as_if_large")
    assert fit_and_predict() == pytest.approx(expected)


def test_failed_runs_are_logged_and_previous_model_is_still_served(
    spark, planted, empty_dir, lake
):
    models = [("cost", planted), ("cost", lake.cost_model)]
    assert retrain_models(spark, planted, models, lake.run_log) == [False, True]
    empty_path = table_path(empty_dir, "silver_patients")
    assert (
        train_cost_model(
            spark, empty_path, lake.cost_model, lake.run_log
        ).scored.collect()
        == []
    )

    entries = read_entries(spark, lake.run_log)
    failed_save_run, finished_run, empty_input_run = (
        run_outcomes(entries).orderBy("run_no").collect()
    )
    assert finished_run[:6] == (2, "cost", "FINISHED", True, 3000, "rmse")
    assert failed_save_run[:] == (
        1,
        "cost",
        "FAILED",
        False,
        3000,
        "rmse",
        pytest.approx(finished_run[6]),
    )
    assert empty_input_run[:] == (3, "cost", "FAILED", False, 0, "rmse", None)
    errors = {row.entry_name for row in entries.where("entry_kind = 'error'").collect()}
    assert errors == {"FileExistsError", "NoTrainingRowsError"}
    assert scoring.predict_single_cost(spark, lake.cost_model, make_patient("A")) > 0


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    patients = label_readmission(
        create_dataframe(spark, [make_patient("A")], SILVER_SCHEMA)
    )
    for spec, expected in ((COST_FOREST, 100), (READMISSION_FOREST, 0)):
        assert (
            fit_forest(patients, spec).predict(patients, "guess").first().guess
            == expected
        )
    with pytest.raises(ValueError, match="no training row"):
        fit_forest(patients.where("age < 0"), COST_FOREST)


def test_classifier_scores_after_session_uses_observation(spark):
    patients = label_readmission(
        create_dataframe(spark.newSession(), [make_patient("A")], SILVER_SCHEMA)
    )
    patients.observe(Observation(), count("*")).collect()
    assert (
        fit_forest(patients, READMISSION_FOREST)
        .predict(patients.repartition(2), "risk")
        .first()
    )


def test_scoring_without_saved_model_raises_model_not_found(spark, lake):
    with pytest.raises(ModelNotFoundError, match="train one first"):
        scoring.predict_single_cost(spark, lake.cost_model, {"age": 45})


def test_uses_existing_label_and_ranks_predictive_feature_first(spark, planted, lake):
    trained = train_readmission_model(
        spark, planted, lake.readmission_model, lake.run_log
    )
    assert 0.85 < trained.run.metrics["auc"] < 0.95
    first, *others = rank_feature_importance(
        trained.forest, trained.scored.where("is_test")
    ).collect()
    assert (first.factor_rank, first.feature) == (1, "gender")
    assert first.model_auc == pytest.approx(trained.run.metrics["auc"])
    assert first.auc_drop > 0.3 and all(abs(other.auc_drop) < 0.05 for other in others)


def test_label_rule_requires_age_or_cost_above_threshold(spark):
    cases = {
        "A": (65, 15000.0),
        "B": (66, None),
        "C": (None, math.nan),
        "D": (None, 15000.5),
    }
    rows = [
        make_patient(patient_id, age=age, cost=cost)
        for patient_id, (age, cost) in cases.items()
    ]
    labelled_df = label_readmission(create_dataframe(spark, rows, SILVER_SCHEMA))
    assert collect_as_map(labelled_df, "patient_id", "readmitted") == {
        "A": 0,
        "B": 1,
        "C": 0,
        "D": 1,
    }


def test_model_selection_logs_all_candidates_and_saves_best(
    spark, planted, lake, awkward_forest
):
    previous_version = awkward_forest.save(spark, lake.cost_model)
    paths = (planted, lake.cost_model, lake.run_log)
    shallow, deep = select_cost_model(
        spark, *paths, date(2025, 1, 4), depths=(6, 1)
    ).collect()
    assert (deep.max_depth, deep.train_rows, deep.test_rows) == (6, 2250, 750)
    assert deep.test_rmse < shallow.test_rmse < shallow.baseline_rmse
    assert (shallow.is_best, deep.is_best) == (False, True)
    assert Forest.load(spark, lake.cost_model).spec.depth == 6
    assert Forest.load(spark, previous_version).spec == awkward_forest.spec
    path_by_rmse = collect_as_map(
        summarize_runs(read_entries(spark, lake.run_log)), "rmse", "model_path"
    )
    assert path_by_rmse[shallow.test_rmse] is None and path_by_rmse[deep.test_rmse]


def test_model_selection_with_empty_train_split_selects_no_model(spark, awkward_dir):
    candidates = queries.cost_model_selection(spark, awkward_dir).collect()
    expected_fields = (
        0,
        len(read_rows_with_valid_features(awkward_dir)),
        None,
        None,
        False,
    )
    assert list(map(tuple, candidates)) == [
        (depth, *expected_fields) for depth in (3, 5, 8)
    ]


def test_batch_scoring_preserves_order_or_rejects_entire_batch(
    spark, awkward_dir, awkward_forest
):
    batches = load(spark, awkward_dir, "score_batches")
    scored_rows = collect_dicts(
        scoring.score_cost(awkward_forest, batches.selectExpr("inline(patients)"))
    )
    cost_by_features = to_consistent_dict(
        (features(row), row["predicted_cost"]) for row in scored_rows
    )
    assert len(set(cost_by_features.values())) > 3
    responses = (
        scoring.score_cost_batches(awkward_forest, batches)
        .orderBy("batch_id")
        .collect()
    )
    for batch, response in zip(
        read_table_rows(awkward_dir, "score_batches"), responses, strict=True
    ):
        batch_features = [features(entry) for entry in batch["patients"] or []]
        accepted = batch["patients"] is not None and all(batch_features)
        predictions = (
            [cost_by_features[entry] for entry in batch_features] if accepted else None
        )
        assert tuple(response) == (
            batch["batch_id"],
            len(batch_features),
            accepted,
            predictions,
        )


def test_monitoring_metrics_match_row_level_scoring(spark, awkward_dir, awkward_forest):
    silver, bronze = (
        load(spark, awkward_dir, t) for t in ("silver_patients", "bronze_records")
    )
    silver_mean = fmean(
        row["cost"] for row in read_rows_with_valid_features(awkward_dir)
    )
    groups = defaultdict(list)
    for row in collect_dicts(
        scoring.score_cost(awkward_forest, bronze).where("scored")
    ):
        if features(row, READMISSION_FOREST):
            month = f"{row['ingestion_date']:%Y-%m}"
            groups[row["department"], month].append(
                (row["predicted_cost"], row["cost"])
            )
    report = monitor_cost_model(awkward_forest, silver, bronze).collect()
    assert len(report) == len(groups)
    for row in report:
        predictions, costs = zip(*groups[row[:2]])
        rmse_values = rmse(groups[row[:2]]), rmse((silver_mean, cost) for cost in costs)
        expected = (len(costs), fmean(costs), fmean(predictions), *rmse_values)
        assert row[2:] == pytest.approx(expected, abs=0.005)


def test_category_indexes_match_string_indexer(spark, planted):
    patients = spark.read.parquet(planted)
    labels = (
        StringIndexer(inputCol="department", outputCol="index").fit(patients).labels
    )
    indexes = collect_as_map(
        index_categories(patients, ["department"]), "category_index", "category"
    )
    assert indexes == dict(enumerate(labels))


def test_upsert_runs_inserts_new_runs_and_updates_existing_runs(spark, lake, tmp_path):
    def upsert_into(table_name):
        return upsert_runs(
            read_entries(spark, lake.run_log), str(tmp_path / table_name)
        )

    with open_run(spark, lake.run_log, "stepped", {"numTrees": 5}) as run:
        assert collect_as_map(upsert_into("twice"), "run_name", "rmse") == {
            "stepped": None
        }
        for step, value in enumerate([9.0, 7.0, math.nan]):
            run.log_metric("rmse", value, step)
    with open_run(spark, lake.run_log, "bare", {"numTrees": 1}):
        runs_df = upsert_into("twice")
    assert collect_as_map(runs_df, "run_name", "rmse") == {"stepped": 7.0, "bare": None}
    assert sorted(runs_df.collect()) == sorted(upsert_into("once").collect())


def test_cost_model_is_no_worse_than_department_mean_baseline(spark, shared_dir):
    patients = read_rows_with_valid_features(shared_dir)
    rows = collect_dicts(queries.cost_model_train(spark, shared_dir))
    assert sorted(row["patient_id"] for row in rows) == sorted(
        p["patient_id"] for p in patients
    )
    assert_test_split_ratio(rows)
    test_rmse = rmse(
        (row["predicted_cost"], row["cost"]) for row in rows if row["is_test"]
    )
    assert [*{row["test_rmse"] for row in rows}] == [pytest.approx(test_rmse)]
    costs_by_dept = defaultdict(list)
    for row in patients:
        costs_by_dept[row["department"]].append(row["cost"])
    means = {department: fmean(values) for department, values in costs_by_dept.items()}
    baseline_rmse = rmse((means[row["department"]], row["cost"]) for row in patients)
    assert rmse((row["predicted_cost"], row["cost"]) for row in rows) <= baseline_rmse


def test_classifier_learns_rule_based_label(spark, shared_dir):
    rows = collect_dicts(queries.readmission_model_train(spark, shared_dir))
    assert_test_split_ratio(rows)
    auc = compute_pairwise_auc(
        (row["risk"], row["readmitted"]) for row in rows if row["is_test"]
    )
    assert rows[0]["test_auc"] == pytest.approx(auc) and auc >= 0.97


def test_observed_outcome_classifier_is_comparable_to_best_single_feature(
    spark, shared_dir
):
    patients = {
        row["patient_id"]: row for row in read_table_rows(shared_dir, "silver_patients")
    }
    test_rows = collect_dicts(
        queries.readmission_model_observed(spark, shared_dir).where("is_test")
    )
    for name in ("age", "cost"):
        feature_auc = compute_pairwise_auc(
            (patients[row["patient_id"]][name], row["readmitted"]) for row in test_rows
        )
        assert test_rows[0]["test_auc"] >= feature_auc - 0.02


def test_readmission_top_factors_ranks_all_features(spark, shared_dir):
    factors = queries.readmission_top_factors(spark, shared_dir).collect()
    assert sorted(row.feature for row in factors) == sorted(READMISSION_FOREST.features)
    assert [row.auc_drop for row in factors] == sorted(
        (r.auc_drop for r in factors), reverse=True
    )
    assert sum(row.split_importance for row in factors) == pytest.approx(1)


def test_calibration_bands_include_zero_and_one(spark):
    scored = spark.sql("VALUES (0d, 0), (0.5d, 0), (0.5d, 1), (1d, 1)").toDF(
        "risk", "label"
    )
    bands = compute_calibration(scored, "risk", "label").orderBy("band_no").collect()
    assert list(map(tuple, bands)) == [
        (1, 0.0, 0.1, 1, 0.0, 0.0, 0.0),
        (6, 0.5, 0.6, 2, 0.5, 0.5, math.sqrt(0.5) / 2),
        (10, 0.9, 1.0, 1, 1.0, 1.0, 0.0),
    ]


def test_risk_scores_are_calibrated(spark, shared_dir):
    bands = queries.readmission_risk_calibration(spark, shared_dir).collect()
    calibration_errors = [abs(band.mean_risk - band.observed_rate) for band in bands]
    assert (
        fmean(calibration_errors, weights=[band.patient_count for band in bands]) < 0.06
    )


def test_censored_admissions_are_excluded_but_label_earlier_admissions(spark):
    def make_admission(admitted_on, ingested_on, **fields):
        return make_patient(
            " a", ingested_on, admission_date=date.fromisoformat(admitted_on), **fields
        )

    records = [
        make_admission("2025-01-01", "2025-01-02", cost=1.0),
        make_admission("2025-01-01", "2025-01-09", cost=2.0),
        make_admission("2025-03-01", "2025-03-02", cost=3.0),
        make_admission("2025-03-31", "2025-03-31"),
        make_patient("B", admission_date=None),
    ]
    examples = build_admission_examples(
        create_dataframe(spark, records, BRONZE_SCHEMA)
    ).orderBy("admission_date")
    actual = examples.select("cost", "prior_admissions", "readmitted").collect()
    assert list(map(tuple, actual)) == [(2.0, 0, 0), (3.0, 1, 1)]


def test_id_with_dominant_name_or_age_is_treated_as_single_patient(spark):
    # All names are fictional.
    name_variants = [
        "Ada Voss",
        "VOSS, ADA",
        'Ada "Dee" Voss',
        "Ada Voss\t",
        "Ада Voss",
        None,
    ]
    single_patient_cases = {
        "LONG CHAIN": [(name, 70) for name in name_variants * 2],
        "NO AGES": [(name, None) for name in name_variants],
        "MISTYPED AGE": [("Ada Voss", 53), ("Voss, Ada", 35)],
        "RENAMED": [("Ada Voss", 40), ("Ada Lund", 41), (None, -1), (None, 230)],
        "RARELY NAMED": [("Ada Voss", None), (None, None), (" ", None), ("", None)],
        "NOTHING KNOWN": [(None, None)] * 3,
    }
    shared_id_cases = {
        "N/A": [("Ada Voss", 41), ("Ben Lund", 79)],
        "MOSTLY BLANK": [("Ada Voss", 41), ("Ben Lund", 79), *[(None, -1)] * 5],
        "ONE AGE": [("Ada Voss", 41), ("Ben Lund", None), ("Cy Marsh", None)],
        "NO NAMES": [(None, 5), (None, 41), (None, 79)],
    }
    records = [
        make_patient(
            patient_id,
            name=name,
            age=age,
            admission_date=date(2024, 1, 1) + timedelta(20 * i),
        )
        for patient_id, visits in (single_patient_cases | shared_id_cases).items()
        for i, (name, age) in enumerate(visits)
    ]
    examples = collect_dicts(
        build_admission_examples(create_dataframe(spark, records, BRONZE_SCHEMA))
    )
    example_counts = Counter(row["patient_id"] for row in examples)
    assert example_counts == {
        patient_id: len(visits) for patient_id, visits in single_patient_cases.items()
    }


def test_history_model_learns_synthetic_signal_and_excludes_shared_ids(
    spark, lake, tmp_path
):
    rng, records = Random(12), []
    for i in range(900):
        department = rng.choice("AB")
        day = date(2024, 1, 1) + timedelta(rng.randrange(90))
        fields = {"name": f"N{i}", "department": department, "age": rng.randrange(90)}
        for _ in range(4):
            records.append(
                make_patient(f"P{i if i % 9 else 0}", admission_date=day, **fields)
            )
            day += timedelta(
                10 if rng.random() < {"A": 0.9, "B": 0.1}[department] else 50
            )
    bronze_path = write_parquet(tmp_path / "bronze.parquet", records, BRONZE_SCHEMA)
    trained = train_admission_model(
        spark, bronze_path, lake.readmission_model, lake.run_log
    )
    rows = collect_dicts(trained.scored)
    baseline_auc = compute_pairwise_auc(
        (-r["prior_admissions"], r["readmitted"]) for r in rows if r["is_test"]
    )
    assert len(rows) == 4 * 800 and trained.run.metrics["auc"] > max(
        0.9, baseline_auc + 0.15
    )


def test_history_model_beats_chance_on_unseen_patients(spark, shared_dir):
    rows = collect_dicts(queries.readmission_model_history(spark, shared_dir))
    to_consistent_dict((row["patient_id"], row["is_test"]) for row in rows)
    auc = compute_pairwise_auc(
        (row["risk"], row["readmitted"]) for row in rows if row["is_test"]
    )
    assert rows[0]["test_auc"] == pytest.approx(auc) and auc > 0.55


def test_request_predictions_are_consistent_and_beat_mean_baseline(spark, shared_dir):
    request_features = {
        row["request_id"]: features(row)
        for row in read_table_rows(shared_dir, "score_requests")
    }
    responses = queries.cost_score_requests(spark, shared_dir).collect()
    assert sorted(row[:2] for row in responses) == sorted(
        (request_id, bool(f)) for request_id, f in request_features.items()
    )
    cost_by_features = to_consistent_dict(
        (request_features[row.request_id], row.predicted_cost) for row in responses
    )
    assert cost_by_features.pop(None) is None and all(
        cost == round(cost, 2) for cost in cost_by_features.values()
    )
    cost_pairs = [
        (cost_by_features[features(p)], p["cost"])
        for p in read_rows_with_valid_features(shared_dir)
        if features(p) in cost_by_features
    ]
    mean = fmean(cost for _, cost in cost_pairs)
    assert rmse(cost_pairs) < rmse((mean, cost) for _, cost in cost_pairs)


def test_accepted_batch_predictions_are_within_observed_cost_range(spark, awkward_dir):
    costs = [row["cost"] for row in read_rows_with_valid_features(awkward_dir)]
    accepted = (
        queries.cost_score_batches(spark, awkward_dir).where("accepted").collect()
    )
    assert sorted(len(row.predictions) for row in accepted) == [0, 1, 3, 200]
    assert all(
        min(costs) <= cost <= max(costs) for row in accepted for cost in row.predictions
    )


def collect_validated_risk_scores(spark, data_dir):
    """Return risks keyed by features, asserting one score per patient based on their latest record."""
    records = read_table_rows(data_dir, "bronze_records")
    records.sort(key=lambda row: (row["ingestion_timestamp"], row["record_seq"]))
    latest_features = {
        row["patient_id"].strip(" ").upper(): features(row, READMISSION_FOREST)
        for row in records
        if row["patient_id"] is not None
    }
    rows = queries.readmission_risk_scores(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, bool(f)) for key, f in latest_features.items()
    )
    risks = to_consistent_dict(
        (latest_features[row.patient_id], row.risk) for row in rows
    )
    assert risks.pop(None) is None
    return risks


def test_risk_scores_achieve_high_auc_on_latest_records(spark, shared_dir):
    risks = collect_validated_risk_scores(spark, shared_dir)
    risk_label_pairs = (
        (risk, int(age > 65 or cost > 15_000))
        for (age, *_, cost), risk in risks.items()
    )
    assert compute_pairwise_auc(risk_label_pairs) >= 0.95


def test_edge_case_risk_scores_are_valid_probabilities_or_null(spark, awkward_dir):
    assert all(
        0 <= risk <= 1
        for risk in collect_validated_risk_scores(spark, awkward_dir).values()
    )


def test_conflicting_outcomes_resolve_to_one_label_per_valid_patient(
    spark, awkward_dir
):
    labels_by_patient = defaultdict(set)
    for outcome in read_table_rows(awkward_dir, "readmission_outcomes"):
        labels_by_patient[outcome["patient_id"]] |= {outcome["readmitted"]} & {0, 1}
    expected = [
        (row["patient_id"], max(labels_by_patient[row["patient_id"]]))
        for row in read_table_rows(awkward_dir, "silver_patients")
        if labels_by_patient[row["patient_id"]] and features(row, READMISSION_FOREST)
    ]
    rows = queries.readmission_model_observed(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    auc = compute_pairwise_auc(
        (row.risk, row.readmitted) for row in rows if row.is_test
    )
    assert rows[0].test_auc == pytest.approx(auc)


def test_non_finite_costs_are_excluded_from_training(spark, awkward_dir):
    rows = queries.cost_model_train(spark, awkward_dir).collect()
    assert {row.patient_id for row in rows} == {
        row["patient_id"] for row in read_rows_with_valid_features(awkward_dir)
    }
    train_costs = [row.cost for row in rows if not row.is_test]
    assert all(
        min(train_costs) <= row.predicted_cost <= max(train_costs) for row in rows
    )
    test_rmse = rmse((row.predicted_cost, row.cost) for row in rows if row.is_test)
    assert rows[0].test_rmse == pytest.approx(test_rmse)


def test_unbilled_patients_are_scored_with_predicted_cost(
    spark, awkward_dir, awkward_forest
):
    patients = label_readmission(load(spark, awkward_dir, "silver_patients"))
    classifier = fit_forest(patients, READMISSION_FOREST)
    requests = load(spark, awkward_dir, "score_requests")
    scored_df = scoring.score_unbilled_patients(awkward_forest, classifier, requests)
    imputed_df = scored_df.drop("risk").withColumnRenamed("predicted_cost", "cost")
    expected = collect_as_map(
        scoring.score_readmission(classifier, imputed_df), "request_id", "risk"
    )
    assert collect_as_map(scored_df, "request_id", "risk") == expected
    assert None in expected.values() and len(set(expected.values())) > 3


def test_cost_model_beats_mean_baseline_on_newer_records(spark, shared_dir):
    groups = queries.cost_model_monitoring(spark, shared_dir).collect()
    assert sum(group.record_count for group in groups) == len(
        read_rows_with_valid_features(shared_dir, "bronze_records")
    )
    assert sum(g.record_count * (g.baseline_rmse**2 - g.rmse**2) for g in groups) > 0


def test_older_unbilled_patients_have_high_risk_scores(spark, shared_dir):
    request_features = {
        row["request_id"]: features(row)
        for row in read_table_rows(shared_dir, "score_requests")
    }
    risks = collect_as_map(
        queries.readmission_score_requests(spark, shared_dir), "request_id", "risk"
    )
    assert all(
        (risks[request_id] is None) == (fields is None)
        for request_id, fields in request_features.items()
    )
    assert (
        fmean(
            risks[request_id]
            for request_id, fields in request_features.items()
            if fields and fields[0] > 70
        )
        > 0.8
    )
