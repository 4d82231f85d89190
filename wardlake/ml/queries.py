"""Feature engineering, training and scoring jobs that run on a dataset directory.

Datasets do not include models. Queries that need a saved model first fit one on the dataset's
Silver table, then save and reload it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake import sql_fragments as sql
from wardlake.ml import evaluation, features, labels, scoring, tracking, training
from wardlake.ml.forests import COST_FOREST, READMISSION_FOREST, Forest, ForestSpec
from wardlake.operators.records import normalize_strings, drop_missing_keys
from wardlake.plans.silver import PATIENT_KEY, RECENCY_COLUMNS, get_latest_records
from wardlake.sources.datasets import load, table_path
from wardlake.sources.lake import Lake
from wardlake.sources.scratch import new_folder


def saved_model(patients: DataFrame, spec: ForestSpec) -> str:
    """Fit a forest on the training split of `patients`, save it and return the model path."""
    model_path = new_folder(patients.sparkSession, spec.name)
    training.fit_on_train_split(patients, spec).save(patients.sparkSession, model_path)
    return model_path


def _load_model(patients: DataFrame, spec: ForestSpec) -> Forest:
    return Forest.load(patients.sparkSession, saved_model(patients, spec))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to each value of the models' categorical columns."""
    patients_df = load(spark, data_dir, "silver_patients")
    return features.index_categories(
        patients_df, ["gender", "department", "diagnosis_code"]
    )


def _category_index_sql(patients: str) -> str:
    return f"""
SELECT column_name, category, count(*) AS frequency,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
        AS category_index
FROM {patients} UNPIVOT (category FOR column_name IN (gender, department, diagnosis_code))
GROUP BY column_name, category
"""


CATEGORY_INDEX_SQL = _category_index_sql("silver_patients")


def cost_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost model's feature vector and label for each patient with complete data."""
    patients_df = load(spark, data_dir, "silver_patients")
    return features.build_feature_vectors(
        patients_df, PATIENT_KEY, COST_FOREST.features, COST_FOREST.label
    )


COST_FEATURE_VECTORS_SQL = f"""
WITH usable AS (
    SELECT * FROM silver_patients
    WHERE isfinite(cost) AND age IS NOT NULL
        AND gender || department || diagnosis_code IS NOT NULL),
indexes AS ({_category_index_sql("usable")})
SELECT patient_id,
    [age, g.category_index, d.category_index, c.category_index]::DOUBLE[] AS features, cost AS label
FROM usable
    JOIN indexes g ON g.column_name = 'gender' AND g.category = gender
    JOIN indexes d ON d.column_name = 'department' AND d.category = department
    JOIN indexes c ON c.column_name = 'diagnosis_code' AND c.category = diagnosis_code
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign distinct raw records to an 80/20 train/test split, grouped by patient."""
    records_df = drop_missing_keys(
        load(spark, data_dir, "bronze_records"), [PATIENT_KEY]
    ).select("record_seq", PATIENT_KEY)
    return features.split(normalize_strings(records_df.distinct()), PATIENT_KEY)


def readmission_30day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission with its prior admission count and 30-day readmission label."""
    return labels.build_admission_labels(load(spark, data_dir, "bronze_records"))


READMISSION_30DAY_LABELS_SQL = f"""
SELECT *, row_number() OVER visits - 1 AS prior_admissions,
    (lead(admission_date) OVER visits - admission_date)::INT AS days_to_next,
    coalesce(days_to_next <= 30, false)::INT AS readmitted
FROM (SELECT DISTINCT patient_id, admission_date FROM {sql.NORMALIZED_BRONZE}
      WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL)
WINDOW visits AS (PARTITION BY patient_id ORDER BY admission_date)
"""


def cost_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of mean-cost predictors on newer records as a cost model baseline."""
    silver_df = load(spark, data_dir, "silver_patients")
    return evaluation.evaluate_baselines(
        silver_df, load(spark, data_dir, "bronze_records")
    )


COST_BASELINE_RMSE_SQL = f"""
WITH known AS (SELECT * FROM silver_patients WHERE isfinite(cost)),
guesses AS (
    SELECT cost, (SELECT avg(cost) FROM known) AS overall,
        unnest(['overall', 'department', 'group']) AS predictor,
        unnest([(SELECT avg(cost) FROM known), d.mean, g.mean]) AS guess
    FROM {sql.NORMALIZED_BRONZE}
        LEFT JOIN (SELECT [department] AS k, avg(cost) AS mean FROM known GROUP BY k) d
            ON d.k IS NOT DISTINCT FROM [department]
        LEFT JOIN (SELECT [department, gender, diagnosis_code] AS k, avg(cost) AS mean
                   FROM known GROUP BY k) g
            ON g.k IS NOT DISTINCT FROM [department, gender, diagnosis_code]
    WHERE isfinite(cost))
SELECT predictor, count(cost) AS rows_scored,
    count(cost) FILTER (guess IS NULL AND predictor <> 'overall') AS fallback_rows,
    sqrt(avg((coalesce(guess, overall) - cost) ** 2)) AS rmse
FROM (VALUES ('overall'), ('department'), ('group')) names(predictor)
    LEFT JOIN guesses USING (predictor)
GROUP BY predictor
"""

_FOLLOWED_UP_SQL = f"""(
    SELECT *, coalesce(age > 65 OR {sql.FINITE_COST} > 15000, false)::INT AS rule,
        (SELECT max(readmitted) FROM readmission_outcomes o
         WHERE o.patient_id = s.patient_id AND readmitted IN (0, 1)) AS outcome
    FROM silver_patients s)"""


def readmission_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-department confusion matrix of the proxy rule against observed outcomes."""
    outcomes_df = load(spark, data_dir, "readmission_outcomes")
    return evaluation.rule_confusion_matrix(
        load(spark, data_dir, "silver_patients"), outcomes_df
    )


READMISSION_RULE_AGREEMENT_SQL = f"""
SELECT department, count(*) AS patient_count, count(*) FILTER (rule = 1) AS rule_positives,
    count(*) FILTER (rule = 1 AND outcome = 1) AS true_positives,
    count(*) FILTER (rule = 1 AND outcome = 0) AS false_positives,
    count(*) FILTER (rule = 0 AND outcome = 1) AS false_negatives,
    count(*) FILTER (rule = 0 AND outcome = 0) AS true_negatives,
    count(*) FILTER (outcome IS NULL) AS unknown_outcomes
FROM {_FOLLOWED_UP_SQL} GROUP BY department
"""


def readmission_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of age, cost and the proxy rule against observed readmissions."""
    outcomes_df = load(spark, data_dir, "readmission_outcomes")
    return evaluation.compute_baseline_aucs(
        load(spark, data_dir, "silver_patients"), outcomes_df
    )


READMISSION_SCORE_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER scale + count(*) OVER scale) / 2 AS mid_rank
    FROM (SELECT outcome, unnest(['age', 'cost', 'rule']) AS score_name,
              unnest([age, {sql.FINITE_COST}, rule]) AS score
          FROM {_FOLLOWED_UP_SQL})
    WHERE outcome IS NOT NULL AND score IS NOT NULL
    WINDOW scale AS (PARTITION BY score_name ORDER BY score))
SELECT score_name, count(*) FILTER (outcome = 1) AS positives,
    count(*) FILTER (outcome = 0) AS negatives,
    (avg(mid_rank) FILTER (outcome = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (VALUES ('age'), ('cost'), ('rule')) names(score_name) LEFT JOIN ranked USING (score_name)
GROUP BY score_name
"""


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary row per logged training run and return the resulting table."""
    return tracking.upsert_runs(
        load(spark, data_dir, "run_entries"), new_folder(spark, "runs")
    )


_LAST_TEXT_SQL = "last(text_value ORDER BY logged_at, entry_id)"
_LAST_VALUE_SQL = (
    "last(metric_value ORDER BY coalesce(metric_step, 0), logged_at, entry_id)"
)
_IS_METRIC_SQL = "entry_kind = 'metric' AND isfinite(metric_value)"

TRAINING_RUN_LOG_SQL = f"""
SELECT run_id, first(run_name ORDER BY logged_at, entry_id) AS run_name,
    min(logged_at) AS started_at, count(*) AS entry_count,
    {_LAST_TEXT_SQL} FILTER (entry_kind = 'param' AND entry_name = 'numTrees') AS num_trees,
    {_LAST_TEXT_SQL} FILTER (entry_kind = 'param' AND entry_name = 'features') AS features,
    {_LAST_TEXT_SQL} FILTER (entry_kind = 'param' AND entry_name = 'model_type') AS model_type,
    {_LAST_TEXT_SQL} FILTER (entry_kind = 'model') AS model_path,
    {_LAST_VALUE_SQL} FILTER ({_IS_METRIC_SQL} AND entry_name = 'rmse') AS rmse,
    {_LAST_VALUE_SQL} FILTER ({_IS_METRIC_SQL} AND entry_name = 'auc') AS auc
FROM run_entries GROUP BY run_id
"""


def best_training_runs(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top runs with a saved model, ranked separately by lowest RMSE and highest AUC."""
    return tracking.get_best_runs(load(spark, data_dir, "run_entries"), count)


BEST_TRAINING_RUNS_SQL = f"""
SELECT metric_name, (row_number() OVER best_first)::INT AS run_rank,
    run_id, metric_value, model_path
FROM ({TRAINING_RUN_LOG_SQL}) UNPIVOT (metric_value FOR metric_name IN (rmse, auc))
WHERE model_path IS NOT NULL
WINDOW best_first AS (
    PARTITION BY metric_name ORDER BY if(metric_name = 'auc', -metric_value, metric_value), run_id)
QUALIFY run_rank <= 10
"""


def cost_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log the cost model; return each usable patient's split and prediction."""
    lake = Lake.scratch(spark)
    silver_path = table_path(data_dir, "silver_patients")
    result = training.train_cost_model(
        spark, silver_path, lake.cost_model, lake.run_log
    )
    return result.scored.select(
        PATIENT_KEY,
        "cost",
        "is_test",
        col("prediction").alias("predicted_cost"),
        lit(result.run.metrics.get("rmse")).cast("double").alias("test_rmse"),
    )


def cost_model_selection(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 12, 15)
) -> DataFrame:
    """Compare cost models at three tree depths on a time-based holdout and save the best."""
    lake = Lake.scratch(spark)
    silver_path = table_path(data_dir, "silver_patients")
    return training.select_cost_model(
        spark, silver_path, lake.cost_model, lake.run_log, test_from
    )


def readmission_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log the readmission classifier on the proxy label; return risk scores."""
    return _train_and_score_readmission(spark, data_dir, outcomes=None)


def readmission_model_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log the readmission classifier on follow-up outcomes; return risk scores."""
    return _train_and_score_readmission(
        spark, data_dir, load(spark, data_dir, "readmission_outcomes")
    )


def _train_and_score_readmission(
    spark: SparkSession, data_dir: str, outcomes: DataFrame | None
) -> DataFrame:
    lake = Lake.scratch(spark)
    silver_path = table_path(data_dir, "silver_patients")
    paths = (silver_path, lake.readmission_model, lake.run_log)
    return _select_risk_scores(
        training.train_readmission_model(spark, *paths, outcomes), PATIENT_KEY
    )


def readmission_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log a classifier on actual 30-day readmissions; return risk scores."""
    lake = Lake.scratch(spark)
    bronze_path = table_path(data_dir, "admission_history")
    paths = (bronze_path, lake.readmission_model, lake.run_log)
    result = training.train_admission_model(spark, *paths)
    return _select_risk_scores(result, *labels.ADMISSION_KEYS, "prior_admissions")


def _select_risk_scores(result: training.Training, *columns: str) -> DataFrame:
    return result.scored.select(
        *columns,
        labels.LABEL_COLUMN,
        "is_test",
        col("prediction").alias("risk"),
        lit(result.run.metrics.get("auc")).cast("double").alias("test_auc"),
    )


def readmission_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for the classifier trained on observed readmissions."""
    return evaluation.rank_feature_importance(
        *_fit_classifier_with_holdout(spark, data_dir)
    )


def readmission_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed readmission rates on the holdout set across ten risk bins."""
    classifier, holdout_df = _fit_classifier_with_holdout(spark, data_dir)
    return evaluation.compute_calibration(
        classifier.predict(holdout_df, "risk"), "risk", labels.LABEL_COLUMN
    )


def _fit_classifier_with_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[Forest, DataFrame]:
    outcomes_df = load(spark, data_dir, "readmission_outcomes")
    spec = READMISSION_FOREST
    patients_df = training.join_observed_outcomes(
        load(spark, data_dir, "silver_patients"), outcomes_df, spec
    )
    holdout_df = training.split_patients(patients_df, spec).where("is_test")
    return training.fit_on_train_split(patients_df, spec), holdout_df


def cost_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the treatment cost for each single-patient request."""
    model = _load_model(load(spark, data_dir, "silver_patients"), COST_FOREST)
    scored_df = scoring.score_cost(model, load(spark, data_dir, "score_requests"))
    return scored_df.select("request_id", "scored", "predicted_cost")


def cost_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict costs for each batch request, rejecting the batch if any entry is incomplete."""
    model = _load_model(load(spark, data_dir, "silver_patients"), COST_FOREST)
    return scoring.score_cost_batches(model, load(spark, data_dir, "score_batches"))


def cost_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost model error and bias on newer raw records by department and ingestion month."""
    silver_df, bronze_df = (
        load(spark, data_dir, name) for name in ("silver_patients", "bronze_records")
    )
    return evaluation.monitor_cost_model(
        _load_model(silver_df, COST_FOREST), silver_df, bronze_df
    )


def readmission_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's readmission probability from their latest Bronze record."""
    silver_df = labels.label_readmission(load(spark, data_dir, "silver_patients"))
    model = _load_model(silver_df, READMISSION_FOREST)
    records_df = load(spark, data_dir, "bronze_records").select(
        PATIENT_KEY, *RECENCY_COLUMNS, *model.spec.features
    )
    return scoring.score_readmission(model, get_latest_records(records_df)).select(
        PATIENT_KEY, "scored", "risk"
    )


def readmission_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the readmission probability for each request using its predicted cost."""
    silver_df = features.filter_complete_rows(
        load(spark, data_dir, "silver_patients"), COST_FOREST.columns
    )
    cost_model = _load_model(silver_df, COST_FOREST)
    risk_model = _load_model(labels.label_readmission(silver_df), READMISSION_FOREST)
    requests_df = load(spark, data_dir, "score_requests")
    scored_df = scoring.score_unbilled_patients(cost_model, risk_model, requests_df)
    return scored_df.select("request_id", "scored", "predicted_cost", "risk")


def score_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's missing fields and any categories not seen in Silver."""
    requests_df = load(spark, data_dir, "score_requests")
    return scoring.validate_requests(
        requests_df, load(spark, data_dir, "silver_patients")
    )


def _unseen_category_sql(column: str) -> str:
    known_categories_sql = (
        f"SELECT {column} FROM silver_patients WHERE {column} IS NOT NULL"
    )
    return f"if({column} IS NOT NULL AND {sql.normalize_string(column)} NOT IN ({known_categories_sql}), '{column}', NULL)"


SCORE_REQUEST_VALIDATION_SQL = f"""
SELECT request_id,
    CASE WHEN missing <> '' THEN 'incomplete' WHEN unseen <> '' THEN 'unseen' ELSE 'ok' END
        AS status,
    missing AS missing_fields, unseen AS unseen_fields
FROM (
    SELECT request_id,
        concat_ws(',', if(age IS NULL, 'age', NULL), if(gender IS NULL, 'gender', NULL),
            if(department IS NULL, 'department', NULL),
            if(diagnosis_code IS NULL, 'diagnosis_code', NULL)) AS missing,
        concat_ws(',', {_unseen_category_sql("gender")}, {_unseen_category_sql("department")},
            {_unseen_category_sql("diagnosis_code")}) AS unseen
    FROM score_requests)
"""
