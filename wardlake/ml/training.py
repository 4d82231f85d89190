"""Training jobs that fit a random forest, evaluate it on a test set, save it and log the run."""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, when
from pyspark.sql.types import BooleanType

from wardlake.ml.evaluation import rmse
from wardlake.ml.features import split, filter_complete_rows
from wardlake.ml.forests import (
    ADMISSION_FOREST,
    COST_FOREST,
    READMISSION_FOREST,
    Forest,
    ForestSpec,
    NoTrainingRowsError,
    TrainingSet,
    fit_forest,
)
from wardlake.ml.labels import (
    ADMISSION_KEYS,
    LABEL_COLUMN,
    build_admission_examples,
    label_readmission,
    with_observed_label,
)
from wardlake.ml.tracking import Run, open_run
from wardlake.operators.ranking import area_under_roc
from wardlake.plans.bronze import read_bronze
from wardlake.plans.silver import PATIENT_KEY, RECENCY_COLUMNS, read_silver
from wardlake.schemas import DOUBLE, INT, LONG, record
from wardlake.sources.frames import create_dataframe
from wardlake.sources.scratch import checkpoint
from wardlake.sources.tables import read_table

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = record(
    max_depth=INT,
    train_rows=LONG,
    test_rows=LONG,
    baseline_rmse=DOUBLE,
    test_rmse=DOUBLE,
    is_best=BooleanType(),
)


@dataclass(frozen=True)
class Training:
    """Training result: the saved model, its run, and complete rows with `is_test` and `prediction`.

    If the training set is empty, `forest` is None and the predictions are null. The run is logged
    as failed, and the previous model remains active.
    """

    forest: Forest | None
    run: Run
    scored: DataFrame


def split_patients(patients: DataFrame, spec: ForestSpec) -> DataFrame:
    """Keep patients with complete data for `spec` and flag 20% of them as `is_test`."""
    return split(
        filter_complete_rows(patients, spec.columns), PATIENT_KEY, seed=spec.seed
    )


def fit_on_train_split(patients: DataFrame, spec: ForestSpec) -> Forest:
    """Fit the feature encodings and the forest on the training split of the complete rows."""
    return fit_forest(split_patients(patients, spec).where(~col("is_test")), spec)


def train_cost_model(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    run_log_path: str,
    spec: ForestSpec = COST_FOREST,
) -> Training:
    """Train the treatment cost model on Silver and log its test `rmse`."""
    return _train(read_silver(spark, silver_path), spec, model_path, run_log_path)


def train_readmission_model(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    run_log_path: str,
    outcomes: DataFrame | None = None,
    spec: ForestSpec = READMISSION_FOREST,
) -> Training:
    """Train the readmission classifier on Silver and log its exact test `auc`.

    Labels come from follow-up `outcomes` if provided, otherwise from the table's `readmitted`
    column. The proxy label rule is used only when neither is available.
    """
    if outcomes is None:
        patients = label_readmission(read_table(spark, silver_path)).where(
            col(LABEL_COLUMN).isin(0, 1)
        )
    else:
        patients = join_observed_outcomes(
            read_silver(spark, silver_path), outcomes, spec
        )
    return _train(patients, spec, model_path, run_log_path)


def train_admission_model(
    spark: SparkSession, bronze_path: str, model_path: str, run_log_path: str
) -> Training:
    """Train a 30-day readmission classifier on the Bronze history, one row per admission.

    The features include the patient's prior admission count. All of a patient's admissions are
    assigned to the same split.
    """
    required_columns = (
        *ADMISSION_KEYS,
        *RECENCY_COLUMNS,
        "name",
        "ingestion_date",
        *READMISSION_FOREST.features,
    )
    admissions = checkpoint(
        build_admission_examples(
            read_bronze(spark, bronze_path).select(*required_columns)
        )
    )
    return _train(admissions, ADMISSION_FOREST, model_path, run_log_path)


def join_observed_outcomes(
    silver: DataFrame, outcomes: DataFrame, spec: ForestSpec
) -> DataFrame:
    """Return complete patient rows with an observed outcome, checkpointed so the join runs once."""
    labelled = filter_complete_rows(with_observed_label(silver, outcomes), spec.columns)
    return checkpoint(labelled.select(PATIENT_KEY, *spec.columns))


def retrain_models(
    spark: SparkSession,
    silver_path: str,
    models: Sequence[tuple[str, str]],
    run_log_path: str,
) -> list[bool]:
    """Train `models` sequentially and return whether each was saved.

    Each entry is a name ('cost' or 'readmission') and a model path. A failure is logged and
    recorded in the run log. Later runs continue, and the previously saved model keeps serving.
    """
    trainers = {"cost": train_cost_model, "readmission": train_readmission_model}
    saved = []
    for train, model_path in [(trainers[name], path) for name, path in models]:
        try:
            saved.append(
                train(spark, silver_path, model_path, run_log_path).forest is not None
            )
        except Exception:
            log.exception("Training the model for %s failed", model_path)
            saved.append(False)
    return saved


def _train(
    patients: DataFrame, spec: ForestSpec, model_path: str, run_log_path: str
) -> Training:
    spark = patients.sparkSession
    with open_run(spark, run_log_path, spec.name, _build_run_params(spec)) as run:
        split_df = split_patients(patients, spec)
        run.log_params({"usable_rows": split_df.count()})
        try:
            forest = fit_forest(split_df.where(~col("is_test")), spec)
        except NoTrainingRowsError as error:
            log.warning("%s; the earlier model stays", error)
            run.log_error(error)
            return Training(
                None, run, split_df.withColumn("prediction", lit(None).cast("double"))
            )
        scored = forest.predict(split_df, "prediction")
        run.log_metric(spec.metric, _compute_test_metric(scored.where("is_test"), spec))
        run.log_model(forest.save(spark, model_path))
    log.info("Trained %s with %s, saved in %s", run.name, run.metrics, run.model_path)
    return Training(forest, run, scored)


def _compute_test_metric(test_df: DataFrame, spec: ForestSpec) -> float | None:
    if spec.is_classifier:
        return area_under_roc(test_df, "prediction", spec.label).first().auc
    return test_df.agg(rmse("prediction", spec.label)).first()[0]


def select_cost_model(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    run_log_path: str,
    test_start_date: date,
    depths: Sequence[int] = (3, 5, 8),
) -> DataFrame:
    """Train and log a cost model for each depth, save the best, and return one row per depth.

    The split is time-based to mimic production: patients ingested before `test_start_date` form the
    training set and the rest the test set. Ties go to the shallower model. If either set is empty,
    nothing is trained or saved.
    """
    patients = filter_complete_rows(
        read_silver(spark, silver_path), COST_FOREST.columns
    )
    is_train = col("ingestion_date") < test_start_date
    train_rows, test_rows, train_mean = patients.agg(
        count_if(is_train), count_if(~is_train), avg(when(is_train, col("cost")))
    ).first()
    common_fields = {"train_rows": train_rows, "test_rows": test_rows, "is_best": False}
    if not (train_rows and test_rows):
        return create_dataframe(
            spark,
            ({"max_depth": depth, **common_fields} for depth in depths),
            _CANDIDATE_SCHEMA,
        )

    specs = [replace(COST_FOREST, depth=depth) for depth in sorted(depths)]
    with ExitStack() as stack:
        runs = [
            stack.enter_context(
                open_run(spark, run_log_path, spec.name, _build_run_params(spec))
            )
            for spec in specs
        ]
        forests = list(
            map(TrainingSet.of(patients.where(is_train), COST_FOREST).fit, specs)
        )
        baseline_rmse, *test_rmses = _compute_test_errors(
            patients.where(~is_train), train_mean, forests
        )
        for run, test_rmse in zip(runs, test_rmses):
            run.log_metric("rmse", test_rmse)
        best_index = test_rmses.index(min(test_rmses))
        runs[best_index].log_model(forests[best_index].save(spark, model_path))
    candidates = [
        dict(
            common_fields,
            max_depth=spec.depth,
            baseline_rmse=baseline_rmse,
            test_rmse=test_rmse,
        )
        for spec, test_rmse in zip(specs, test_rmses)
    ]
    candidates[best_index]["is_best"] = True
    return create_dataframe(spark, candidates, _CANDIDATE_SCHEMA)


def _compute_test_errors(
    test_df: DataFrame, baseline: float, forests: Sequence[Forest]
) -> list[float]:
    """Return the RMSE of the constant `baseline` prediction, then of each forest, in one scan."""
    prediction_columns = [f"prediction_{i}" for i in range(len(forests))]
    for forest, prediction_column in zip(forests, prediction_columns):
        test_df = forest.predict(test_df, prediction_column)
    return list(
        test_df.agg(
            *(
                rmse(prediction, "cost")
                for prediction in (lit(baseline), *prediction_columns)
            )
        ).first()
    )


def _build_run_params(spec: ForestSpec) -> dict[str, object]:
    return {
        "model_name": spec.name.removesuffix("-forest"),
        "metric_name": spec.metric,
        "model_type": spec.estimator.__name__,
        "features": ",".join(spec.features),
        "numTrees": spec.trees,
        "maxDepth": spec.depth,
        "seed": spec.seed,
    }
