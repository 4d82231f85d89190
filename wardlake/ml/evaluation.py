"""Model evaluation: metrics, baselines, calibration and feature importance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    inline,
    lead,
    least,
    lit,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from wardlake.functions import ColumnOrName, as_column
from wardlake.functions.numbers import finite_or_null, is_finite, sum_or_zero
from wardlake.functions.sampling import deterministic_uniform
from wardlake.functions.times import format_month
from wardlake.ml.features import filter_complete_rows
from wardlake.ml.forests import Forest
from wardlake.ml.labels import LABEL_COLUMN, readmission_rule, with_observed_label
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.operators.ranking import area_under_roc
from wardlake.operators.records import normalize_strings
from wardlake.plans.gold import GRAIN
from wardlake.schemas import DOUBLE, INT, TEXT, record
from wardlake.sources.frames import create_dataframe

_UNSHUFFLED_MARKER = ""
_PERMUTATION_BUCKET_ROWS = 1000
_FEATURE_IMPORTANCE_SCHEMA = record(
    factor_rank=INT,
    feature=TEXT,
    auc_drop=DOUBLE,
    split_importance=DOUBLE,
    shuffled_auc=DOUBLE,
    model_auc=DOUBLE,
)


def rmse(prediction: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the root mean squared error as an aggregate expression; null for empty input."""
    error = as_column(prediction) - as_column(label)
    return sqrt(avg(error * error))


def _cost_stats_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, mean and variance of each group's finite costs.

    These determine the error of any prediction that is constant within a group, so a model only
    needs to score one row per group.
    """
    valid_df = df.where(is_finite("cost"))
    return valid_df.groupBy(*group_cols).agg(
        count("*").alias("size"),
        avg("cost").alias("mean"),
        var_pop("cost").alias("var"),
    )


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(col("size") * value), F.sum("size"))


def _rmse_from_group_stats(prediction: Column) -> Column:
    bias = prediction - col("mean")
    return sqrt(_weighted_mean(col("var") + bias * bias))


def evaluate_baselines(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute the RMSE on Bronze of predicting Silver's mean cost: overall, by department and by
    Gold group. Departments and groups with no mean in Silver fall back to the overall mean.
    """
    silver_stats = checkpoint_with_size(_cost_stats_by_group(silver, GRAIN))
    department_means = silver_stats.frame.groupBy("department").agg(
        _weighted_mean(col("mean"))
    )
    bronze_stats = _cost_stats_by_group(normalize_strings(bronze), GRAIN)
    bronze_stats = join_lookup(
        bronze_stats, silver_stats.select(*GRAIN, col("mean").alias("_group")), GRAIN
    )
    bronze_stats = join_lookup(
        bronze_stats,
        checkpoint_with_size(department_means.toDF("department", "_department")),
        ["department"],
    )
    bronze_stats = bronze_stats.withColumn(
        "_overall", silver_stats.frame.agg(_weighted_mean(col("mean"))).scalar()
    )

    def build_metrics(predictor: str) -> Column:
        baseline_mean = col(f"_{predictor}")
        uses_fallback = baseline_mean.isNull() & lit(predictor != "overall")
        return struct(
            lit(predictor).alias("predictor"),
            sum_or_zero("size").alias("rows_scored"),
            sum_or_zero(when(uses_fallback, col("size"))).alias("fallback_rows"),
            _rmse_from_group_stats(coalesce(baseline_mean, "_overall")).alias("rmse"),
        )

    metrics = array(*map(build_metrics, ("overall", "department", "group")))
    return bronze_stats.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def monitor_cost_model(
    forest: Forest, silver: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Report the model's bias and RMSE on Bronze records, per department and load month.

    `baseline_rmse` is the error of always predicting the mean cost of Silver's complete rows.
    """
    complete_df = filter_complete_rows(normalize_strings(bronze), forest.spec.columns)
    rows_with_month = complete_df.withColumn("month", trunc("ingestion_date", "month"))
    scored_groups = forest.predict(
        _cost_stats_by_group(rows_with_month, [*forest.spec.features, "month"]),
        "predicted",
    )
    silver_mean = (
        filter_complete_rows(silver, forest.spec.columns).agg(avg("cost")).scalar()
    )
    return (
        scored_groups.withColumn("silver_mean", silver_mean)
        .groupBy("department", format_month("month").alias("load_month"))
        .agg(
            F.sum("size").alias("record_count"),
            _weighted_mean(col("mean")).alias("mean_cost"),
            _weighted_mean(col("predicted")).alias("mean_predicted"),
            _rmse_from_group_stats(col("predicted")).alias("rmse"),
            _rmse_from_group_stats(col("silver_mean")).alias("baseline_rmse"),
        )
    )


def rule_confusion_matrix(patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the proxy rule's confusion matrix against observed outcomes, per department."""
    rule = readmission_rule()
    outcome = col(LABEL_COLUMN)
    return (
        with_observed_label(patients, outcomes)
        .groupBy("department")
        .agg(
            count("*").alias("patient_count"),
            count_if(rule == 1).alias("rule_positives"),
            count_if((rule == 1) & (outcome == 1)).alias("true_positives"),
            count_if((rule == 1) & (outcome == 0)).alias("false_positives"),
            count_if((rule == 0) & (outcome == 1)).alias("false_negatives"),
            count_if((rule == 0) & (outcome == 0)).alias("true_negatives"),
            count_if(outcome.isNull()).alias("unknown_outcomes"),
        )
    )


def compute_baseline_aucs(patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the exact AUC on observed readmissions for each of age, cost and the proxy rule."""
    scores = {
        "age": col("age"),
        "cost": finite_or_null("cost"),
        "rule": readmission_rule(),
    }
    scored = (
        with_observed_label(patients, outcomes)
        .dropna(subset=LABEL_COLUMN)
        .select(
            LABEL_COLUMN,
            *(score.cast("double").alias(name) for name, score in scores.items()),
        )
        .unpivot(LABEL_COLUMN, list(scores), "score_name", "score")
    )
    auc_df = area_under_roc(scored, "score", LABEL_COLUMN, ["score_name"])
    score_names = ({"score_name": name} for name in scores)
    return (
        create_dataframe(patients.sparkSession, score_names, record(score_name=TEXT))
        .join(auc_df, "score_name", "left")
        .fillna(0, ["positives", "negatives"])
    )


def compute_calibration(
    scored: DataFrame, risk_col: str, label_col: str, num_bins: int = 10
) -> DataFrame:
    """Compare the mean predicted risk with the observed rate in each risk bin.

    AUC only measures ranking. Calibration shows whether a risk of 0.65 can be read as a 65%
    probability; `rate_error` is the standard error of the observed rate if the model is calibrated.
    """
    bin_number = least(floor(col(risk_col) * num_bins) + 1, lit(num_bins)).cast("int")
    variance = F.sum(col(risk_col) * (1 - col(risk_col)))
    return scored.groupBy(bin_number.alias("band_no")).agg(
        ((bin_number - 1) / num_bins).alias("risk_low"),
        (bin_number / num_bins).alias("risk_high"),
        count("*").alias("patient_count"),
        avg(risk_col).alias("mean_risk"),
        avg(label_col).alias("observed_rate"),
        (sqrt(variance) / count("*")).alias("rate_error"),
    )


def rank_feature_importance(
    classifier: Forest, test_df: DataFrame, key: str = "patient_id"
) -> DataFrame:
    """Rank a classifier's features by the drop in held-out AUC when each is permuted.

    This is permutation importance (Breiman, 2001). The trees' built-in `split_importance` is
    included for comparison, but is biased towards high-cardinality features.
    """
    features = classifier.spec.features
    label = classifier.spec.label
    permuted_df = _permute_columns(test_df.select(key, *features, label), key, features)
    auc_df = area_under_roc(
        classifier.predict(permuted_df, "risk"), "risk", label, ["shuffled"]
    )
    auc_by_feature = {row.shuffled: row.auc for row in auc_df.collect()}
    model_auc = auc_by_feature.get(_UNSHUFFLED_MARKER)
    importances = [
        {
            "feature": name,
            "auc_drop": None if model_auc is None else model_auc - auc_by_feature[name],
            "split_importance": importance,
            "shuffled_auc": auc_by_feature.get(name),
            "model_auc": model_auc,
        }
        for name, importance in classifier.importances().items()
    ]
    importances.sort(
        key=lambda row: (row["auc_drop"] or 0, row["split_importance"]), reverse=True
    )
    ranked = (
        {"factor_rank": rank, **row} for rank, row in enumerate(importances, start=1)
    )
    return create_dataframe(test_df.sparkSession, ranked, _FEATURE_IMPORTANCE_SCHEMA)


def _permute_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the original rows plus one copy per permuted column, which `shuffled` names.

    Values are rotated within random buckets of about `_PERMUTATION_BUCKET_ROWS` rows, which avoids
    a global sort and preserves each column's distribution.
    """
    checkpointed = checkpoint_with_size(
        df.withColumn("_draw", deterministic_uniform(key, "shuffle"))
    )
    bucket = floor(
        col("_draw") * math.ceil(checkpointed.rows / _PERMUTATION_BUCKET_ROWS)
    )
    window = Window.partitionBy(bucket).orderBy("_draw")
    values = struct(*columns)
    rotated_values = coalesce(lead(values).over(window), first(values).over(window))

    def permute_if_selected(name: str) -> Column:
        return when(col("shuffled") == name, col("_donor")[name]).otherwise(col(name))

    return (
        checkpointed.frame.withColumn("_donor", rotated_values)
        .withColumn("shuffled", explode(lit([_UNSHUFFLED_MARKER, *columns])))
        .withColumns({name: permute_if_selected(name) for name in columns})
    )
