"""Score prediction requests from batch or streaming DataFrames.

String features are normalized as in Silver before scoring, so case and surrounding spaces are
ignored. A request with a missing feature gets a null prediction without affecting other requests.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    forall,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from wardlake.functions.numbers import holds
from wardlake.functions.text import concat_matching_names
from wardlake.ml.features import (
    join_category_value,
    category_frequencies,
    columns_of_type,
    is_complete,
)
from wardlake.ml.forests import COST_FOREST, Forest
from wardlake.operators.lookups import checkpoint_with_size
from wardlake.operators.records import normalize_strings
from wardlake.schemas import SCORE_REQUEST_SCHEMA
from wardlake.sources.frames import create_dataframe


def score_cost(model: Forest, requests_df: DataFrame) -> DataFrame:
    """Add `predicted_cost`, rounded to cents, and a `scored` flag."""
    scored_df = model.predict(
        _prepare_for_scoring(model, requests_df), "predicted_cost"
    )
    return scored_df.withColumn("predicted_cost", F.round("predicted_cost", 2))


def score_readmission(model: Forest, patients_df: DataFrame) -> DataFrame:
    """Add `risk`, the readmission probability, and a `scored` flag."""
    return model.predict(_prepare_for_scoring(model, patients_df), "risk")


def _prepare_for_scoring(model: Forest, df: DataFrame) -> DataFrame:
    normalized_df = normalize_strings(
        df, columns_of_type(df, model.spec.features, "string")
    )
    return normalized_df.withColumn("scored", is_complete(df, model.spec.features))


def score_unbilled_patients(
    cost_model: Forest, risk_model: Forest, requests_df: DataFrame
) -> DataFrame:
    """Add `risk` for unbilled patients, using `predicted_cost` in place of the actual cost."""
    with_cost_df = score_cost(cost_model, requests_df).withColumn(
        "cost", col("predicted_cost")
    )
    return risk_model.predict(with_cost_df, "risk").drop("cost")


def score_cost_batches(model: Forest, batches_df: DataFrame) -> DataFrame:
    """Return one row per batch, with `predictions` in the same order as its `patients` array.

    A batch is `accepted` only if the array is non-null and every entry is complete; otherwise its
    predictions are null. The output array is the same length as the input, so it also fits in a row.
    """

    def has_all_features(entry: Column) -> Column:
        return array_min(
            array(*(entry[name].isNotNull() for name in model.spec.features))
        )

    batch_cols = ["batch_id", "patient_count", "accepted"]
    validated_df = batches_df.withColumns(
        {
            "patient_count": coalesce(array_size("patients"), lit(0)),
            "accepted": holds(forall("patients", has_all_features)),
        }
    )
    accepted_patients = when(col("accepted"), col("patients"))
    exploded_patients = posexplode_outer(accepted_patients).alias("place", "entry")
    entries_df = validated_df.select(*batch_cols, exploded_patients).select(
        *batch_cols, "place", "entry.*"
    )
    indexed_prediction = when(
        col("place").isNotNull(), struct("place", "predicted_cost")
    )
    ordered_predictions = sort_array(collect_list(indexed_prediction))["predicted_cost"]
    return (
        score_cost(model, entries_df)
        .groupBy(*batch_cols)
        .agg(when(col("accepted"), ordered_predictions).alias("predictions"))
    )


def predict_single_cost(
    spark: SparkSession, model_path: str, request: Mapping[str, object]
) -> float | None:
    """Score one request with the saved cost model; return None if a feature is missing."""
    request_df = create_dataframe(spark, [request], SCORE_REQUEST_SCHEMA)
    return score_cost(Forest.load(spark, model_path), request_df).first().predicted_cost


def validate_requests(requests_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return each request's `status`, missing fields and fields with categories not in Silver."""
    features = COST_FOREST.features
    categorical_cols = columns_of_type(requests_df, features, "string")
    known_categories = checkpoint_with_size(
        category_frequencies(silver_df, categorical_cols)
    )
    df = normalize_strings(requests_df.select("request_id", *features))
    for name in categorical_cols:
        df = join_category_value(
            df, known_categories, name, col("frequency").alias(f"{name}_seen")
        )
    missing_fields = concat_matching_names(
        {name: col(name).isNull() for name in features}
    )
    unseen_fields = concat_matching_names(
        {
            name: col(name).isNotNull() & col(f"{name}_seen").isNull()
            for name in categorical_cols
        }
    )
    status = (
        when(missing_fields != "", "incomplete")
        .when(unseen_fields != "", "unseen")
        .otherwise("ok")
    )
    return df.select(
        "request_id",
        status.alias("status"),
        missing_fields.alias("missing_fields"),
        unseen_fields.alias("unseen_fields"),
    )
