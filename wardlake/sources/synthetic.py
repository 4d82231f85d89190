"""Generate synthetic patient records at any scale for load tests and demos."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    floor,
    format_string,
    lit,
    when,
)

from wardlake.functions.sampling import deterministic_uniform
from wardlake.functions.times import resolve_run_time
from wardlake.vocabulary import DEPARTMENTS, DIAGNOSIS_CODES, GENDERS


def generate_synthetic_patients(
    spark: SparkSession,
    count: int,
    seed: int = 42,
    as_of: date | None = None,
    outlier_fraction: float = 0.01,
) -> DataFrame:
    """Generate `count` patients admitted in the year up to `as_of`, with uniformly sampled fields.

    About `outlier_fraction` of them have both an impossible age and an extreme cost, to exercise
    the data quality checks. Values derive from the row number and seed, regardless of cluster size.
    """

    def rand_uniform(field: str) -> Column:
        return deterministic_uniform("id", f"{seed}/{field}")

    def rand_int(field: str, low: int, high: int) -> Column:
        return (low + floor(rand_uniform(field) * (high - low + 1))).cast("int")

    def rand_amount(field: str, low: float, high: float) -> Column:
        return F.round(low + rand_uniform(field) * (high - low), 2)

    def rand_choice(field: str, values: Sequence[str]) -> Column:
        return lit(list(values))[rand_int(field, 0, len(values) - 1)].alias(field)

    is_outlier = rand_uniform("outlier") < outlier_fraction
    age = when(is_outlier, rand_int("age", 150, 250)).otherwise(rand_int("age", 0, 100))
    cost = when(is_outlier, rand_amount("cost", 50_000, 100_000))
    admission_date = date_sub(
        lit(as_of or resolve_run_time().date()), rand_int("admission_date", 0, 365)
    )
    blood_pressure = concat_ws(
        "/", rand_int("systolic", 110, 150), rand_int("diastolic", 70, 95)
    )
    return spark.range(count).select(
        format_string("PAT_%07d", "id").alias("patient_id"),
        concat(lit("Patient_"), col("id").cast("string")).alias("name"),
        age.alias("age"),
        rand_choice("gender", GENDERS),
        rand_choice("department", DEPARTMENTS),
        rand_choice("diagnosis_code", DIAGNOSIS_CODES),
        admission_date.alias("admission_date"),
        blood_pressure.alias("blood_pressure"),
        cost.otherwise(rand_amount("cost", 500, 15_000)).alias("cost"),
    )
