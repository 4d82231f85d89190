"""Filter, split and encode training data."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, desc, lit

from wardlake.functions.numbers import is_finite
from wardlake.functions.sampling import deterministic_uniform
from wardlake.operators.lookups import SizedDataFrame, join_lookup, checkpoint_with_size
from wardlake.operators.ranking import add_running_totals

SEED = 42
TEST_FRACTION = 0.2


def columns_of_type(df: DataFrame, columns: Sequence[str], type_name: str) -> list[str]:
    """Return the `columns` whose data type is `type_name`."""
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == type_name]


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate requiring all `columns` to be non-null, and doubles to be finite."""
    double_cols = columns_of_type(df, columns, "double")
    conditions = (
        is_finite(name) if name in double_cols else col(name).isNotNull()
        for name in columns
    )
    return reduce(and_, conditions)


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or a non-finite double in any of `columns`."""
    return df.where(is_complete(df, columns))


def split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a deterministic `is_test` flag per key, so no key leaks across or changes splits."""
    return df.withColumn("is_test", deterministic_uniform(key, seed) < test_fraction)


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the `frequency` of each non-null `category` per `column_name` in a single scan."""
    return (
        df.unpivot([], list(columns), "column_name", "category")
        .where(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("frequency"))
    )


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0 by descending frequency, breaking ties by code point.

    This matches `StringIndexer` ordering, but returns a DataFrame, so cardinality is unlimited.
    """
    counts = category_frequencies(df, columns)
    ranked = add_running_totals(
        counts, ["column_name"], [desc("frequency"), "category"], lit(1)
    )
    index = col("weight_before").cast("int")
    return ranked.select(*counts.columns, index.alias("category_index"))


def join_category_value(
    df: DataFrame, categories: SizedDataFrame, column: str, value: Column
) -> DataFrame:
    """Add `value` from the `categories` lookup table, using `column` as the join key."""
    lookup = categories.where(col("column_name") == column)
    lookup = lookup.select(col("category").alias(column), value)
    # One high-cardinality column shouldn't prevent broadcasting the other columns' lookups.
    return join_lookup(
        df, lookup if lookup.is_small else checkpoint_with_size(lookup.frame), [column]
    )


def build_feature_vectors(
    df: DataFrame, key: str, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return each complete row's key, `features` array and `label`, with strings index-encoded."""
    complete_df = filter_complete_rows(df, [*feature_cols, label_col]).select(
        key, *feature_cols, label_col
    )
    categorical_cols = columns_of_type(complete_df, feature_cols, "string")
    category_indices = checkpoint_with_size(
        index_categories(complete_df, categorical_cols)
    )
    for name in categorical_cols:
        complete_df = join_category_value(
            complete_df,
            category_indices,
            name,
            col("category_index").alias(f"{name}_index"),
        )
    encoded_cols = (
        col(f"{name}_index" if name in categorical_cols else name)
        for name in feature_cols
    )
    vector = array(*(column.cast("double") for column in encoded_cols))
    return complete_df.select(
        key, vector.alias("features"), col(label_col).alias("label")
    )
