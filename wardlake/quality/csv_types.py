"""Infer the field types of source CSV files and detect type conflicts between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from wardlake.functions.numbers import holds
from wardlake.functions.parsing import split_csv_line, parse_as
from wardlake.operators.lookups import checkpoint_with_size
from wardlake.sources.scratch import checkpoint

# Ordered from narrowest to widest. Each numeric type accepts the values of those before it.
TYPES = ("int", "bigint", "double", "date", "string")


def infer_field_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per CSV file and header field, with the narrowest type that fits all its values.

    Empty values are ignored, and a field with no values defaults to string. A field is
    `conflicting` when a field of the same name has values of a different type in another file.
    All files are processed together, in a single pass over their lines.
    """
    is_csv = lower("file_name").endswith(".csv") & (col("header_line") != "")
    headers = checkpoint_with_size(files.where(is_csv).select("file_id", "header_line"))
    fields = headers.frame.select(
        "file_id",
        posexplode(split_csv_line("header_line")).alias("place", "field_name"),
    )
    field_stats = (
        lines.join(headers.for_join(), "file_id", "left_semi")
        .select(
            "file_id", posexplode(split_csv_line("line_text")).alias("place", "value")
        )
        .where(col("value") != "")
        .withColumn("rank", _narrowest_type(col("value")))
        .groupBy("file_id", "place")
        .agg(
            count("*").alias("values"),
            F.min("rank").alias("least"),
            F.max("rank").alias("most"),
        )
    )
    is_numeric = col("most") <= TYPES.index("double")
    inferred_type = when(
        is_numeric | (col("least") == col("most")), lit([*TYPES])[col("most")]
    )
    typed_fields = fields.join(field_stats, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("field_no"),
        "field_name",
        coalesce("values", lit(0)).alias("value_count"),
        inferred_type.otherwise("string").alias("inferred_type"),
    )
    return _flag_type_conflicts(checkpoint(typed_fields))


def _narrowest_type(value: Column) -> Column:
    """Return the index in `TYPES` of the first type that the value parses as."""
    return coalesce(
        *(
            when(parse_as(value, type_name).isNotNull(), rank)
            for rank, type_name in enumerate(TYPES)
        )
    )


def _flag_type_conflicts(fields: DataFrame) -> DataFrame:
    """Flag conflicts by comparing each field with a per-type summary of fields of the same name."""
    has_values = col("value_count") > 0
    only_file = when(F.min("file_id") == F.max("file_id"), F.min("file_id"))
    type_usages = (
        fields.where(has_values)
        .groupBy("field_name", "inferred_type")
        .agg(only_file.alias("only_file"))
        .groupBy("field_name")
        .agg(collect_list(struct("inferred_type", "only_file")).alias("uses"))
    )

    def is_type_conflict(usage: Column) -> Column:
        in_other_file = ~usage["only_file"].eqNullSafe(col("file_id"))
        return in_other_file & (usage["inferred_type"] != col("inferred_type"))

    conflicting = holds(has_values & exists("uses", is_type_conflict))
    return fields.join(type_usages, "field_name", "left").select(
        *fields.columns, conflicting.alias("conflicting")
    )
