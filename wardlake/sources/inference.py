"""Per-file schema inference: keep every source column, using the narrowest type that fits it.

Types can conflict across files: ages may be numeric in one and include 'unknown' in the next. Each
(name, inferred type) pair is stored as a separate column, so schema drift can't affect other loads.
"""

import zlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    forall,
    get,
    inline,
    map_entries,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import StructType, VariantType

from wardlake.functions.parsing import parse_as
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.schemas import DATE, DOUBLE, LONG, TEXT, record

DELIVERED_COLUMN = "delivered"
# Ordered from narrowest to widest: 'integer' widens to 'number', and any kind widens to 'other'.
SPARK_TYPE_BY_KIND = {
    "integer": LONG,
    "number": DOUBLE,
    "date": DATE,
    "nested": VariantType(),
    "other": TEXT,
}
# Loads with more columns than this are rejected, as it indicates that keys are being used as data.
MAX_COLUMNS = 10_000


class DeliveredColumn(NamedTuple):
    """A source column, identified by its original name and inferred type (`kind`)."""

    name: str
    kind: str

    @property
    def stored_name(self) -> str:
        """Field name in the `delivered` struct, unique despite Spark's case insensitivity."""
        suffix = (
            ""
            if self.name == self.name.lower()
            else f"_{zlib.crc32(self.name.encode()):08x}"
        )
        return f"{self.name}_{self.kind}{suffix}"


def delivered_type(columns: Iterable[DeliveredColumn]) -> StructType:
    """Build the schema of the `delivered` struct for the given columns."""
    return record(
        **{column.stored_name: SPARK_TYPE_BY_KIND[column.kind] for column in columns}
    )


def extract_named_values(file_format: str) -> Column:
    """Extract a parsed line's values as structs of `name`, `text` and narrowest matching `kind`.

    Empty CSV fields, JSON nulls, malformed lines and unnamed fields are skipped.
    """
    values = _csv_values() if file_format == "csv" else _json_values()
    return F.filter(
        values, lambda value: (value["name"] != "") & value["text"].isNotNull()
    )


def with_delivered_struct(
    df: DataFrame, values_col: str
) -> tuple[DataFrame, list[DeliveredColumn]]:
    """Replace an `extract_named_values` column with the `delivered` struct, typed per `file_id`."""
    kinds = collect_set("kind")
    is_numeric = forall(kinds, lambda kind: kind.isin("integer", "number"))
    common_kind = (
        when(size(kinds) == 1, kinds[0]).when(is_numeric, "number").otherwise("other")
    )
    observed = df.select("file_id", inline(values_col)).drop("text").distinct()
    inferred = observed.groupBy("file_id", "name").agg(
        struct("name", common_kind).alias("column")
    )
    column_list = collect_list(col("column").cast("struct<name: string, kind: string>"))
    file_schemas = checkpoint_with_size(
        inferred.groupBy("file_id").agg(column_list.alias("_columns"))
    )

    column_rows = (
        file_schemas.frame.select(inline("_columns")).distinct().take(MAX_COLUMNS + 1)
    )
    if len(column_rows) > MAX_COLUMNS:
        raise ValueError(
            f"the delivered files have more than {MAX_COLUMNS} different columns"
        )
    if not (columns := sorted(DeliveredColumn(*row) for row in column_rows)):
        return df.drop(values_col), []

    def cast_column(column: DeliveredColumn) -> Column:
        def lookup_field(array_col: str, field: str) -> Column:
            index = array_position(col(array_col)["name"], column.name).cast("int") - 1
            return get(array_col, index)[field]

        text = when(
            lookup_field("_columns", "kind") == column.kind,
            lookup_field(values_col, "text"),
        )
        is_nested = column.kind == "nested"
        value = (
            try_parse_json(text)
            if is_nested
            else text.cast(SPARK_TYPE_BY_KIND[column.kind])
        )
        return value.alias(column.stored_name)

    enriched = join_lookup(df, file_schemas, ["file_id"])
    enriched = enriched.withColumn(DELIVERED_COLUMN, struct(*map(cast_column, columns)))
    return enriched.drop(values_col, "_columns"), columns


def _named_value_struct(name: Column, text: Column, kind: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"), kind.alias("kind"))


def _csv_values() -> Column:
    def to_named_value(name: Column, cell: Column) -> Column:
        candidate_kinds = (
            when(
                parse_as(cell, SPARK_TYPE_BY_KIND[kind].simpleString()).isNotNull(),
                kind,
            )
            for kind in ("integer", "number", "date", "other")
        )
        return _named_value_struct(
            name, when(cell != "", cell), coalesce(*candidate_kinds)
        )

    return zip_with("_header", "_cells", to_named_value)


def _json_values() -> Column:
    def to_named_value(entry: Column) -> Column:
        json_type = schema_of_variant(entry["value"])
        kind = (
            when(json_type == "BIGINT", "integer")
            .when(json_type.rlike("^(DECIMAL|DOUBLE)"), "number")
            .when(json_type.startswith("OBJECT"), "nested")
        )
        return _named_value_struct(
            entry["key"], entry["value"].cast("string"), kind.otherwise("other")
        )

    parsed = when(~col("is_malformed"), try_parse_json("_line"))
    return transform(
        map_entries(parsed.try_cast("map<string, variant>")), to_named_value
    )
