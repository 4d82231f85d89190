"""Readers for CSV and JSON Lines source files.

Both split large files across tasks, so multiline records are not supported. Files are read as
text, which lets a single scan cover any number of files regardless of their headers.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from wardlake.functions.parsing import split_csv_line, parse_as
from wardlake.operators.lookups import SizedDataFrame, join_lookup, checkpoint_with_size
from wardlake.operators.records import expand_json
from wardlake.schemas import DATE, TEXT, record
from wardlake.sources.files import literal
from wardlake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# The lower 33 bits of `monotonically_increasing_id` hold the row number within a partition.
ROWS_PER_TASK = 2**33
_MAX_REPORTED_HEADER_MISMATCHES = 20


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with `parse_csv`, or with Spark's schema inference if `schema` is None."""
    if schema is None:
        return spark.read.csv(
            [*map(literal, paths)], header=True, escape='"', inferSchema=True
        )
    return parse_csv(read_lines(spark, paths), schema).select(*schema.names)


def read_json(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines with `parse_json`, or with Spark's schema inference if `schema` is None."""
    if schema is None:
        return spark.read.json([*map(literal, paths)])
    return parse_json(read_lines(spark, paths), schema).select(*schema.names)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read each non-blank `_line` under `paths`, with its `_file` and `_position`.

    `_position` is the byte offset of the file split (`_block`) plus the row number within the task,
    so it increases through a file without a shuffle, even when the file spans many tasks. Every
    line takes at least one byte, so positions never reach the next split's offset.
    """
    block_start = col("_metadata.file_block_start")
    lines = spark.read.text([*map(literal, paths)], recursiveFileLookup=True)
    return lines.where(trim("value") != "").select(
        col("_metadata.file_path").alias("_file"),
        block_start.alias("_block"),
        (block_start + monotonically_increasing_id() % ROWS_PER_TASK).alias(
            "_position"
        ),
        col("value").alias("_line"),
    )


def parse_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file's non-header lines into the `schema` fields, plus `_header` and `_cells`.

    Columns are matched by name in any order, and unknown columns are ignored. Missing, empty and
    unparsable values become null, and the row is kept.
    """
    headers = _parse_headers(lines, schema)
    is_header = (col("_block") == 0) & (col("_line") == col("_top._line"))
    if join_lookup(lines, headers, ["_file"]).where(is_header).count() > headers.rows:
        # Only position distinguishes a header from a duplicate, so it must be stable across scans.
        lines = checkpoint(lines)
        headers = _parse_headers(lines, schema)
        is_header &= col("_position") == col("_top._position")
    for mismatch in headers.frame.where(array_max("_places") < 0).take(
        _MAX_REPORTED_HEADER_MISMATCHES
    ):
        log.warning("The header of %s names no known field", mismatch["_file"])

    def parse_field(index: int, field: StructField) -> Column:
        cell = get("_cells", col("_places")[index])
        return parse_as(when(cell != "", cell), field.dataType.simpleString())

    return (
        join_lookup(lines, headers, ["_file"])
        .where(~is_header)
        .withColumn("_cells", split_csv_line("_line"))
        .withColumns(
            {field.name: parse_field(i, field) for i, field in enumerate(schema)}
        )
        .drop("_top", "_places")
    )


def _parse_headers(lines: DataFrame, schema: StructType) -> SizedDataFrame:
    """Return each file's first line (`_top`), parsed `_header` and field indices (`_places`)."""
    first_blocks = lines.where(col("_block") == 0)
    first_lines = first_blocks.groupBy("_file").agg(
        F.min(struct("_position", "_line")).alias("_top")
    )
    indices = array(
        *(array_position("_header", name).cast("int") - 1 for name in schema.names)
    )
    headers = first_lines.withColumn("_header", split_csv_line("_top._line"))
    return checkpoint_with_size(headers.withColumn("_places", indices))


def parse_json(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines into the `schema` fields. Missing fields and type mismatches become null.

    Lines that aren't JSON objects are kept, with `is_malformed` set and all schema fields null.
    """
    # Read dates as strings because Spark's JSON parser accepts almost any digits as a date.
    date_cols = [field.name for field in schema if field.dataType == DATE]
    raw_schema = record(
        **{f.name: TEXT if f.name in date_cols else f.dataType for f in schema}
    )
    parsed = expand_json(lines.withColumn("_json", col("_line")), "_json", raw_schema)
    return parsed.withColumns({name: parse_as(name, "date") for name in date_cols})
