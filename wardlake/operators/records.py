"""Row-level transformations: JSON parsing, audit columns, cleaning, deduplication and upserts."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, struct, trim, when
from pyspark.sql.types import StructType

from wardlake.functions.parsing import unwrap_json_envelope, parse_json_envelope
from wardlake.functions.sampling import deterministic_uniform
from wardlake.functions.text import normalize_text
from wardlake.functions.times import resolve_run_time, utc_date
from wardlake.operators.lookups import SizedDataFrame

# (min, max) target rows per key range. Ranges shrink toward the minimum to avoid idle cores.
ROWS_PER_RANGE = (25_000, 4_000_000)
_SAMPLES_PER_RANGE = 100


def expand_json(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace a JSON string column with the fields of `schema` and an `is_malformed` flag.

    No rows are dropped. Rows without a valid JSON object are flagged, with all parsed fields null.
    """
    other_columns = [name for name in df.columns if name != column]
    # The generator blocks predicate pushdown, which would make each filter re-parse the JSON.
    envelope = explode(array(parse_json_envelope(col(column).cast("string"), schema)))
    return (
        df.select(*other_columns, envelope.alias("_envelope"))
        .withColumn("_object", unwrap_json_envelope(col("_envelope")))
        .select(
            *other_columns, "_object.*", col("_object").isNull().alias("is_malformed")
        )
    )


def add_audit_columns(
    df: DataFrame, source_system: Column | str, at: Column | datetime | None = None
) -> DataFrame:
    """Add the audit columns: ingestion timestamp, source system and UTC ingestion date."""
    loaded_at = at if isinstance(at, Column) else lit(resolve_run_time(at))
    return df.withColumns(
        {
            "ingestion_timestamp": loaded_at,
            "source_system": lit(source_system),
            "ingestion_date": utc_date(loaded_at),
        }
    )


def drop_missing_keys(
    df: DataFrame, keys: Sequence[str], drop_blank: bool = False
) -> DataFrame:
    """Drop rows with a null key and, if `drop_blank` is set, those with an empty or blank key."""
    for key in keys:
        df = df.where(trim(key) != "" if drop_blank else col(key).isNotNull())
    return df


def normalize_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Uppercase and trim `columns`, defaulting to all string columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: normalize_text(name) for name in columns})


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by`; nulls sort lowest.

    The other columns break ties, so the result is independent of row order. Map-side aggregation
    reduces each key to one row per task before the shuffle, however skewed the key is.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `target`, replacing matched rows entirely and inserting new keys.

    A target row is retained if it is strictly greater in `version_columns`. Each side must have
    one row per key. Columns missing from one side are filled with nulls.

    The merge uses a single shuffle, range-partitioned on the first key instead of hash-partitioned,
    so the result is already clustered and can be written without a second full shuffle. Range
    boundaries are computed from that column alone, so full rows are read only once.
    """
    combined = target.withColumn("_is_source", lit(False)).unionByName(
        source.withColumn("_is_source", lit(True)), allowMissingColumns=True
    )
    bounds = _range_bounds(combined.select(keys[0]))
    partitioned = _with_range_id(combined, col(keys[0]), bounds).repartitionById(
        len(bounds) + 1, "_range"
    )
    latest = latest_per_key(
        partitioned, [*keys, "_range"], [*version_columns, "_is_source"]
    )
    return latest.drop("_range", "_is_source")


def upsert_unclustered(
    target: DataFrame,
    source: SizedDataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the same rows as `upsert`, unclustered. A small `source` avoids shuffling `target`."""
    aligned_target = target.unionByName(source.frame.limit(0), allowMissingColumns=True)
    key = struct(*keys)
    version = struct(lit(0), *version_columns)
    source_versions = source.select(key.alias("_key"), version.alias("_stamp"))
    keys_match = key == col("_key")
    is_target_newer = version > col("_stamp")
    retained = aligned_target.join(
        source_versions.for_join(), keys_match & ~is_target_newer, "left_anti"
    )
    # Each source row matches at most one target row, so the source's size bounds also apply here.
    stale_keys = aligned_target.join(
        source_versions.for_join(), keys_match & is_target_newer
    ).select("_key")
    stale_keys = SizedDataFrame(
        stale_keys, source_versions.rows, source_versions.size_bytes
    )
    upserts = source.frame.join(stale_keys.for_join(), keys_match, "left_anti")
    return retained.unionByName(upserts, allowMissingColumns=True)


def _range_bounds(keys_df: DataFrame) -> list:
    """Return ascending boundaries that split a single-column DataFrame into evenly sized ranges."""
    row_count, (min_rows, max_rows) = keys_df.count(), ROWS_PER_RANGE
    cores = keys_df.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        math.ceil(row_count / max_rows), min(cores, math.ceil(row_count / min_rows))
    )
    if num_ranges <= 1:
        return []
    is_sampled = (
        deterministic_uniform(keys_df.columns[0], "ranges")
        < num_ranges * _SAMPLES_PER_RANGE / row_count
    )
    sample = sorted(key for key, in keys_df.dropna().where(is_sampled).collect())
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


def _with_range_id(rows: DataFrame, key: Column, bounds: list) -> DataFrame:
    """Add `_range`, the number of ascending `bounds` that are <= `key`, using binary search.

    Each step is a projection, so Spark uses codegen; a higher-order fold would be interpreted.
    """
    rows = rows.withColumn("_range", lit(0))
    range_id = col("_range")
    bounds_array = lit(bounds)
    for bit in range(len(bounds).bit_length(), -1, -1):
        candidate_id = range_id + 2**bit
        next_id = when(
            key >= get(bounds_array, candidate_id - 1), candidate_id
        ).otherwise(range_id)
        rows = rows.withColumn("_range", next_id)
    return rows
