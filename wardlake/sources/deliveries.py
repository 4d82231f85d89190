"""Discover the deliveries at a source path and list them and their part files as DataFrames.

A delivery is a single file, or a directory of part files from one source system export.
A landing directory contains multiple deliveries. If it has a JSON Lines file named `MANIFEST`
(with schema `MANIFEST_ENTRY`), exactly the deliveries listed in that file are returned.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    split,
    transform,
    when,
)

from wardlake.functions.times import resolve_run_time
from wardlake.operators.ranking import add_running_totals
from wardlake.schemas import LONG, TEXT, TIMESTAMP, record
from wardlake.sources.files import (
    HadoopFileSystems,
    base_name,
    is_hidden,
    join,
    literal,
    parent,
)
from wardlake.sources.frames import create_dataframe
from wardlake.sources.readers import ROWS_PER_TASK, parse_csv, parse_json

PARSERS = {"csv": parse_csv, "json": parse_json}

MANIFEST = "MANIFEST"
# Only file_id and file_name are required. stored_as is the delivery's name in the landing
# directory, if that differs from the original file_name.
MANIFEST_ENTRY = record(
    file_id=LONG,
    file_name=TEXT,
    stored_as=TEXT,
    source_system=TEXT,
    received_at=TIMESTAMP,
)

# Limits the number of paths passed to a Spark reader, which bounds the query plan size.
DELIVERIES_PER_READ = 20_000


def find_deliveries(
    spark: SparkSession,
    source_path: str,
    source_system: str,
    at: datetime | None = None,
) -> DataFrame:
    """List the deliveries at `source_path`, which is a single delivery or a landing directory.

    Each row has `file_id`, `file_name`, `path`, `source_system`, `received_at` and `file_format`.
    `source_system` and `at` are defaults that a manifest can override. An unsupported file raises
    an error if passed directly; inside a directory it is listed with a null format.
    """
    fs = HadoopFileSystems(spark)
    if not fs.exists(source_path):
        raise FileNotFoundError(f"nothing was delivered at {source_path}")
    folder = fs.qualified(source_path)
    if folder.lower().endswith(tuple(f".{ext}" for ext in PARSERS)):
        folder, manifest = parent(folder), _build_manifest_from_paths(spark, [folder])
    elif not fs.is_folder(folder):
        raise ValueError(f"{source_path} is neither a .csv nor a .json file")
    elif fs.exists(join(folder, MANIFEST)):
        manifest = _read_manifest(spark, folder)
    else:
        manifest = _build_manifest_from_paths(spark, fs.children(folder))
    formats = (when(lower("file_name").endswith(f".{ext}"), ext) for ext in PARSERS)
    return manifest.select(
        "file_id",
        "file_name",
        concat(lit(join(folder, "")), coalesce("stored_as", "file_name")).alias("path"),
        coalesce("source_system", lit(source_system)).alias("source_system"),
        coalesce("received_at", lit(resolve_run_time(at))).alias("received_at"),
        coalesce(*formats).alias("file_format"),
    )


def _build_manifest_from_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    entries = (
        {"file_id": i, "file_name": base_name(path)} for i, path in enumerate(paths, 1)
    )
    return create_dataframe(spark, entries, MANIFEST_ENTRY)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.json(
        literal(join(folder, MANIFEST)), MANIFEST_ENTRY, mode="FAILFAST"
    )
    name = coalesce("stored_as", "file_name")
    valid_name = when(~name.rlike(r"(\A|/)\.{0,2}(/|\z)"), name)
    counts = manifest.agg(
        count("*"), count_distinct("file_id"), count_distinct(valid_name)
    )
    if len(set(counts.first())) > 1:
        raise ValueError(
            f"each entry of the manifest needs its own file_id and file in {folder}"
        )
    return manifest


def iter_path_batches(deliveries: DataFrame) -> Iterator[dict[str, list[str]]]:
    """Yield bounded batches of supported delivery paths in `file_id` order, grouped by format."""
    supported = deliveries.dropna(subset="file_format").orderBy("file_id")
    rows = supported.select("file_format", "path").toLocalIterator()
    for batch in batched(rows, DELIVERIES_PER_READ):
        paths_by_format = {}
        for file_format, path in batch:
            if is_hidden(path):
                raise ValueError(
                    f"Spark can't read names that start with '.' or '_': {path}"
                )
            paths_by_format.setdefault(file_format, []).append(path)
        yield paths_by_format


def list_part_files(deliveries: DataFrame, paths: Sequence[str]) -> DataFrame:
    """List each non-empty `_file` under `paths` with its delivery's ID, source and received time.

    Each file is assigned a range from `_start` to `_stop` that is large enough for its line
    positions. The ranges are contiguous from 0, ordered by `file_id` and then by file path.
    """
    reader = deliveries.sparkSession.read.option("recursiveFileLookup", True)
    segments = split("path", "/")
    prefixes = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    listing = reader.load([*map(literal, paths)], "binaryFile").select(
        col("_metadata.file_path").alias("_file"),
        (col("length") + ROWS_PER_TASK).alias("room"),
        explode(prefixes).alias("path"),
    )
    part_files = listing.join(deliveries, "path")
    return add_running_totals(
        part_files, [], ["file_id", "_file"], col("room")
    ).selectExpr(
        "_file",
        "file_id",
        "source_system",
        "received_at",
        "weight_before AS _start",
        "weight_before + room AS _stop",
    )
