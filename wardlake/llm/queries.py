"""Run each corpus operator with its production settings on the full tables of a dataset.

A dataset is a directory with a `<table>.parquet` for each of these tables:

- `documents`: `doc_id`, `text` and `source`;
- `labels`: `doc_id` and 0/1 `quality` and `toxic` labels, for a subset of the documents;
- `benchmark`: the `item_id` and `text` of each test item;
- `embeddings`: `vec_id` and `embedding`.

The results are compact reports for comparing runs, with counts and digests instead of full texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    sha2,
    size,
    transform,
)

from wardlake.llm.decontamination import measure_contamination
from wardlake.llm.documents import text_or_empty
from wardlake.llm.language_model import train_language_model
from wardlake.llm.mixing import assign_round_robin_weights, plan_mix
from wardlake.llm.neighbours import KdIndex, quantize
from wardlake.llm.personal_data import CORE_KINDS, find_personal_data
from wardlake.llm.quality import fit_quality_model, grade_documents, ratings_from_labels
from wardlake.llm.repeats import remove_repeats
from wardlake.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    fit_tagger,
    generate_weak_examples,
)
from wardlake.llm.sharding import assign_shards
from wardlake.llm.simhash import near_duplicates
from wardlake.sources.datasets import table_path
from wardlake.sources.scratch import checkpoint

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
FLAG_WORDS = 51


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of a dataset with its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII, such as emails, IPs, card numbers and phone numbers."""
    return _build_span_report(
        find_personal_data(load(spark, data_dir, "documents")), CORE_KINDS
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's credentials, using a tagger trained on the same corpus."""
    docs = load(spark, data_dir, "documents")
    return _build_span_report(
        find_secrets(docs, fit_tagger(generate_weak_examples(docs))), PATTERN_KINDS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every 50th `vec_id`, excluding self."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return KdIndex.build(vectors).search(vectors.where(col("vec_id") % 50 == 0), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split."""
    docs = load(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    scores = train_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 400-byte substrings that occur more than once.

    `n_flagged` counts its bytes in repeated passages of over 50 words, whether removed or not.
    """
    span_sizes = transform("flagged", lambda span: span["end"] - span["start"])
    return remove_repeats(
        load(spark, data_dir, "documents"), flag_words=FLAG_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        aggregate(span_sizes, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_flagged"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words allocated from each document when mixing sources by `SOURCE_WEIGHTS`."""
    docs = load(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).allotment()


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance documents by row count over `SHARDS` shards; identical texts share a `home_shard`."""
    digests = load(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        md5(text_or_empty()).alias("text"),
    )
    return assign_shards(checkpoint(digests), SHARDS, key="text").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by word 10-grams from the benchmark."""
    docs, benchmark = (
        load(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark, slop=1).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents with a model trained on the labelled subset, and flag which to keep."""
    docs, labels = (load(spark, data_dir, table) for table in ("documents", "labels"))
    return grade_documents(docs, fit_quality_model(docs, ratings_from_labels(labels)))


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return a span count for each of `kinds`, a digest of those spans, and a list of all spans."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
