"""Turn raw documents into a training corpus: select, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the dataset directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.mixing import assign_round_robin_weights, plan_mix
from wardlake.llm.quality import (
    fit_quality_model,
    ratings_from_labels,
    select_documents,
)
from wardlake.llm.queries import SHARDS, SOURCE_WEIGHTS, load
from wardlake.llm.sharding import assign_shards, write_shards
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.session import build_session
from wardlake.sources.scratch import store


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be low quality or toxic. Keep all if there are no labels."""
    ratings = ratings_from_labels(load(spark, sf_dir, "labels"))
    return select_documents(docs, fit_quality_model(docs, ratings))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Nulls and texts with no words form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count.

    Repeated documents keep their ID, and texts with no words are dropped. One text per source may
    be truncated, so `n_chars` is recomputed.
    """
    packed_df = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    mixed_df = plan_mix(
        packed_df, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).rows()
    row_struct = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return mixed_df.select(row_struct.alias("row")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates and nulls, a `slot` in equal-sized shards."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", select_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result in shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.data_dir), args.output)
