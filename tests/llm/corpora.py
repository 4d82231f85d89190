"""Small synthetic corpora for the tests."""

from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import write_parquet
from wardlake.sources.frames import create_dataframe

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key id row doc size draw point arc before _cell count score spans shard slot epoch term "
    "fingerprint word words position tails grade unwanted stays weight dotted.name"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi né su ta ri ße on ul"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document_rows(texts: list[str | None], first_id: int = 0) -> list[dict]:
    indexed_texts = enumerate(texts, first_id)
    return [
        {"doc_id": doc_id, "text": text, "source": f"s{doc_id % 3}"}
        for doc_id, text in indexed_texts
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows with nulls in each column, blank or very long texts, and duplicate texts and rows."""
    texts = [
        None,
        "",
        " \t\r\n",
        "É",
        "one TWO",
        "a b\x1cc \U0001f600 İK \x00",
        generate_text(-1, 9000),
    ]
    duplicate_row = {"doc_id": -7, "text": generate_text(9001, 120), "source": "s0"}
    return [
        *make_document_rows(
            [*texts, generate_text(9002, 90), generate_text(9002, 90)], first_id=10**12
        ),
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": generate_text(9003, 100), "source": None},
        {"doc_id": None, "text": generate_text(9004, 110), "source": "s1"},
        {"doc_id": None, "text": None, "source": None},
    ]


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_dataframe(
        spark, rows, StructType.fromDDL(TABLE_SCHEMAS[table_name])
    ).repartition(3)
    return df.select(
        "*", *(lit("extra").alias(column) for column in CONFLICTING_COLUMNS)
    )


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, "documents", rows)


def write_corpus_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a corpus dataset as Parquet. Omitted tables are written with no rows."""
    for name, ddl in TABLE_SCHEMAS.items():
        write_parquet(
            folder / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(ddl)
        )
    return str(folder)
