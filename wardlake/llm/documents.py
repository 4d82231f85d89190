"""Column expressions and row filters shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from wardlake.operators.lookups import checkpoint_with_size

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a numeric document key: `doc_id`, or a hash of the text if the ID is null."""
    return coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def seeded_hash(key: Column, seed: int) -> Column:
    """Return a deterministic pseudorandom 64-bit hash. Distinct 64-bit keys never collide."""
    return xxhash64(lit(seed), key)


def bottom_k_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct rows with the smallest `draw`, in ascending order.

    A plain top-k would collect `sample_size` rows from every task. Since `draw` is uniform, a
    map-side filter first reduces the input to about twice the sample size. The result may be
    smaller than requested if the input has many duplicates.
    """
    fraction = min(1.0, (2 * sample_size + 100) / max(df.count(), 1))
    candidates = df.where(col("draw") <= int(fraction * 2**64) - 2**63 - 1)
    return candidates.distinct().orderBy("draw").limit(sample_size)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower` because `translate` is slow."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with the single-column `keys` on `document_key`, preserving all columns."""
    excluded_keys = checkpoint_with_size(keys.toDF("unwanted")).for_join()
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        excluded_keys, col("key") == col("unwanted"), "left_anti"
    ).select("row.*")
