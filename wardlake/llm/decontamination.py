"""Find benchmark passages in a corpus using a positional inverted index.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The index is
partitioned by document and sorted by term within each file, so building it does not shuffle
postings, and the postings of a high-frequency term are spread across all files.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.llm.documents import (
    document_key,
    lower_ascii,
    text_or_empty,
    exclude_documents,
)
from wardlake.operators.lookups import SizedDataFrame, join_lookup, checkpoint_with_size
from wardlake.sources.scratch import checkpoint, new_folder

WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10
# Target text size per sort task. The postings use roughly 15 times as much memory as the text.
SEGMENT_BYTES = 12 * 2**20
# Each slice rescans its partition, so above this limit a single repartition is used instead.
MAX_SLICES = 4

_POSTINGS = "term_id long, term string, doc long, position int"
# Sentinel term appended to every document. Its position equals the document's word count.
_END = ""


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index with one posting per word: `term`, `doc` and zero-based `position`.

    `doc` is the `document_key`. `term_id` is a hash of the term, used as the file sort key and for
    candidate lookup. Matches are verified against the actual terms.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> Self:
        """Write an index of `docs` to a new `path`, by default in the shared scratch directory."""
        path = path or new_folder(docs.sparkSession, "postings")
        texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
        postings = reduce(
            DataFrame.unionByName,
            map(_build_sorted_postings, _split_into_segments(texts)),
        )
        postings.write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index for reuse with other benchmarks."""
        return cls(spark.read.schema(_POSTINGS).parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count (`n_words`) of each `doc`."""
        is_end = (col("term_id") == xxhash64(lit(_END))) & (col("term") == _END)
        end_postings = self.postings.where(is_end)
        return end_postings.groupBy("doc").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def of_terms(self, terms: SizedDataFrame) -> DataFrame:
        """Return the postings for the given distinct `term_id`s, tolerating skewed terms."""
        term_lookup = terms.select("term_id", lit(True).alias("is_wanted"))
        if terms.is_small:
            return self.postings.join(term_lookup.for_join(), "term_id", "left_semi")
        return (
            join_lookup(self.postings, term_lookup, ["term_id"])
            .where("is_wanted")
            .drop("is_wanted")
        )


def find_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return each benchmark window match as `doc`, `start`, `length`, `item_ids` and `is_exact`.

    `benchmark` must have `item_id` and `text` columns. A window is `window` consecutive words of an
    item, or the whole item if it is shorter. Items without words produce no windows. `item_ids`
    lists the items containing the window, as strings. In a proximity (inexact) match, each word is
    within `slop` positions of its expected position relative to the window's rarest word.
    """
    if not 1 <= window <= 62 or slop < 0:
        raise ValueError("window must be from 1 to 62 words, and slop not negative")
    phrases = checkpoint_with_size(_extract_phrases(benchmark, window))
    phrase_terms = phrases.frame.select(
        "phrase", posexplode("terms").alias("offset", "term")
    )
    phrase_terms = checkpoint_with_size(
        phrase_terms.withColumn("term_id", xxhash64("term"))
    )
    terms = checkpoint_with_size(phrase_terms.frame.select("term_id").distinct())
    candidates = checkpoint(_find_candidate_matches(index, phrase_terms, terms, slop))

    # Postings for the more frequent terms are only needed for candidate documents.
    candidate_docs = checkpoint_with_size(candidates.select("doc").distinct())
    postings = index.of_terms(terms).join(candidate_docs.for_join(), "doc", "left_semi")
    expected_postings = (
        candidates.join(phrase_terms.for_join(), "phrase")
        .withColumn("shift", _shifts(slop))
        .withColumn("position", col("start") + col("offset") + col("shift"))
    )
    offset_bit = expr("shiftleft(1L, offset)")
    full_mask = expr("shiftleft(1L, length) - 1")
    windows = phrases.select("phrase", size("terms").alias("length"), "item_ids")
    return (
        expected_postings.join(postings, ["doc", "position", "term"])
        .groupBy("doc", "phrase", "start")
        .agg(
            bit_or(offset_bit).alias("near"),
            bit_or(when(col("shift") == 0, offset_bit).otherwise(0)).alias("exact"),
        )
        .join(windows.for_join(), "phrase")
        .where(col("near") == full_mask)
        .withColumn("is_exact", col("exact") == full_mask)
        .select("doc", "start", "length", "item_ids", "is_exact")
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `n_near` for each input row.

    `n_hit` counts the words covered by exact window matches, and `item_ids` lists the items they
    match, sorted as strings. `n_near` counts the inexact proximity matches.

    Null or empty text has no words, and long text is never truncated. Duplicate rows get the same
    result, and rows with a null ID get their own. Duplicate items are listed once. Items with a
    null ID count toward `n_hit` but are not listed. Other columns in either input are ignored.
    """
    index = PositionalIndex.build(docs)
    matches = checkpoint(find_matches(index, benchmark, window, slop))
    exact_matches = matches.where("is_exact")
    covered_positions = explode(sequence("start", col("start") + col("length") - 1))
    match_details = (
        exact_matches.select("doc", covered_positions.alias("hit"))
        .distinct()
        .unionByName(
            exact_matches.select("doc", explode("item_ids").alias("item")).distinct(),
            True,
        )
        .unionByName(
            matches.where("NOT is_exact").selectExpr("doc", "start AS near"), True
        )
    )
    match_stats = match_details.groupBy("doc").agg(
        count("hit").alias("n_hit"),
        sort_array(collect_list("item")).alias("item_ids"),
        count("near").alias("n_near"),
    )
    return (
        docs.select("doc_id", document_key().alias("doc"))
        .join(index.lengths(), "doc")
        .join(match_stats, "doc", "left")
        .withColumn("item_ids", coalesce("item_ids", array()))
        .fillna(0, ["n_hit", "n_near"])
        .drop("doc")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents for which `find_matches` finds a match, preserving all columns."""
    matches = find_matches(PositionalIndex.build(docs), benchmark, window, slop)
    return exclude_documents(docs, matches.select("doc").distinct())


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _split_into_segments(texts: DataFrame) -> list[DataFrame]:
    """Split `texts` into DataFrames with at most about `SEGMENT_BYTES` of text per partition."""
    partition_sizes = texts.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("text") + 1).alias("n")
    )
    max_bytes, total_bytes = partition_sizes.agg(F.max("n"), F.sum("n")).first()
    num_slices = math.ceil((max_bytes or 0) / SEGMENT_BYTES)
    if num_slices <= 1:
        return [texts]
    if num_slices > MAX_SLICES:
        return [texts.repartition(math.ceil(total_bytes / SEGMENT_BYTES))]
    slice_id = pmod(xxhash64("doc", "text"), lit(num_slices))
    return [texts.where(slice_id == i) for i in range(num_slices)]


def _build_sorted_postings(texts: DataFrame) -> DataFrame:
    words = posexplode(concat(_tokenize(col("text")), array(lit(_END))))
    return (
        texts.select("doc", words.alias("position", "word"))
        .select(lower_ascii(col("word")).alias("term"), "doc", "position")
        .sortWithinPartitions(xxhash64("term"))
        .select(xxhash64("term").alias("term_id"), "*")
    )


def _shifts(slop: int) -> Column:
    return explode(lit(list(range(-slop, slop + 1))))


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows with their `terms`, `item_ids` and a unique `phrase` ID."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        _tokenize(lower_ascii(text_or_empty())).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = explode(transform(starts, lambda start: F.slice("words", start, window)))
    return (
        items.where(size("words") > 0)
        .select("item_id", windows.alias("terms"))
        .groupBy("terms")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("phrase", monotonically_increasing_id())
    )


def _find_candidate_matches(
    index: PositionalIndex,
    phrase_terms: SizedDataFrame,
    terms: SizedDataFrame,
    slop: int,
) -> DataFrame:
    """Return each `doc`, `phrase` and `start` where the phrase's two rarest terms both match."""
    term_counts = index.of_terms(terms).groupBy("term_id").count()
    terms_by_count = sort_array(collect_list(struct("count", "offset", "term_id")))
    first = get("rarest", 0)
    second = coalesce(get("rarest", 1), get("rarest", 0))
    rarest_pairs = checkpoint_with_size(
        phrase_terms.frame.join(term_counts, "term_id", "left")
        .groupBy("phrase")
        .agg(terms_by_count.alias("rarest"))
        # A term missing from the corpus has a null count and sorts first. Its phrases cannot match.
        .where(first["count"].isNotNull())
        .select(
            "phrase",
            first["offset"].alias("offset"),
            first["term_id"].alias("first"),
            second["term_id"].alias("second"),
            (second["offset"] - first["offset"]).alias("gap"),
        )
    )
    # Overlapping windows usually share their rarest pair. Deduplicate to join its postings once.
    pair_keys = ["first", "second", "gap"]
    distinct_pairs = checkpoint_with_size(
        rarest_pairs.frame.select(*pair_keys).distinct()
    )
    anchor_postings = index.postings.selectExpr(
        "term_id AS first", "doc", "position AS anchor"
    )
    second_postings = index.of_terms(
        checkpoint_with_size(
            distinct_pairs.frame.selectExpr("second AS term_id").distinct()
        )
    )
    second_postings = second_postings.selectExpr("term_id AS second", "doc", "position")
    return (
        anchor_postings.join(distinct_pairs.for_join(), "first")
        .withColumn("shift", _shifts(slop))
        .withColumn("position", col("anchor") + col("gap") + col("shift"))
        .join(second_postings, ["doc", "position", "second"], "left_semi")
        .join(rarest_pairs.for_join(), pair_keys)
        .select("doc", "phrase", (col("anchor") - col("offset")).alias("start"))
        .distinct()
    )
