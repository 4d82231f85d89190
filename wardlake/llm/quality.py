"""Grade and filter documents by quality, using ordinal regression on hashed text features.

A single weight vector scores each text, and ordered thresholds map the score to grades. The model
predicts a distribution over grades: its mean is used for ranking and its upper tail for filtering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, broadcast, col, lit, size, when

from wardlake.llm.documents import (
    seeded_hash,
    select_id_and_text,
    bottom_k_sample,
    text_or_empty,
)
from wardlake.llm.kernels.batches import Texts, make_list_array, split_text_batches
from wardlake.llm.kernels.ordinal import SparseRows, fit_ordinal, tail_probabilities
from wardlake.llm.kernels.shapes import Shapes, hash_features

# Each additional toxic term lowers a text's score, so OFFENSIVE must be the lowest grade.
OFFENSIVE, JUNK, GOOD = range(3)

# Byte lengths of the prefixes used as stems, so the model generalizes to related word forms.
_STEM_LENGTHS = (4, 6)
# BM25-style saturation: a word reaches half its maximum value at a term frequency of
# _HALF_COUNT + _HALF_SHARE * the text's token count.
_HALF_COUNT, _HALF_SHARE = 0.3, 0.005
_FORM_BITS, _WORD_BITS = 14, 20
NUM_FEATURES = 2**_FORM_BITS + 2**_WORD_BITS


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model with hashed feature weights and ascending grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, spark: SparkSession, text: Column) -> Column:
        """Return a text's tail probabilities: P(grade >= 1), P(grade >= 2) and so on."""
        weights = spark.sparkContext.broadcast(self.weights)
        thresholds = self.thresholds

        @arrow_udf("array<double>")
        def predict_tail_probs(texts: pa.Array) -> pa.Array:
            chunks = [np.empty(0)]
            for batch in split_text_batches([pa.record_batch([texts], ["text"])]):
                features = _extract_features(batch["text"])
                tail_probs = tail_probabilities(
                    features.times(weights.value), thresholds
                )
                tail_probs[np.diff(features.offsets) == 0] = 0
                chunks.append(tail_probs.ravel())
            return make_list_array(
                np.arange(len(texts) + 1) * len(thresholds), np.concatenate(chunks)
            )

        return predict_tail_probs(text)

    def tail_index(self, min_grade: int | None) -> int:
        """Return the index of P(grade >= `min_grade`) in `tails`; None means the top grade."""
        max_grade = len(self.thresholds)
        if min_grade is not None and not 1 <= min_grade <= max_grade:
            raise ValueError(
                f"min_grade must be from 1 to {max_grade}, not {min_grade}"
            )
        return (min_grade or max_grade) - 1


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map binary `quality` and `toxic` labels to a `grade`: `OFFENSIVE`, `JUNK` or `GOOD`.

    A toxic or low-quality label determines the grade even if the other label is missing. Otherwise
    a missing label yields null.
    """
    quality, toxic = col("quality"), col("toxic")
    failing_grade = when(toxic == 1, OFFENSIVE).when(quality == 0, JUNK)
    grade = failing_grade.when((quality == 1) & (toxic == 0), GOOD)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    levels: int = 3,
    max_rows: int = 8000,
    max_entries: int = 3_000_000,
    penalty: float = 0.1,
    iterations: int = 80,
    seed: int = 42,
) -> QualityModel:
    """Fit a model to `ratings`, which map each `doc_id` to a `grade` from 0 to `levels - 1`.

    Training uses a random sample of untruncated rated documents, capped at `max_rows` rows and
    `max_entries` non-zero features in total. Ratings without a document or a valid grade are
    ignored, and a document with several ratings gets the lowest. With no ratings there is no basis
    for rejecting a text, so all non-blank texts get the top grade.
    """
    texts = select_id_and_text(docs)
    rated = (
        ratings.where(col("grade").isin(*range(levels)))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", seeded_hash(col("doc_id"), seed))
    )
    sampled_docs = texts.join(broadcast(bottom_k_sample(rated, max_rows)), "doc_id")
    examples = sampled_docs.mapInArrow(
        _featurize_batches,
        "draw long, grade int, columns array<int>, values array<float>",
    ).dropDuplicates(["draw"])
    within_budget = F.sum(size("columns")).over(Window.orderBy("draw")) <= max_entries
    sample = examples.withColumn("fits", within_budget).where("fits").toArrow()
    if not len(sample):
        return QualityModel(np.zeros(NUM_FEATURES), np.full(levels - 1, -np.inf))

    columns = sample["columns"].combine_chunks()
    values = sample["values"].combine_chunks()
    features = SparseRows(
        columns.offsets.to_numpy(),
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    grades = sample["grade"].to_numpy()
    return QualityModel(
        *fit_ordinal(features, grades, levels, NUM_FEATURES, penalty, iterations)
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `expected_grade`, `tail_probability` and `keep` flag.

    `tail_probability` is P(grade >= `min_grade`), where `min_grade` defaults to the top grade.
    `keep` is true if it is at least `min_probability`. A null, empty or blank text has grade 0.
    Rows are graded independently on their full text, without a shuffle, so identical texts score
    the same and duplicate rows and null ids are preserved. Other columns are ignored.
    """
    graded = docs.select(
        "doc_id", model.tails(docs.sparkSession, text_or_empty()).alias("tails")
    )
    tail_prob = col("tails")[model.tail_index(min_grade)]
    return graded.select(
        "doc_id",
        aggregate("tails", lit(0.0), lambda acc, x: acc + x).alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("keep"),
    )


def select_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that `grade_documents` would keep, preserving all columns."""
    tail_prob = model.tails(docs.sparkSession, text_or_empty())[
        model.tail_index(min_grade)
    ]
    return docs.where(tail_prob >= min_probability)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Compute saturated word and stem counts, and square-root relative frequencies of token shapes.

    A word that occurs once in a long text therefore weighs less than a recurring one. The shape
    features occupy the lowest columns and encode a token's shape, the next token's shape, and
    whether the token repeats a recent word.
    """
    shapes = Shapes.of(Texts.of(texts))
    words = shapes.words()
    outlines = shapes.outlines
    neighbour = shapes.neighbour
    repeats = (words == neighbour(words, -1), words == neighbour(words, -2))
    families = (
        (outlines, *repeats),
        (shapes.traits, neighbour(outlines, 1)),
        (np.logical_or(*repeats),),
    )
    shape_columns = (
        hash_features(*family, _FORM_BITS) for family in enumerate(families)
    )
    flat_indices = [shapes.owners * NUM_FEATURES + columns for columns in shape_columns]
    for family, (row_ids, hashes) in enumerate(
        [(shapes.owners, words), *map(shapes.stems, _STEM_LENGTHS)]
    ):
        columns = 2**_FORM_BITS + hash_features(family, (hashes,), _WORD_BITS)
        flat_indices.append(row_ids * NUM_FEATURES + columns)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, NUM_FEATURES)
    lengths = np.diff(shapes.tokens.offsets)[rows]
    saturated = counts / (counts + _HALF_COUNT + _HALF_SHARE * lengths)
    values = np.where(columns < 2**_FORM_BITS, np.sqrt(counts / lengths), saturated)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(offsets, columns, values.astype(np.float32))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        features = _extract_features(batch["text"])
        yield (
            batch.select(["draw", "grade"])
            .append_column(
                "columns",
                make_list_array(features.offsets, features.columns.astype(np.int32)),
            )
            .append_column("values", make_list_array(features.offsets, features.values))
        )
