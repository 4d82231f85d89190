from statistics import mean

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import collect_dicts, collect_as_map, get_shared_dataset_path
from wardlake.llm.kernels.ordinal import SparseRows, fit_ordinal
from wardlake.llm.quality import (
    GOOD,
    JUNK,
    OFFENSIVE,
    fit_quality_model,
    grade_documents,
    ratings_from_labels,
    select_documents,
)
from wardlake.llm.queries import load


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(10)
    num_samples = 20_000
    features = rng.normal(size=(num_samples, 2))
    grades = np.digitize(
        features @ [2, -1] + rng.logistic(size=num_samples), [-2, 0.5, 1, 3]
    )
    sparse_rows = SparseRows(
        2 * np.arange(num_samples + 1), np.tile([0, 1], num_samples), features.ravel()
    )
    weights, thresholds = fit_ordinal(
        sparse_rows, grades, levels=5, width=2, penalty=0.1, iterations=80
    )
    assert weights == pytest.approx([2, -1], abs=0.1)
    assert thresholds == pytest.approx([-2, 0.5, 1, 3], abs=0.1)


def test_model_predicts_held_out_grades_and_keeps_good_documents(spark):
    docs_df, labels_df = (
        load(spark, get_shared_dataset_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings_df = ratings_from_labels(labels_df)
    model = fit_quality_model(docs_df, ratings_df.where("doc_id % 3 > 0"))
    graded_rows = collect_dicts(
        grade_documents(docs_df, model).join(
            ratings_df.where("doc_id % 3 = 0"), "doc_id"
        )
    )

    def mean_for_grade(column, grade):
        return mean(row[column] for row in graded_rows if row["grade"] == grade)

    assert mean_for_grade("keep", GOOD) > 0.99
    assert (
        mean_for_grade("keep", OFFENSIVE) < 0.02 and mean_for_grade("keep", JUNK) < 0.03
    )
    assert [
        mean_for_grade("expected_grade", grade) for grade in range(3)
    ] == pytest.approx([0, 1, 2], abs=0.25)


def test_toxic_words_lower_grade_but_one_does_not_reject_long_text(spark):
    # The toxic word ("zork") and the junk texts are synthetic test data.
    def make_text(doc_id, grade):
        toxic_words = " zork" * (2 + doc_id % 5) * (grade == OFFENSIVE)
        return (
            generate_text(doc_id, 100 + doc_id).replace(
                " ", "$$$ " if grade == JUNK else " "
            )
            + toxic_words
        )

    ratings = [(doc_id, min(doc_id % 5, GOOD)) for doc_id in range(200)]
    docs_df = create_documents_df(
        spark, make_document_rows([make_text(*rating) for rating in ratings])
    )
    model = fit_quality_model(
        docs_df, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    held_out_texts = [
        generate_text(500, 200) + " zork" * count for count in (0, 3, 6, 20)
    ]
    graded_df = grade_documents(
        create_documents_df(
            spark,
            make_document_rows([*held_out_texts, f"{generate_text(7, 5000)} zork"]),
        ),
        model,
    )
    rows = collect_dicts(graded_df.orderBy("doc_id"))
    grades = [row["expected_grade"] for row in rows[:4]]
    assert grades == sorted(grades, reverse=True)
    assert [row["keep"] for row in rows] == [True, False, False, False, True]


def test_handles_edge_case_rows_and_invalid_ratings(spark):
    texts = [
        generate_text(doc_id, 40).replace(" ", " " if doc_id % 2 else "$$$ ")
        for doc_id in range(60)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *make_document_rows(texts),
            *make_document_rows(texts[:2]),
            *make_edge_case_rows(),
        ],
    )
    ratings = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    ratings_df = spark.createDataFrame(ratings, "doc_id long, grade int")
    model = fit_quality_model(docs_df, ratings_df, levels=2)
    graded_rows = collect_dicts(grade_documents(docs_df, model))
    keep_by_id = {row["doc_id"]: row["keep"] for row in graded_rows}
    assert len(graded_rows) == docs_df.count()
    assert [keep_by_id[doc_id] for doc_id in range(60)] == [False, True] * 30
    assert [keep_by_id[10**12 + offset] for offset in (0, 1, 2, 6)] == [
        False,
        False,
        False,
        True,
    ]
    selected_df = select_documents(docs_df, model)
    assert selected_df.dtypes == docs_df.dtypes and selected_df.count() == sum(
        row["keep"] for row in graded_rows
    )


def test_empty_ratings_default_to_highest_grade(spark):
    docs_df = create_documents_df(spark, make_document_rows(["$$$", "fine"]))
    model = fit_quality_model(docs_df, ratings_from_labels(table(spark, "labels", [])))
    assert collect_as_map(
        grade_documents(docs_df, model), "doc_id", "expected_grade"
    ) == {0: 2, 1: 2}


def test_only_unambiguous_labels_map_to_grades(spark):
    label_pairs = [
        (0, 0),
        (0, 1),
        (0, None),
        (1, 1),
        (1, 0),
        (1, None),
        (None, 0),
        (None, 1),
    ]
    labels = [
        {"doc_id": doc_id, "quality": quality, "toxic": toxic}
        for doc_id, (quality, toxic) in enumerate(label_pairs)
    ]
    grades = collect_as_map(
        ratings_from_labels(table(spark, "labels", labels)), "doc_id", "grade"
    )
    expected = [JUNK, OFFENSIVE, JUNK, OFFENSIVE, GOOD, None, None, OFFENSIVE]
    assert grades == dict(enumerate(expected))
