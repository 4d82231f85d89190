from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts, collect_as_map
from wardlake.llm.mixing import assign_round_robin_weights, plan_mix

SOURCES = ["hot"] * 8 + ["B", "a", "a", "é", "\U0001f600", "￿", "", None]
ROWS = [
    *(
        {"doc_id": i, "text": generate_text(i, i % 70), "source": SOURCES[i % 16]}
        for i in range(400)
    ),
    {"doc_id": 400, "text": "just three words", "source": "A"},
    {"doc_id": 401, "text": None, "source": "wordless"},
    *make_edge_case_rows(),
]


def size(row):
    return len((row["text"] or "").encode().split())


def sum_by_group(rows, group_col, value_fn):
    sums = Counter()
    for row in rows:
        sums[row[group_col]] += value_fn(row)
    return sums


def compute_expected_targets(sizes, weights):
    """Cap source targets at three epochs, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_source_allocations_match_capped_and_redistributed_targets(spark):
    docs = create_documents_df(spark, ROWS)
    sizes = sum_by_group(ROWS, "source", size)
    weights = dict(zip([*sorted(set(sizes) - {None}), None], [5, 2, 1] * len(sizes)))
    mix = plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)))
    allocations = collect_dicts(mix.allotment())
    targets = compute_expected_targets(sizes, weights)

    assert len(allocations) == len(ROWS)
    assert {row["source"]: row["source_size"] for row in allocations} == sizes
    assert {row["source"]: row["target"] for row in allocations} == pytest.approx(
        targets
    )
    words_by_source = sum_by_group(allocations, "source", lambda row: row["taken"])
    assert words_by_source == {
        source: int(target + 0.5) for source, target in targets.items()
    }
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in allocations)
    truncated = {
        (row["source"], row["doc_id"])
        for row in allocations
        if row["taken"] % max(row["size"], 1)
    }
    assert set(Counter(source for source, _ in truncated).values()) == {1}

    mixed_rows = collect_dicts(mix.rows())
    assert sum_by_group(mixed_rows, "doc_id", size) == sum_by_group(
        allocations, "doc_id", lambda row: row["taken"]
    )
    assert {row["epoch"] for row in mixed_rows} == {0, 1, 2}
    assert {row["dotted.name"] for row in mixed_rows} == {"extra"}


def test_mix_depends_on_seed_but_not_on_partitioning_or_row_order(
    spark, as_if_large, configure
):
    weights = spark.createDataFrame(
        [("hot", 1), (None, 1)], "source string, weight int"
    )
    baseline = collect_dicts(
        plan_mix(create_documents_df(spark, ROWS), weights, share=0.2).allotment()
    )
    configure("spark.sql.shuffle.partitions", "3")
    reversed_df = create_documents_df(spark, ROWS[::-1])
    assert_same_rows(
        collect_dicts(plan_mix(reversed_df, weights, share=0.2).allotment()), baseline
    )
    reseeded = collect_dicts(
        plan_mix(reversed_df, weights, share=0.2, seed=1).allotment()
    )
    assert {r["doc_id"] for r in reseeded if r["taken"]} != {
        r["doc_id"] for r in baseline if r["taken"]
    }
    assert {row["source"] for row in baseline if row["taken"]} == {"hot", None}


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = create_documents_df(spark, make_document_rows(["a b", "c", "d e f"]))
    mix = plan_mix(
        docs, assign_round_robin_weights(docs, [1, 4]), share=9, max_epochs=2
    )
    assert collect_as_map(mix.allotment(), "doc_id", "taken") == {0: 4, 1: 2, 2: 6}


def test_duplicate_rows_are_truncated_equally(spark):
    docs = create_documents_df(spark, make_document_rows([" a\tb  c d"]) * 2)
    mixed_df = plan_mix(docs, assign_round_robin_weights(docs, [1]), share=0.5).rows()
    assert [row["text"] for row in collect_dicts(mixed_df)] == [" a\tb", " a\tb"]
