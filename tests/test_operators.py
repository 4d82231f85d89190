"""Tests for the generic operators, using worked examples and brute-force reference implementations."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, desc, lit

from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_as_map,
    compute_pairwise_auc,
    get_physical_plan,
    parse_utc,
)
from wardlake.operators.checks import Between, InSet, NotNull, failed_columns, validate
from wardlake.operators.distributions import exact_quantiles, histogram
from wardlake.operators.graphs import build_stages, shortest_paths
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.operators.outliers import (
    anomaly_count,
    find_sigma_clipped_anomalies,
    add_zscore_flags,
)
from wardlake.operators.ranking import area_under_roc, add_running_totals
from wardlake.operators.records import (
    latest_per_key,
    normalize_strings,
    upsert_unclustered,
    drop_missing_keys,
    upsert,
)
from wardlake.operators.series import event_gaps, detect_volume_drift
from wardlake.schemas import DATE, DOUBLE, INT, TEXT, TIMESTAMP, record
from wardlake.sources.frames import create_dataframe

ROW_SCHEMA = record(key=TEXT, time=INT, value=DOUBLE)
EDGE_SCHEMA = record(source=TEXT, target=TEXT)

few_examples = settings(max_examples=8, deadline=None, database=None)
table_strategy = st.dictionaries(
    st.sampled_from(["", "a", "A", "b", "c"]),
    st.tuples(st.integers(0, 2), st.none() | st.floats(-9, 9)),
)


def create_rows_df(spark, *tuples):
    return create_dataframe(
        spark, (dict(zip(ROW_SCHEMA.names, row)) for row in tuples), ROW_SCHEMA
    )


def create_values_df(spark, values):
    return create_rows_df(spark, *(("k", i, value) for i, value in enumerate(values)))


def test_blank_keys_are_kept_unless_drop_blank_is_set(spark):
    df = create_rows_df(spark, (None,), ("  ",), (" a ",))
    cleaned_df = normalize_strings(drop_missing_keys(df, ["key"]))
    assert [row.key for row in cleaned_df.collect()] == ["", "A"]
    assert drop_missing_keys(df, ["key"], drop_blank=True).count() == 1


def test_latest_per_key_returns_whole_row_regardless_of_input_order(spark):
    rows = [
        ("a", 1, 5.0),
        ("a", 2, None),
        ("a", None, 9.0),
        ("b", 1, 1.0),
        ("b", 1, 2.0),
    ]
    for ordered_rows in (rows, rows[::-1]):
        latest_df = latest_per_key(
            create_rows_df(spark, *ordered_rows), ["key"], ["time"]
        )
        assert collect_as_map(latest_df, "key", "value") == {"a": None, "b": 2.0}


@few_examples
@given(table_strategy, table_strategy, st.booleans())
def test_upsert_matches_dict_update_and_is_idempotent(spark, target, source, by_time):
    def to_df(table):
        return create_rows_df(spark, *((key, *fields) for key, fields in table.items()))

    stale_keys = {
        key
        for key in source.keys() & target
        if by_time and target[key][0] > source[key][0]
    }
    expected = collect_dicts(
        to_df(target | {key: source[key] for key in source.keys() - stale_keys})
    )
    merged_df = to_df(target)
    for _ in range(2):
        merged_df = upsert(
            merged_df, to_df(source), ["key"], ["time"] if by_time else []
        )
        assert_same_rows(collect_dicts(merged_df), expected)
    unclustered_df = upsert_unclustered(
        to_df(target),
        checkpoint_with_size(to_df(source)),
        ["key"],
        ["time"] if by_time else [],
    )
    assert_same_rows(collect_dicts(unclustered_df), expected)


@pytest.mark.parametrize("values", [[], [None, math.nan], [5.0], [0.1] * 49])
def test_zscore_is_null_when_variance_is_zero_or_undefined(spark, values):
    flagged_df = add_zscore_flags(create_values_df(spark, values), "value")
    scores = [(row.value_zscore, row.value_is_anomaly) for row in flagged_df.collect()]
    assert scores == [(None, False)] * len(values)


def test_zscores_ignore_scale_shift_and_nan(spark):
    values = [*map(float, range(30)), 500.0, math.nan, math.inf]
    original_df = add_zscore_flags(create_values_df(spark, values), "value")
    rescaled_df = add_zscore_flags(
        create_values_df(spark, [4 * value + 1e9 for value in values]), "value"
    )
    assert anomaly_count(original_df, "value") == 1
    assert_same_rows(
        collect_dicts(original_df.drop("value")),
        collect_dicts(rescaled_df.drop("value")),
    )


@pytest.mark.parametrize(
    ("offset", "extremes"), [(0, []), (0, [1e18, -1e12]), (1e9, [0.0])]
)
def test_sigma_clipping_matches_reference_implementation(spark, offset, extremes):
    rng = Random(1)
    values = [
        offset + round(rng.lognormvariate(3, 1.2)) + 0.5 for _ in range(400)
    ] + extremes
    remaining, expected = dict(enumerate(values)), []
    for round_no in range(1, len(values)):
        mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        outlier_indexes = [
            i for i, value in remaining.items() if abs(value - mean) > 3 * stddev
        ]
        if not outlier_indexes:
            break
        expected += [
            (i, round_no, (remaining.pop(i) - mean) / stddev) for i in outlier_indexes
        ]
    actual = find_sigma_clipped_anomalies(
        create_values_df(spark, values), "value"
    ).orderBy("time")
    actual = actual.select("time", "round_no", "value_zscore").collect()
    assert max(round_no for _, round_no, _ in expected) > 3
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-7)


def create_daily_df(spark, counts):
    days = [
        date(2025, 1, 1) + timedelta(i) for i, n in enumerate(counts) for _ in range(n)
    ]
    return create_dataframe(spark, ({"day": day} for day in days), record(day=DATE))


@pytest.mark.parametrize(
    ("counts", "last_drifts"),
    [
        ([10, 10, 10, 100], False),
        ([10, 12, 11, 100], True),
        ([10, 12, 11, 13], False),
        ([10, 12, 11, 9], False),
        ([10, 12, 11, 8], True),
        ([10, 90], False),
    ],
)
def test_volume_drift_requires_more_than_two_standard_deviations(
    spark, counts, last_drifts
):
    flags = (
        detect_volume_drift(create_daily_df(spark, counts), "day")
        .orderBy("day")
        .collect()
    )
    assert [row.is_drift for row in flags] == [False] * (len(counts) - 1) + [
        last_drifts
    ]


def test_missing_day_is_flagged_only_with_fill_gaps(spark):
    daily_df = create_daily_df(spark, [10, 12, 11, 0, 11])
    assert detect_volume_drift(daily_df, "day").where("is_drift").count() == 0
    drift_df = detect_volume_drift(daily_df, "day", fill_gaps=True).where("is_drift")
    assert collect_as_map(drift_df, "day", "record_count") == {date(2025, 1, 4): 0}


def test_event_gaps_are_detected_within_and_across_minutes(spark):
    event_times = [
        "08:00:00",
        "08:00:00",
        "08:00:45",
        "08:00:50",
        "08:01:26",
        "11:01:26",
    ]
    events = ({"at": parse_utc(f"2025-01-01T{time}")} for time in event_times)
    gaps = event_gaps(
        create_dataframe(spark, events, record(at=TIMESTAMP)), "at", [], 0.01
    ).first()
    assert (gaps.event_count, gaps.longest_gap_hours, gaps.late_gaps) == (5, 3.0, 2)


def test_histogram_edges(spark):
    def get_bin_counts(values):
        return collect_as_map(
            histogram(create_values_df(spark, values), "value"), "bin_no", "value_count"
        )

    assert get_bin_counts([0.0, 1.0, 10.0, None]) == {1: 1, 4: 1, 30: 1}
    assert get_bin_counts([7.0, 7.0]) == {1: 2}


def test_value_checks_allow_nulls_and_reject_nan(spark):
    df = create_rows_df(
        spark, ("a", 0, 0.0), ("A", 1, 120.0), (None, 2, math.nan), ("a", 3, None)
    )
    checks = [InSet("key", ("a",)), Between("value", 0, 120), NotNull("value")]
    assert [row.violations for row in validate(df, checks).collect()] == [1, 1, 1]
    failures = collect_as_map(
        df.withColumn("failed", failed_columns(checks)), "time", "failed"
    )
    assert failures == {0: "", 1: "key", 2: "value", 3: "value"}


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows where most share one hot key and about a third share one value."""
    rng = Random(2)
    keys = rng.choices(["hot", None, "rare"], [30, 8, 1], k=900) + ["single"]
    return [
        (key, rng.randrange(2), rng.choice([0.5, rng.random(), rng.randrange(9) / 8]))
        for key in keys
    ]


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_continue_across_partitions(spark):
    df = spark.range(2000).withColumn("half", col("id") % 2)
    ranked_df = add_running_totals(df, ["half"], [desc("id")], lit(1))
    assert collect_as_map(ranked_df, "id", "weight_before") == {
        i: (1999 - i) // 2 for i in range(2000)
    }
    assert set(collect_as_map(ranked_df, "id", "group_weight").values()) == {1000}


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_match_numpy(spark, skewed):
    probabilities = {"least": 0.0, "third": 1 / 3, "p99": 0.99, "most": 1.0}
    groups = exact_quantiles(
        create_rows_df(spark, *skewed), "value", ["key"], probabilities
    ).collect()
    assert len(groups) == 4
    for group in groups:
        values = [value for key, _, value in skewed if key == group.key]
        expected = np.quantile(values, list(probabilities.values()))
        np.testing.assert_allclose([group[name] for name in probabilities], expected)


@pytest.mark.usefixtures("as_if_large")
def test_auc_matches_pairwise_reference(spark, skewed):
    df = create_rows_df(spark, *skewed)
    expected = compute_pairwise_auc((value, label) for _, label, value in skewed)
    assert area_under_roc(df, "value", "time").first().auc == pytest.approx(expected)
    assert area_under_roc(df.where("time = 1"), "value", "time").first().auc is None


def test_checkpoint_with_size_measures_strings_in_bytes(spark):
    checkpoint = checkpoint_with_size(create_rows_df(spark, ("é" * 5000,), (None,)))
    assert checkpoint.rows == 2
    assert 10_000 < checkpoint.size_bytes < 11_000


def test_checkpoint_with_size_does_not_break_classifiers_in_same_session(spark):
    df = spark.range(4).select(array_to_vector(array("id")), col("id") % 2)
    df = df.toDF("features", "label")
    checkpoint_with_size(df.select("label"))
    assert len(RandomForestClassifier(numTrees=1).fit(df).transform(df).collect()) == 4


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    df = create_rows_df(spark, *skewed)
    plan = get_physical_plan(
        join_lookup(df, checkpoint_with_size(df.groupBy("key").count()), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_joins_hot_keys_separately_and_preserves_rows(spark, skewed):
    df = create_rows_df(spark, *skewed)
    key_counts = Counter(key for key, _, _ in skewed)
    df = df.union(spark.range(50).selectExpr("string(id)", "0", "0d"))
    key_counts.update(map(str, range(50)))
    joined_df = join_lookup(
        df, checkpoint_with_size(df.groupBy("key").count()), ["key"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    actual = Counter((row["key"], row["count"]) for row in collect_dicts(joined_df))
    assert actual == {(key, count): count for key, count in key_counts.items()}


def generate_random_graph(seed):
    """Generate mostly forward edges, with a hub node, a few cycles, self-loops and duplicates."""
    rng = Random(seed)
    edges = [sorted(rng.choices(range(40), k=2)) for _ in range(60)]
    edges += [(3, node) for node in range(3, 20)] + [(35, 30), (30, 35)]
    return [(f"n{source}", f"n{target}") for source, target in edges]


def create_edges_df(spark, edges):
    return create_dataframe(
        spark, (dict(zip(EDGE_SCHEMA.names, edge)) for edge in edges), EDGE_SCHEMA
    )


def test_shortest_paths_match_reference_bfs(spark):
    edges = generate_random_graph(3)
    origins = ["n0", "n3", "n35", "nowhere"]
    expected = set()
    for origin in origins:
        visited, frontier, hops = set(), {origin: None}, 0
        while frontier:
            expected |= {
                (origin, node, hops, parent) for node, parent in frontier.items()
            }
            visited |= frontier.keys()
            out_edges = sorted(
                (edge for edge in edges if edge[0] in frontier), reverse=True
            )
            frontier, hops = {
                dst: src for src, dst in out_edges if dst not in visited
            }, hops + 1
    origins_df = create_rows_df(spark, *zip(origins * 2)).select("key")
    actual = shortest_paths(create_edges_df(spark, edges), origins_df).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_stages_match_reference_topological_sort(spark):
    edges = generate_random_graph(4)
    nodes = {node for edge in edges for node in edge}
    predecessors = {
        node: {src for src, dst in edges if dst == node != src} for node in nodes
    }
    stages = {}
    for stage in range(len(nodes)):
        stages |= {
            node: stage
            for node in nodes - stages.keys()
            if predecessors[node] <= stages.keys()
        }
    assert 0 < len(stages) < len(nodes)
    actual = build_stages(create_edges_df(spark, edges)).collect()
    expected = [(node, len(predecessors[node]), stages.get(node)) for node in nodes]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_graph_traversals_have_no_depth_limit(spark):
    chain_df = create_edges_df(spark, [(str(i), str(i + 1)) for i in range(30)])
    depths = {str(i): i for i in range(31)}
    paths_df = shortest_paths(chain_df, create_rows_df(spark, ("0",)).select("key"))
    assert (
        collect_as_map(paths_df, "node", "hops")
        == collect_as_map(build_stages(chain_df), "node", "stage")
        == depths
    )
