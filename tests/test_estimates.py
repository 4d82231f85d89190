"""Check that sketches and random samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    collect_dicts,
    collect_as_map,
    get_shared_dataset_path,
    read_table_rows,
)
from wardlake.ml.features import split
from wardlake.ml.queries import train_test_split
from wardlake.operators.profiles import frequent_values
from wardlake.quality import queries
from wardlake.reports.dashboards import sample_scatter_points
from wardlake.reports.queries import cost_age_scatter_sample


@pytest.fixture
def shared_dir():
    """Use the largest dataset so that sketch results are approximate rather than exact."""
    return get_shared_dataset_path("sf0.1")


def normalize_text(text):
    return text and text.strip(" ").upper()


def has_cost(row):
    return row["cost"] is not None and math.isfinite(row["cost"])


def read_rows_with_patient_id(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "bronze_records")
        if row["patient_id"] is not None
    ]


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    costs_by_department = defaultdict(list)
    for row in filter(has_cost, read_table_rows(data_dir, "bronze_records")):
        costs_by_department[normalize_text(row["department"])].append(row["cost"])
    groups = queries.approx_cost_quartiles(spark, data_dir).collect()
    assert Counter(group.department for group in groups) == Counter(
        costs_by_department.keys()
    )
    for group in groups:
        costs = sorted(costs_by_department[group.department])
        count = len(costs)
        tolerance = 0.001 * len(costs) + 1
        assert (group.value_count, group.min_cost, group.max_cost) == (
            count,
            costs[0],
            costs[-1],
        )
        for column, quantile in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            min_rank = bisect_left(costs, group[column]) + 1
            max_rank = bisect_right(costs, group[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_distinct_patients_are_within_five_percent(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in read_rows_with_patient_id(data_dir):
        for month in (f"{row['ingestion_date']:%Y-%m}", "all"):
            ids_by_group[normalize_text(row["source_system"]), month].append(
                normalize_text(row["patient_id"])
            )
    groups = queries.approx_distinct_patients(spark, data_dir).collect()
    assert Counter(group[:2] for group in groups) == Counter(ids_by_group.keys())
    for source, month, record_count, estimate in groups:
        distinct_count = len(set(ids_by_group[source, month]))
        assert record_count == len(ids_by_group[source, month])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approx_frequent_ids_include_all_heavy_hitters_and_no_rare_ids(spark, data_dir):
    counts = Counter(
        normalize_text(row["patient_id"]) for row in read_rows_with_patient_id(data_dir)
    )
    total = counts.total()
    frequent_rows = queries.approx_frequent_patient_ids(spark, data_dir).collect()
    assert {key for key, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in frequent_rows
    }
    for patient_id, estimate, total_records in frequent_rows:
        assert total_records == total
        assert counts[patient_id] >= total / 2000 >= abs(estimate - counts[patient_id])


def test_sketch_merges_retain_value_at_frequency_threshold(spark):
    id_col = col("id")
    value_col = when(id_col % 1000 == 0, "at the share").when(
        id_col % 2001 == 1, "below half"
    )
    value_col = value_col.when(id_col % 3 == 0, "hot").otherwise(id_col.cast("string"))
    values_df = spark.range(1_200_000, numPartitions=40).select(
        value_col.alias("value")
    )
    estimates = collect_as_map(
        frequent_values(values_df, "value", 0.001), "value", "record_estimate"
    )
    assert estimates.keys() == {"hot", "at the share"}
    assert abs(estimates["at the share"] - 1200) <= 300


def test_split_holds_out_twenty_percent_of_patients_without_leakage(spark, data_dir):
    rows = collect_dicts(train_test_split(spark, data_dir))
    expected = {
        row["record_seq"]: normalize_text(row["patient_id"])
        for row in read_rows_with_patient_id(data_dir)
    }
    actual = sorted((row["record_seq"], row["patient_id"]) for row in rows)
    assert actual == sorted(expected.items())
    assignments = {(row["patient_id"], row["is_test"]) for row in rows}
    patient_ids = set(expected.values())
    assert len(assignments) == len(patient_ids)
    test_size = sum(is_test for _, is_test in assignments)
    assert (
        abs(test_size - len(patient_ids) / 5) <= 1.6 * math.sqrt(len(patient_ids)) + 1
    )


def test_samples_ten_percent_of_each_department(spark, data_dir):
    patients = filter(has_cost, read_table_rows(data_dir, "silver_patients"))
    eligible_by_id = {
        row["patient_id"]: row for row in patients if row["age"] is not None
    }
    points = collect_dicts(cost_age_scatter_sample(spark, data_dir))
    assert all(
        point.items() <= eligible_by_id[point["patient_id"]].items() for point in points
    )
    sample_sizes = Counter(point["department"] for point in points)
    population_sizes = Counter(row["department"] for row in eligible_by_id.values())
    for sample_size, population_size in [
        (len(points), len(eligible_by_id)),
        *((sample_sizes[d], n) for d, n in population_sizes.items()),
    ]:
        assert (
            abs(sample_size - population_size / 10)
            <= 1.2 * math.sqrt(population_size) + 3
        )


def test_sampling_and_split_depend_only_on_key(spark):
    def get_selected_ids(df):
        sample_df = sample_scatter_points(df, "id", "x", "y", fraction=0.1)
        test_df = split(df, "id").where("is_test")
        return [
            {row.id for row in subset_df.where("id < 1000").collect()}
            for subset_df in (sample_df, test_df)
        ]

    small_df = spark.range(1000).selectExpr("id", "1 AS x", "2 AS y")
    large_df = spark.range(3000).repartition(7).selectExpr("id", "id AS x", "-id AS y")
    assert get_selected_ids(small_df) == get_selected_ids(large_df)
