"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, run_sql
from wardlake.governance import queries as governance
from wardlake.ml import queries as ml
from wardlake.plans import queries as plans
from wardlake.quality import queries as quality
from wardlake.reports import queries as reports
from wardlake.streaming import queries as streaming

QUERY_SQL_PAIRS = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (plans, quality, reports, governance, ml, streaming)
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}

# Queries whose plan depends on the measured data size or on how rows are partitioned.
SIZE_DEPENDENT_QUERIES = [
    "category_index",
    "cost_baseline_rmse",
    "cost_box_by_department",
    "cost_feature_vectors",
    "csv_schema_inference",
    "lineage_export_provenance",
    "lineage_rebuild_order",
    "peer_cost_anomalies",
    "readmission_score_auc",
    "score_request_validation",
    "silver_merge_refresh",
]


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, name, shared_dir, awkward_dir, empty_dir):
    query, sql = QUERY_SQL_PAIRS[name]

    def compare(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), data_dir, sql)
        except Exception as error:
            error.add_note(f"on the dataset in {data_dir}")
            raise

    # Each comparison mostly waits on small Spark jobs, so run all three concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, (shared_dir, awkward_dir, empty_dir)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_plan_matches_reference_sql(spark, name, awkward_dir):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_reference_sql_results_are_non_empty_on_edge_case_dataset(awkward_dir):
    assert [
        name
        for name, (_, sql) in QUERY_SQL_PAIRS.items()
        if not run_sql(awkward_dir, sql)
    ] == []
