"""Tests for physical plan properties that determine whether the jobs scale to large tables."""

import re

import pytest

from tests.support import get_physical_plan
from wardlake.governance import queries as governance
from wardlake.ml import queries as ml
from wardlake.operators.checks import validate
from wardlake.operators.lookups import checkpoint_with_size
from wardlake.operators.records import upsert_unclustered, upsert
from wardlake.plans import queries as plans
from wardlake.quality import queries as quality
from wardlake.quality.rules import SILVER_CHECKS
from wardlake.reports import queries as reports
from wardlake.sources.datasets import load
from wardlake.streaming.messages import clean_messages


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


@pytest.mark.parametrize(
    "query",
    [
        governance.mask_patients,
        governance.redact_columns,
        ml.cost_feature_vectors,
        ml.score_request_validation,
        quality.cost_anomaly_flags,
        quality.peer_cost_anomalies,
        quality.top_cost_anomalies,
        reports.cost_age_scatter_sample,
        reports.cost_box_outliers,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert find_shuffles(plan) == []
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_gold_summary_uses_partial_aggregation_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(plans.bronze_to_gold_summary(spark, awkward_dir))
    assert re.search(r"Exchange hashpartitioning\(patient_id.*\n.*partial_max", plan)
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan
    assert "name:" not in plan.partition("ReadSchema")[2]


@pytest.mark.usefixtures("as_if_large")
def test_upsert_scans_and_shuffles_target_once(spark, awkward_dir):
    target_df = load(spark, awkward_dir, "silver_patients")
    plan = get_physical_plan(
        upsert(target_df, checkpoint_with_size(target_df).frame, ["patient_id"])
    )
    # Range partitioning would scan the full rows a second time to sample partition boundaries.
    assert find_shuffles(plan) == ["shufflepartitionidpassthrough"]
    assert plan.count("FileScan") == 1


def test_small_batch_is_upserted_without_shuffle(spark, awkward_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    target_df = load(spark, awkward_dir, "silver_patients")
    batch = checkpoint_with_size(target_df.limit(3))
    plan = get_physical_plan(
        upsert_unclustered(target_df, batch, ["patient_id"], ["ingestion_timestamp"])
    )
    assert find_shuffles(plan) == []
    assert len(re.findall(r"ReadSchema: [^\n]*name:string", plan)) == 1


def test_repeated_loads_shuffles_records_once_and_preaggregates_hot_keys(
    spark, awkward_dir
):
    plan = get_physical_plan(quality.bronze_repeated_loads(spark, awkward_dir))
    above_union, _, below_union = plan.partition("Union")
    assert len(re.findall(r"Exchange hashpartitioning\(.*patient_id", above_union)) == 1
    assert find_shuffles(below_union) == ["hashpartitioning"]
    assert re.search(
        r"Exchange .*\n.*partial_count.*\n(.*Project.*\n)?.*Filter \(?xxhash64",
        below_union,
    )


def test_validation_runs_all_checks_in_single_scan(spark, awkward_dir):
    plan = get_physical_plan(
        validate(load(spark, awkward_dir, "silver_patients"), SILVER_CHECKS)
    )
    assert plan.count("FileScan") == 1


def test_payload_is_parsed_once_regardless_of_filters(spark, awkward_dir):
    messages = clean_messages(load(spark, awkward_dir, "patient_messages"))
    plan = get_physical_plan(messages.where("patient_id IS NOT NULL AND cost > age"))
    assert len(re.findall(r"concat\([^\n]*?payload#", plan)) == 1


def test_best_training_runs_applies_window_group_limit_before_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(ml.best_training_runs(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
