from bisect import bisect_left
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts, collect_as_map
from wardlake.llm.sharding import assign_shards, write_shards


def create_empty_text_docs(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "'' AS text")


def get_shard_sizes(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


@pytest.mark.parametrize("count", [0, 900])
def test_shards_are_balanced_with_contiguous_slots_despite_key_skew(
    spark, as_if_large, count
):
    rows = [
        *make_document_rows([f"text {i}" if i % 3 else "hot" for i in range(count)]),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    assigned_df = assign_shards(docs_df, 16, key="text")
    shard_sizes = get_shard_sizes(collect_dicts(assigned_df), 16)
    assert max(shard_sizes) - min(shard_sizes) <= 1
    shard_columns = ("shard", "slot", "home_shard")
    assert_same_rows(
        collect_dicts(assigned_df.drop(*shard_columns)),
        collect_dicts(docs_df.drop(*shard_columns)),
    )


def test_rows_skip_only_full_shards_clockwise_on_hash_ring(spark):
    virtual_nodes_df = spark.range(8 * 4).selectExpr(
        "xxhash64(42, id DIV 4, id % 4)", "id DIV 4"
    )
    ring_positions, ring_shards = zip(*sorted(virtual_nodes_df.collect()))
    assigned_df = assign_shards(
        create_empty_text_docs(spark, 2000), 8, slack=0.25, virtual_nodes=4
    )
    rows = collect_dicts(assigned_df.withColumn("point", xxhash64(lit(42), "doc_id")))
    shard_sizes = get_shard_sizes(rows, 8)
    assert max(shard_sizes) == 313 and any(
        row["shard"] != row["home_shard"] for row in rows
    )
    for row in rows:
        probe_order = (ring_shards * 2)[bisect_left(ring_positions, row["point"]) :]
        assert probe_order[0] == row["home_shard"]
        assert all(
            shard_sizes[skipped] == 313
            for skipped in probe_order[: probe_order.index(row["shard"])]
        )


def test_adding_shard_moves_few_rows_and_repartitioning_moves_none(spark, configure):
    original_rows = collect_dicts(
        assign_shards(create_empty_text_docs(spark, 20_000), 16)
    )
    new_shard_by_id = collect_as_map(
        assign_shards(create_empty_text_docs(spark, 20_000), 17), "doc_id", "shard"
    )
    assert (
        sum(row["shard"] != new_shard_by_id[row["doc_id"]] for row in original_rows)
        < 2 * 20_000 / 17
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        collect_dicts(
            assign_shards(create_empty_text_docs(spark, 20_000).repartition(5), 16)
        ),
        original_rows,
    )


def test_write_shards_orders_rows_by_slot(spark, as_if_large, tmp_path):
    write_shards(
        assign_shards(create_empty_text_docs(spark, 300), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))
