from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    TABLE_SCHEMAS,
    write_corpus_dataset,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts, get_physical_plan
from wardlake.llm import queries
from wardlake.sources.scratch import store

QUERIES = (
    queries.personal_data_report,
    queries.nearest_vectors,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.repeated_string_removal,
    queries.source_mix,
    queries.secret_report,
    queries.shard_assignment,
    queries.benchmark_contamination,
    queries.quality_grades,
    corpus_pipeline.run,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(seed, 150) for seed in range(2, 62)]
    junk_texts = [
        generate_text(seed, 80).replace(" ", "### ") for seed in range(100, 120)
    ]
    contaminated_text = (
        f"{generate_text(200, 50)} {generate_text(201, 12)} {generate_text(202, 50)}"
    )
    rows = [
        *make_document_rows(
            [
                *clean_texts,
                *junk_texts,
                clean_texts[0],
                clean_texts[1].replace(" ", "\n", 3),
                contaminated_text,
            ]
        ),
        *make_edge_case_rows(),
    ]
    data_dir = write_corpus_dataset(
        tmp_path,
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id < 60), "toxic": 0}
            for doc_id in range(30, 72)
        ],
        benchmark=[{"item_id": 0, "text": generate_text(201, 12)}],
    )
    docs_df = create_documents_df(spark, rows)
    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        result_df = store(stage(spark, docs_df, data_dir), stage_name)
        assert stage_name == "sharding" or result_df.dtypes == docs_df.dtypes
        docs_df, stage_outputs[stage_name] = result_df, collect_dicts(result_df)

    def get_generated_doc_ids(stage_name):
        return sorted(
            row["doc_id"]
            for row in stage_outputs[stage_name]
            if row["doc_id"] in range(100)
        )

    def count_words_by_source(stage_name):
        return Counter(
            row["source"]
            for row in stage_outputs[stage_name]
            for _ in row["text"].encode().split()
        )

    assert get_generated_doc_ids("quality") == [*range(60), 80, 81, 82]
    assert get_generated_doc_ids("near_dedup") == [*range(60), 82]
    assert get_generated_doc_ids("decontamination") == [*range(60)]
    input_counts = count_words_by_source("decontamination")
    mixed_counts = count_words_by_source("mixing")
    capped_counts = {source: 3 * input_counts[source] for source in ("s0", None)}
    remaining_budget = input_counts.total() - sum(capped_counts.values())
    assert mixed_counts == pytest.approx(
        capped_counts | {"s1": remaining_budget * 2 / 3, "s2": remaining_budget / 3},
        abs=1,
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs["mixing"])
    shard_sizes = Counter(row["shard"] for row in stage_outputs["sharding"])
    assert (
        shard_sizes.total() == len(stage_outputs["mixing"])
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus_dataset(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_handle_all_null_rows(spark, tmp_path, query):
    data_dir = write_corpus_dataset(
        tmp_path, **dict.fromkeys(TABLE_SCHEMAS, [{}, {"doc_id": 1, "vec_id": 0}])
    )
    filters_rows = query in (queries.nearest_vectors, corpus_pipeline.run)
    assert len(query(spark, data_dir).collect()) == (0 if filters_rows else 2)


def test_mixing_and_sharding_avoid_python_udfs_and_nested_loop_joins(spark, shared_dir):
    for query in (queries.source_mix, queries.shard_assignment):
        plan = get_physical_plan(query(spark, shared_dir))
        assert not any(
            operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
        )


def test_nearest_vectors_match_reference_sql(spark, shared_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{shared_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries.NEAREST_VECTORS_SQL)).to_pylist()
    assert_same_rows(
        collect_dicts(queries.nearest_vectors(spark, shared_dir)), expected
    )
