import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    write_corpus_dataset,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_dicts, read_table_rows
from wardlake.llm import decontamination
from wardlake.llm.decontamination import (
    PositionalIndex,
    measure_contamination,
    drop_contaminated,
    find_matches,
)
from wardlake.llm.queries import benchmark_contamination


def words(row):
    lower_cased = (row["text"] or "").encode().lower()
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_cased))


def items(*texts, first_id=0):
    return [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(texts, first_id)
    ]


def brute_force_contamination(rows, benchmark, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item in benchmark:
        for start in range(max(len(tokens := words(item)) - ngram_size + 1, 1)):
            item_ids_by_ngram[tokens[start : start + ngram_size]].add(item["item_id"])
    lengths = {len(ngram) for ngram in item_ids_by_ngram} - {0}
    for row in rows:
        tokens = words(row)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        ids = sorted(map(str, matched_ids))
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(tokens),
            "n_hit": len(matched_positions),
            "item_ids": ids,
        }


def test_contamination_report_matches_brute_force(spark, shared_dir, tmp_path):
    rows = [*read_table_rows(shared_dir, "documents"), *make_edge_case_rows()]
    edge_case_items = items(
        None,
        "?!",
        "One, two",
        "É",
        generate_text(9001, 30),
        generate_text(9003, 12),
        first_id=98,
    )
    benchmark = [
        *read_table_rows(shared_dir, "benchmark"),
        *edge_case_items,
        *edge_case_items,
    ]
    benchmark.append({"item_id": None, "text": generate_text(9002, 10)})
    expected = list(brute_force_contamination(rows, benchmark, 10))
    for row in expected:
        ids = row.pop("item_ids")
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        row.update(n_items=len(ids), items_sha256=digest, contaminated=row["n_hit"] > 0)
    report = benchmark_contamination(
        spark, write_corpus_dataset(tmp_path, documents=rows, benchmark=benchmark)
    )
    assert_same_rows(collect_dicts(report.drop("n_near")), expected)


def test_small_vocabulary_matches_brute_force_without_broadcast(spark, as_if_large):
    rng = Random(9)
    rows = make_document_rows(
        [" ".join(rng.choices("aAbc", k=num_words)) for num_words in range(60)]
    )
    benchmark = items(
        *(" ".join(rng.choices("abc", k=rng.randint(3, 8))) for _ in range(15))
    )
    result_df = measure_contamination(
        create_documents_df(spark, rows),
        table(spark, "benchmark", benchmark),
        5,
        slop=1,
    )
    assert_same_rows(
        collect_dicts(result_df.drop("n_near")),
        list(brute_force_contamination(rows, benchmark, 5)),
    )


def test_persisted_index_returns_exact_and_proximity_matches(spark, tmp_path):
    texts = [
        "so a b rare c",
        "a b rare x c",
        "b a rare c",
        "a b rare x x c",
        "a b c a b c",
    ]
    path = str(tmp_path / "index")
    benchmark = table(spark, "benchmark", items("a b rare c"))
    PositionalIndex.build(create_documents_df(spark, make_document_rows(texts)), path)
    matches = find_matches(PositionalIndex.open(spark, path), benchmark, slop=1)
    assert sorted(map(tuple, matches.collect())) == [
        (0, 1, 4, ["0"], True),
        (1, 0, 4, ["0"], False),
        (2, 0, 4, ["0"], False),
    ]


@pytest.mark.parametrize("segments", [3, 12], ids=["sliced", "shuffled"])
def test_large_partition_is_indexed_in_sorted_segments(
    spark, monkeypatch, tmp_path, segments
):
    rows = [
        *make_document_rows([generate_text(seed, 100) for seed in range(900)]),
        *make_edge_case_rows(),
    ]
    docs = spark.read.parquet(
        f"{write_corpus_dataset(tmp_path, documents=rows)}/documents.parquet"
    )
    PositionalIndex.build(docs, str(tmp_path / "whole"))
    total_bytes = sum(len((row["text"] or "").encode()) + 1 for row in rows)
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", total_bytes // segments + 1)
    PositionalIndex.build(docs, str(tmp_path / "parted"))

    def read_segments(index_name):
        tables = map(pq.read_table, (tmp_path / index_name).glob("*.parquet"))
        return [list(zip(*postings.to_pydict().values())) for postings in tables]

    [baseline], segmented = read_segments("whole"), read_segments("parted")
    assert len(baseline) == sum(len(words(row)) + 1 for row in rows)
    assert Counter(posting for segment in segmented for posting in segment) == Counter(
        baseline
    )
    assert (
        len(segmented) == segments
        and max(map(len, segmented)) < 2.5 * len(baseline) / segments
    )
    assert all(
        segment == sorted(segment, key=lambda posting: posting[0])
        for segment in segmented
    )


def test_empty_input_builds_empty_index(spark):
    assert PositionalIndex.build(create_documents_df(spark, [])).postings.isEmpty()


def test_only_contaminated_rows_are_dropped(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    benchmark = table(
        spark, "benchmark", items(generate_text(9001, 10), generate_text(9003, 10))
    )
    clean_df = drop_contaminated(docs, benchmark)
    contaminated_texts = (generate_text(9001, 120), generate_text(9003, 100))
    assert_same_rows(
        collect_dicts(clean_df),
        [row for row in collect_dicts(docs) if row["text"] not in contaminated_texts],
    )
