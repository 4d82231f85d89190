from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    write_corpus_dataset,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_as_map,
    read_table_rows,
)
from wardlake.llm.components import connected_components
from wardlake.llm.queries import near_duplicate_groups
from wardlake.llm.simhash import (
    generate_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(edges):
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, frozenset([left])) | component_by_node.get(
            right, frozenset([right])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= 4
    ]


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    bits = [1 << position for position in range(64)]
    bit_diffs = np.array([*map(sum, combinations(bits, radius))], np.uint64)
    masks = np.array(generate_covering_masks(radius)).view(np.uint64)
    assert np.any([bit_diffs & mask == 0 for mask in masks], axis=0).all()


def test_near_duplicate_groups_match_brute_force(spark, shared_dir, tmp_path):
    rows = [*read_table_rows(shared_dir, "documents"), *make_edge_case_rows()]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    components = reference_connected_components(find_near_duplicate_pairs(fingerprints))

    def build_expected_row(row, fingerprint):
        doc_ids = [
            r["doc_id"]
            for r, other in zip(rows, fingerprints)
            if other in components.get(fingerprint, [fingerprint])
        ]
        min_doc_id = min(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        return {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min_doc_id,
        }

    result_df = near_duplicate_groups(
        spark, write_corpus_dataset(tmp_path, documents=rows)
    )
    assert components
    assert_same_rows(
        collect_dicts(result_df), list(map(build_expected_row, rows, fingerprints))
    )


def test_tiling_skewed_buckets_preserves_components(spark, as_if_large, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = Random(8)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(30), 5)) for _ in range(300)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, block_rows=3).distinct().collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_near_duplicate_pairs(fingerprints)
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(200)),
        *((999, leaf) for leaf in range(300, 400)),
        (5, 4),
        (700, 700),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    component_by_node = collect_as_map(components_df, "node", "component")
    assert reference_connected_components(
        component_by_node.items()
    ) == reference_connected_components(edges[:-1])
    assert len(set(component_by_node.values())) == 2


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, as_if_large):
    text = generate_text(1, 4000)
    variants = make_document_rows([f"{text} more", text, text.replace("k", "K")])
    docs_df = create_documents_df(spark, [*variants, *make_edge_case_rows()])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [
        0,
        -7,
        None,
        None,
        *(10**12 + offset for offset in (0, 3, 4, 5, 6, 7)),
    ]
    assert sorted(
        str(row["doc_id"]) for row in collect_dicts(deduplicated_df)
    ) == sorted(map(str, expected_ids))
