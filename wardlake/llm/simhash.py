"""Group near-duplicate documents by SimHash fingerprints and covering LSH (Pagh, 2016).

Fingerprints are deduplicated, then hashed into tables whose bit masks guarantee that any two within
the Hamming radius share a bucket, so there are no false negatives. Each bucket emits a spanning
forest instead of all matching pairs, and oversized buckets are split into bounded tiles.
"""

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardlake.llm.components import connected_components
from wardlake.llm.documents import document_key, text_or_empty
from wardlake.llm.kernels.batches import (
    IS_SPACE,
    TO_LOWER,
    Texts,
    lengths_to_offsets,
    split_text_batches,
    rebatch_by_key,
)
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.sources.scratch import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Buckets with more distinct fingerprints are split into blocks of this size and compared pairwise.
BLOCK_ROWS = 2048

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    over half of the shingles' XXH64 hashes; ties give 0. Fingerprints within Hamming distance
    `max_distance` are linked, and `component_id` is the minimum id in the connected component.

    Text with too few words forms one shingle, and long text is not truncated. Null and blank texts
    have fingerprint 0, which is linked like any other. Duplicate rows get the same result. Rows
    with a null id are also linked; `component_id` is null if every id in the component is null.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, block_rows)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one full row per `near_duplicates` group, choosing the minimum id."""
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, block_rows)
    is_canonical = bool_or(col("key") == col("kept_key")).alias("stays")
    key_stats = grouped.groupBy("key").agg(is_canonical, count("*").alias("copies"))
    duplicate_keys = checkpoint_with_size(
        key_stats.where("NOT stays OR copies > 1").select("key", "stays")
    )

    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_keys.for_join(), "key", "left_anti")
    repeated_canonical_keys = duplicate_keys.where(col("stays"))
    if not repeated_canonical_keys.frame.isEmpty():
        canonical_copies = keyed_docs.join(
            repeated_canonical_keys.for_join(), "key", "left_semi"
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def generate_covering_masks(max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that any `max_distance` bits are all unset in some mask.

    Each bit position is assigned a non-zero binary vector of length `max_distance + 1`. Each
    non-zero vector v defines a mask of the positions whose vectors have an odd dot product with v.
    The vectors of the differing bits are too few to span the space, so some v is orthogonal to all.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    shuffled = Random(HASH_SEED).sample(vectors, len(vectors))
    bit_vectors = [shuffled[bit % len(shuffled)] for bit in range(64)]
    masks = (
        sum(
            (bit_vector & vector).bit_count() % 2 << bit
            for bit, bit_vector in enumerate(bit_vectors)
        )
        for vector in vectors
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges that connect distinct fingerprints as all pairs within `max_distance` would."""
    mask = explode(
        array(
            *(lit(mask).cast("long") for mask in generate_covering_masks(max_distance))
        )
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = fingerprints.select("fingerprint", mask.alias("mask"))
    entries = entries.select("fingerprint", bucket.alias("bucket"))
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    oversized_buckets = checkpoint_with_size(block_counts.where(col("blocks") > 1))

    num_blocks = coalesce("blocks", lit(1))
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other")
    tiles = (
        join_lookup(entries, oversized_buckets, ["bucket"])
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .where((block != other_block) | (num_blocks == 1))
        .select(
            xxhash64("bucket", least(block, other_block), greatest(block, other_block)),
            "fingerprint",
        )
        .toDF("tile", "fingerprint")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_ids, values = (column.to_numpy() for column in batch.columns)
            yield pa.record_batch(
                _build_spanning_forest(tile_ids, values, max_distance), ["node", "root"]
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(build_edges, "node long, root long")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return the `near_duplicates` columns plus each row's `key` and its group's `kept_key`."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            values = _compute_fingerprints(Texts.of(batch["text"]), shingle_words)
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values)
            )

    texts = docs.select(col("doc_id").cast("long"), document_key(), text_or_empty())
    texts = texts.toDF("doc_id", "key", "text")
    hashed_docs = checkpoint(
        texts.mapInArrow(fingerprint_batches, "doc_id long, key long, fingerprint long")
    )
    min_aggs = (F.min("doc_id").alias("doc_id"), F.min("key").alias("key"))
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(*min_aggs, count("*").alias("copies"))
    )

    components = connected_components(
        link_fingerprints(fingerprints, max_distance, block_rows)
    )
    duplicates = checkpoint(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_ids = (
        duplicates.groupBy("component")
        .agg(*min_aggs)
        .toDF("component", "least_id", "least_key")
    )
    groups = join_lookup(
        duplicates.select("fingerprint", "component"),
        checkpoint_with_size(canonical_ids),
        ["component"],
    )
    return join_lookup(
        hashed_docs, checkpoint_with_size(groups.drop("component")), ["fingerprint"]
    ).select(
        *hashed_docs.columns,
        coalesce("least_id", "doc_id").alias("component_id"),
        coalesce("least_id", "least_key", "key").alias("kept_key"),
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    is_in_word = ~IS_SPACE.take(texts.data)
    words = texts.runs(is_in_word)
    # Normalize to one space after each word so that every shingle is a slice of the same buffer.
    starts = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = np.full(starts[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(starts[-1], bool)
    is_word_byte[starts[1:] - 1] = False
    normalized[is_word_byte] = TO_LOWER.take(texts.data[is_in_word])

    row_indices, first = words.owners(), np.arange(len(words.starts))
    stop = np.minimum(first + shingle_words, words.offsets[row_indices + 1])
    is_shingle = (stop - first == shingle_words) | (first == words.offsets[row_indices])
    bounds = zip(
        starts[first[is_shingle]].tolist(), (starts[stop[is_shingle]] - 1).tolist()
    )
    data = normalized.tobytes()
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in bounds], "<u8"
    )

    row_indices, num_texts = row_indices[is_shingle], len(texts.offsets) - 1
    bit_counts = np.hstack(
        [
            np.bincount(row_indices * 256 + byte, minlength=num_texts * 256).reshape(
                num_texts, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    is_set = 2 * bit_counts > np.bincount(row_indices, minlength=num_texts)[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _build_spanning_forest(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Union matching fingerprints per tile into (node, root) edges. `tile_ids` must be sorted."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(tile_ids))
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    offset = 1
    while (rows := rows[rows + offset < tile_ends[rows]]).size:
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        left = node_indices[matches]
        right = node_indices[matches + offset]
        while (roots[left] != roots[right]).any():
            low, high = np.sort([roots[left], roots[right]], axis=0)
            np.minimum.at(roots, high, low)
            while (roots != roots[roots]).any():
                roots = roots[roots]
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return [nodes[non_roots], nodes[roots[non_roots]]]
