"""Exact substring deduplication of a corpus, using sharded suffix arrays.

A *window* is any substring of the minimum length. Its *anchor* is its minimizer, the smallest hash
of its shorter n-grams, so identical windows have the same anchor. Consecutive windows that share an
anchor form a *passage*.

1. Split each text into passages. A passage with a unique anchor can't contain a duplicate.
2. Deduplicate the passages, so that many copies cost no more to search than two.
3. Partition the distinct passages by anchor and build a suffix array per shard, in which identical
   windows are adjacent and share a long common prefix.
4. Handle skewed anchors with too many passages for one shard, such as boilerplate in many different
   contexts, by recursing with longer n-grams, which spread those passages over more anchors.

Repeated word sequences are found the same way, with windows and n-grams measured in words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wardlake.llm.documents import document_key, text_or_empty
from wardlake.llm.kernels.batches import (
    IS_SPACE,
    SpanHasher,
    Texts,
    Tokens,
    lengths_to_offsets,
    chunk_by_size,
    split_text_batches,
    rebatch_by_key,
)
from wardlake.llm.kernels.suffix_array import (
    mark_repeated_int_windows,
    mark_repeated_windows,
)
from wardlake.operators.lookups import join_lookup, checkpoint_with_size
from wardlake.sources.scratch import store

MIN_BYTES = 400
# Maximum number of distinct passages per anchor that are sorted together.
MAX_PASSAGES = 4096

# Approximate chunk sizes, chosen so that the working arrays stay in the CPU cache.
_SCAN_BYTES = 2**16
_SHARD_BYTES = 2**18
_PASSAGE_SCHEMA = "anchor long, digest binary, start int, size int, recurs boolean"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_passages: int = MAX_PASSAGES,
    flag_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Returns each row's `doc_id`, its UTF-8 length `n_bytes`, the maximal `removed` spans as byte
    `start` and exclusive `end`, and the `kept` bytes. `text` is `kept` decoded, with U+FFFD where a
    removal split a character. All occurrences are removed, including overlapping ones and those
    within one text. Matches never cross document boundaries.

    A repeated sequence of many short words can fall below `min_bytes`. With `flag_words`, the
    result also has `flagged`: the maximal byte spans covered by repeated sequences of that many
    words, ignoring differences in ASCII whitespace. They are computed on the input and cause no
    removal.

    Null texts are treated as empty, texts shorter than `min_bytes` are unchanged, and long texts
    are searched in full. Duplicate rows match each other, and rows with a null id are included.
    """
    if min_bytes < 1 or max_passages < 1:
        raise ValueError("min_bytes and max_passages must be positive")
    if flag_words is not None and flag_words < 1:
        raise ValueError("flag_words must be positive")
    texts = docs.select(
        col("doc_id").cast("long"), document_key(), text_or_empty().cast("binary")
    )
    texts = texts.toDF("doc_id", "id", "text")
    searches = {"removed": (min_bytes, False)}
    if flag_words:
        searches["flagged"] = (flag_words, True)
    annotated = texts
    for name, (length, by_words) in searches.items():
        grams = (3 * length + 3) // 4
        spans = _find_repeated_spans(
            texts.drop("doc_id"), length, grams, max_passages, by_words
        )
        annotated = annotated.join(
            checkpoint_with_size(_merge_spans(spans, name)).for_join(), "id", "left"
        )
    annotated = annotated.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        *(coalesce(name, array()).alias(name) for name in searches),
        "text",
    )
    result = annotated.mapInArrow(_remove_spans, annotated.schema).withColumnRenamed(
        "text", "kept"
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_spans(
    texts: DataFrame, length: int, grams: int, max_passages: int, by_words: bool
) -> DataFrame:
    """Return spans (`id`, `start`, `end`) that exactly cover the repeated windows and may overlap.

    `grams` is the number of n-grams per window from which the anchor is chosen. Spans and passages
    are byte ranges, even when `by_words` measures `length` in words.
    """
    split_passages = partial(
        _generate_passages, length=length, grams=grams, by_words=by_words
    )
    search = partial(_search_shards, length=length, by_words=by_words)
    id_type = texts.schema["id"].dataType.simpleString()
    passages = store(
        texts.mapInArrow(split_passages, f"id {id_type}, {_PASSAGE_SCHEMA}"), "passages"
    )
    anchor_counts = passages.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("uses")
    )
    with_counts = join_lookup(
        passages, checkpoint_with_size(anchor_counts.where("uses > 1")), ["anchor"]
    )
    candidates = store(
        with_counts.dropna(subset="uses").drop("uses", "recurs"), "shared-passages"
    )
    distinct = store(_deduplicate_passages(candidates, texts), "distinct-passages")

    # With one n-gram, the anchor hashes the whole window, so it can't be split any further.
    is_skewed = (col("count") > max_passages) & lit(grams > 1)
    skewed_anchors = checkpoint_with_size(
        distinct.groupBy("anchor").count().where(is_skewed)
    )
    with_skew_counts = join_lookup(distinct, skewed_anchors, ["anchor"])
    spans = (
        with_skew_counts.where(col("count").isNull())
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search, "id binary, start int, end int")
    )
    if skewed_anchors.rows:
        skewed = with_skew_counts.where(col("count").isNotNull()).selectExpr(
            "digest AS id", "text"
        )
        spans = spans.union(
            _find_repeated_spans(
                skewed, length, max(1, grams // 4), max_passages, by_words
            )
        )

    duplicates = distinct.where("copies > 1").select("digest", lit(0), "size")
    relative_spans = spans.union(duplicates).toDF("digest", "first", "last")
    return candidates.join(relative_spans, "digest").selectExpr(
        "id", "start + first AS start", "start + last AS end"
    )


def _deduplicate_passages(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct passage's `anchor`, `digest`, `size`, number of `copies` and `text`."""
    position_hash = xxhash64("id", "start")
    representatives = passages.groupBy("anchor", "digest", "size").agg(
        count("*").alias("copies"),
        *(min_by(c, position_hash).alias(c) for c in ("id", "start")),
    )
    passage_list = collect_list(struct("anchor", "digest", "size", "copies", "start"))
    requests = store(
        representatives.groupBy("id").agg(passage_list.alias("wanted")),
        "passage-requests",
    )
    source_ids = checkpoint_with_size(requests.select("id"))
    if source_ids.is_small:
        texts = texts.join(source_ids.for_join(), "id", "left_semi")
    return (
        texts.dropDuplicates(["id"])
        .join(requests, "id")
        .mapInArrow(
            _extract_passage_texts,
            "anchor long, digest binary, size int, copies long, text binary",
        )
    )


def _merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge adjacent or overlapping spans per `id` into a sorted array column `output_col`."""
    window = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("id")
        .agg(sort_array(collect_list("span")).alias(output_col))
    )


def _generate_passages(
    batches: Iterator[pa.RecordBatch], length: int, grams: int, by_words: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = Texts.of(batch["text"])
        words = _tokenize(texts) if by_words else None
        symbols = _hash_words(texts, words) if by_words else texts
        chunk_starts = range(0, len(symbols.data) - length + 1, _SCAN_BYTES)
        if not chunk_starts:
            continue
        chunks = (
            _find_window_runs(symbols, offset, length, grams) for offset in chunk_starts
        )
        anchors, starts, ends, recurs = map(np.concatenate, zip(*chunks))
        if by_words:
            starts, ends = words.starts[starts], words.ends[ends - 1]
        row_ids, data = (
            np.searchsorted(texts.offsets, starts, "right") - 1,
            texts.data.data,
        )
        digests = [
            xxh3_128_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_ids),
                "anchor": anchors.view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "start": (starts - texts.offsets[row_ids]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "recurs": recurs,
            }
        )


def _tokenize(texts: Texts) -> Tokens:
    return texts.runs(~IS_SPACE[texts.data])


def _hash_words(texts: Texts, words: Tokens) -> Texts:
    """Replace each word with its hash."""
    hashes = np.empty(len(words.starts), np.uint64)
    for chunk in chunk_by_size(np.diff(words.ends, prepend=0), _SCAN_BYTES):
        starts = words.starts[chunk]
        ends = words.ends[chunk]
        hasher = SpanHasher(texts.data[starts[0] : ends[-1]])
        hashes[chunk] = hasher(starts - starts[0], ends - starts[0])
    return Texts(hashes, words.offsets)


def _encode_word_ids(texts: Texts, words: Tokens) -> Texts:
    """Dictionary-encode the words as small, collision-free integer ids."""
    offsets = lengths_to_offsets(words.ends - words.starts)
    word_bytes = texts.data[~IS_SPACE[texts.data]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    word_array = pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)
    return Texts(word_array.dictionary_encode().indices.to_numpy(), words.offsets)


def _find_window_runs(
    texts: Texts, offset: int, length: int, grams: int
) -> tuple[np.ndarray, ...]:
    """Return the anchors, starts, ends and `recurs` flags of the passages in the chunk at `offset`.

    A passage has at most `grams` windows. `recurs` is set if the anchor is unchanged after its
    n-gram leaves the window, which must happen between any two identical windows in one passage.
    """
    data = texts.data[offset : offset + _SCAN_BYTES + length - 1]
    gram_size = length - grams + 1
    hashes = SpanHasher(data)(slice(None, -gram_size), slice(gram_size, None))
    anchors, width = hashes, 1
    while step := min(width, grams - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    recurrences = np.flatnonzero((hashes[: len(anchors)] == anchors) & ~is_boundary[1:])
    text_bounds = np.concatenate([texts.offsets, texts.offsets - length + 1]) - offset
    is_boundary[text_bounds[(text_bounds >= 0) & (text_bounds < len(anchors))]] = True
    bounds = np.flatnonzero(is_boundary)
    for long_run in np.flatnonzero(np.diff(bounds) > grams):
        is_boundary[bounds[long_run] : bounds[long_run + 1] : grams] = True

    bounds = np.flatnonzero(is_boundary)
    starts = offset + bounds[:-1]
    ends = offset + bounds[1:] + length - 1
    in_bounds = ends <= texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
    recurs = np.diff(np.searchsorted(recurrences, bounds)) > 0
    return (
        anchors[bounds[:-1][in_bounds]],
        starts[in_bounds],
        ends[in_bounds],
        recurs[in_bounds],
    )


def _extract_passage_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = Texts.of(batch["text"])
        requests = batch["wanted"]
        passages = pa.RecordBatch.from_struct_array(requests.flatten())
        text_offsets = np.repeat(
            texts.offsets[:-1], requests.value_lengths().to_numpy()
        )
        starts, data = text_offsets + passages["start"].to_numpy(), texts.data.tobytes()
        substrings = [
            data[i : i + n]
            for i, n in zip(starts.tolist(), passages["size"].to_pylist())
        ]
        yield passages.drop_columns("start").append_column(
            "text", pa.array(substrings, pa.binary())
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, by_words: bool
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans in passages sorted by anchor; several anchors share a suffix array."""
    for batch in rebatch_by_key(batches, "anchor"):
        group_starts = np.unique(batch["anchor"].to_numpy(), return_index=True)[1]
        bounds = np.append(group_starts, len(batch))
        for anchors in chunk_by_size(
            np.diff(Texts.of(batch["text"]).offsets[bounds]), _SHARD_BYTES
        ):
            shard = batch[bounds[anchors.start] : bounds[anchors.stop]]
            texts = Texts.of(shard["text"])
            spans = (
                _find_repeated_word_spans if by_words else _find_repeated_byte_spans
            )(texts, length)
            text_offsets = texts.offsets[spans.owners()]
            yield pa.record_batch(
                {
                    "id": shard["digest"].take(spans.owners()),
                    "start": (spans.starts - text_offsets).astype(np.int32),
                    "end": (spans.ends - text_offsets).astype(np.int32),
                }
            )


def _find_repeated_byte_spans(texts: Texts, length: int) -> Tokens:
    runs = texts.runs(mark_repeated_windows(texts, length))
    return Tokens(runs.starts, runs.ends + length - 1, runs.offsets)


def _find_repeated_word_spans(texts: Texts, length: int) -> Tokens:
    words = _tokenize(texts)
    word_ids = _encode_word_ids(texts, words)
    runs = word_ids.runs(mark_repeated_int_windows(word_ids, length))
    return Tokens(
        words.starts[runs.starts], words.ends[runs.ends + length - 2], runs.offsets
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        deduplicated = []
        for text, spans in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), len(text)]
            deduplicated.append(
                b"".join(text[start:end] for start, end in zip(starts, ends))
            )
        yield batch.drop_columns("text").append_column(
            "text", pa.array(deduplicated, pa.binary())
        )
