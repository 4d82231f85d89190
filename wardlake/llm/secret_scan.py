"""Detect credentials with a conditional random field (CRF) and three regex patterns.

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, its neighbours and
document-level token statistics. It is trained on a bounded sample, and inference then runs over
every token of every document within its input partition, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.llm.documents import (
    document_key,
    seeded_hash,
    bottom_k_sample,
    text_or_empty,
)
from wardlake.llm.kernels.batches import Texts, make_list_array, split_text_batches
from wardlake.llm.kernels.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from wardlake.llm.kernels.shapes import DIGIT, Shapes, hash_features
from wardlake.llm.secret_examples import inject_secrets
from wardlake.llm.spans import (
    Pattern,
    Span,
    merge_spans,
    find_validated_matches,
    scan_documents,
)
from wardlake.sources.frames import create_dataframe

PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[1]) >= 8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}", opening="[0-9a-f]"),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in PATTERNS)
TAGGED_KIND = "tagged"

FEATURE_BITS = 18
# Tokens per training window. The first and last tags are fixed boundary conditions, not learned.
WINDOW_TOKENS = 18

_FEATURES_PER_TOKEN = 12
_EXAMPLE_SCHEMA = "text string, secrets array<struct<start: int, end: int>>"


def find_secrets(docs: DataFrame, tagger: Crf, redact: bool = False) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, plus `redacted` text if `redact` is set.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `score`. Matches of
    `PATTERNS` are always kept and score 1. CRF spans, of kind `tagged`, are added unless contained
    in a pattern match. Spans are sorted by start offset, then by pattern order.

    Null or empty text has no spans. Rows are scanned independently in linear time, so duplicate
    rows, null ids and very long texts need no special handling. Other columns are ignored.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )

    def find_spans(texts: pa.Array) -> dict[int, list[Span]]:
        regex_spans = defaultdict(list)
        crf_spans = defaultdict(list)
        for row, pattern, match in find_validated_matches(texts, PATTERNS):
            regex_spans[row].append(Span(pattern.kind, *match.span(), 1.0))
        for row, span in _predict_spans(Texts.of(texts), Crf(*broadcast_params.value)):
            crf_spans[row].append(span)
        return {
            row: merge_spans(regex_spans[row], crf_spans[row])
            for row in {*regex_spans, *crf_spans}
        }

    return scan_documents(docs, find_spans, redact)


def fit_tagger(
    examples: DataFrame,
    max_windows: int = 6000,
    penalty: float = 0.1,
    iterations: int = 60,
) -> Crf:
    """Train the CRF on texts whose `secrets` are given as `start` and `end` code point offsets.

    Executors split the examples into windows of `WINDOW_TOKENS` tokens. At most `max_windows`,
    sampled by hash, are collected to the driver. With no examples, the tagger detects nothing.
    """
    labelled = examples.select(text_or_empty().alias("text"), "secrets")
    windows = labelled.mapInArrow(
        _extract_training_windows, "features array<int>, tags array<int>"
    )
    sample = windows.orderBy(xxhash64("features", "tags")).limit(max_windows).toArrow()
    features, tags = (
        column.combine_chunks().flatten().to_numpy() for column in sample.columns
    )
    features = features.reshape(len(sample), WINDOW_TOKENS, _FEATURES_PER_TOKEN)
    tags = tags.reshape(len(sample), WINDOW_TOKENS)
    return fit_crf(
        features.T.copy(), tags.T.copy(), 2**FEATURE_BITS, penalty, iterations
    )


def generate_weak_examples(
    docs: DataFrame, count: int = 800, seed: int = 42
) -> DataFrame:
    """Generate `count` weakly labelled examples for `fit_tagger` from an unlabelled corpus.

    Each is a full sampled document with synthetic secrets and decoys injected. Matches of
    `PATTERNS` are also labelled as secrets. Labelling runs on executors; no text is collected.
    """
    spark, text = docs.sparkSession, text_or_empty()
    hashed_docs = docs.select(seeded_hash(document_key(), seed), xxhash64(text), text)
    hashed_docs = hashed_docs.toDF("draw", "digest", "text")
    sample = sorted(bottom_k_sample(hashed_docs.drop("text"), count).collect())
    indexed_sample = [
        {"no": i, **row.asDict()} for i, row in enumerate(islice(cycle(sample), count))
    ]
    if indexed_sample:
        sample_keys = create_dataframe(
            spark, indexed_sample, StructType.fromDDL("no long, draw long, digest long")
        )
        source_docs = hashed_docs.join(
            broadcast(sample_keys), ["draw", "digest"]
        ).dropDuplicates(["no"])
    else:
        source_docs = spark.range(count).select(
            col("id").alias("no"), lit("").alias("text")
        )
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLE_SCHEMA))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = batch.to_pylist()
            examples = [
                _build_example(row["text"], Random(f"{seed}:{row['no']}"))
                for row in rows
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    return source_docs.select("no", "text").mapInArrow(label_batches, _EXAMPLE_SCHEMA)


def _build_example(source_text: str, rng: Random) -> dict:
    """Inject secrets and return the text with their spans, then non-overlapping regex spans."""
    text, spans = inject_secrets(source_text, rng)
    is_secret = np.zeros(len(text), bool)
    for start, end in spans:
        is_secret[start:end] = True
    for pattern in PATTERNS:
        for start, end in (
            match.span(match.lastindex or 0) for match in pattern.matches(text)
        ):
            if not is_secret[start:end].any():
                is_secret[start:end] = True
                spans.append((start, end))
    return {"text": text, "secrets": spans}


def _extract_features(shapes: Shapes) -> np.ndarray:
    """Return the hashed feature indices of all tokens, with one row per feature template."""
    words = shapes.words()
    token_shapes = shapes.outlines
    neighbour = shapes.neighbour
    # Code and config files contain more symbols and digits than prose.
    symbol_bins = np.digitize(shapes.share(shapes.traits == 0), [0.25, 0.4])
    digit_bins = np.digitize(shapes.share(shapes.traits & DIGIT > 0), [0.1])
    templates = (
        (token_shapes, shapes.restlessness()),
        (shapes.openings(),),
        (words,),
        (neighbour(token_shapes, -1), shapes.traits),
        (neighbour(token_shapes, 1), shapes.traits),
        (neighbour(token_shapes, 2),),
        *((neighbour(words, offset),) for offset in (-4, -3, -2, -1, 1)),
        ((2 * symbol_bins + digit_bins)[shapes.owners], token_shapes & np.uint64(1)),
    )
    return np.stack(
        [hash_features(*template, FEATURE_BITS) for template in enumerate(templates)]
    )


def _find_continuation_bytes(texts: Texts) -> np.ndarray:
    """Return the offsets of UTF-8 continuation bytes."""
    return np.flatnonzero(texts.data & 0xC0 == 0x80)


def _to_code_point_offsets(
    texts: Texts, byte_offsets: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in `texts.data` to code point offsets within each row's text."""
    continuations = _find_continuation_bytes(texts)
    text_starts = texts.offsets[row_indices]
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, text_starts)
        )
    )


def _predict_spans(texts: Texts, tagger: Crf) -> Iterator[tuple[int, Span]]:
    """Yield (row index, span) from the Viterbi path, scoring each span against all-OUTSIDE tags."""
    shapes = Shapes.of(texts)
    emissions = tagger.emissions(_extract_features(shapes))
    tags = tagger.viterbi(emissions, shapes.tokens.offsets)
    tagged = np.flatnonzero(tags != OUTSIDE)
    prev_tags = shapes.neighbour(tags, -1)[tagged]
    curr_tags = tags[tagged]
    next_tags = shapes.neighbour(tags, 1)
    is_start = (curr_tags == BEGIN) | (prev_tags == OUTSIDE)
    is_end = next_tags[tagged] != INSIDE

    transitions = tagger.transitions - tagger.transitions[OUTSIDE, OUTSIDE]
    log_odds = (
        emissions[curr_tags, tagged]
        + transitions[prev_tags, curr_tags]
        + is_end * transitions[curr_tags, OUTSIDE]
    )
    scores = np.exp(
        -np.logaddexp(0, -np.add.reduceat(log_odds, np.flatnonzero(is_start)))
    )
    row_indices = shapes.owners[tagged[is_start]]
    byte_offsets = np.stack(
        [shapes.tokens.starts[tagged[is_start]], shapes.tokens.ends[tagged[is_end]]]
    )
    starts, ends = _to_code_point_offsets(texts, byte_offsets, row_indices).tolist()
    for row, *span_fields in zip(row_indices.tolist(), starts, ends, scores.tolist()):
        yield row, Span(TAGGED_KIND, *span_fields)


def _extract_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield windows with a secret, a digit or mixed case, plus every tenth window of each text."""
    for batch in split_text_batches(batches):
        shapes = Shapes.of(Texts.of(batch["text"]))
        tokens = shapes.tokens
        features = _extract_features(shapes).T.astype(np.int32)
        token_bounds = _to_code_point_offsets(
            shapes.texts, np.stack([tokens.starts, tokens.ends]), shapes.owners
        )
        is_candidate = (shapes.traits & DIGIT > 0) | (shapes.restlessness() > 1)
        for start, end, secrets in zip(
            tokens.offsets, tokens.offsets[1:], batch["secrets"]
        ):
            if start < end:
                tags = _spans_to_tags(
                    *token_bounds[:, start:end], secrets.as_py() or []
                )
                yield _build_window_batch(
                    features[start:end], tags, is_candidate[start:end]
                )


def _spans_to_tags(
    starts: np.ndarray, ends: np.ndarray, secrets: list[dict | None]
) -> np.ndarray:
    tags = np.full(len(starts), OUTSIDE, np.int32)
    for secret in secrets:
        if secret and None not in secret.values():
            first_token = np.searchsorted(ends, secret["start"], "right")
            span_tags = tags[first_token : np.searchsorted(starts, secret["end"])]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return tags


def _build_window_batch(
    features: np.ndarray, tags: np.ndarray, is_candidate: np.ndarray
) -> pa.RecordBatch:
    indices = np.arange(-1, len(tags) - 1, WINDOW_TOKENS - 2)[:, None] + np.arange(
        WINDOW_TOKENS
    )
    is_informative = (
        (is_candidate | (tags != OUTSIDE)).take(indices, mode="clip").any(axis=1)
    )
    indices = indices[is_informative | (np.arange(len(indices)) % 10 == 0)]
    in_bounds = (indices >= 0) & (indices < len(tags))
    features = np.where(
        in_bounds[:, :, None], features.take(indices, axis=0, mode="clip"), -1
    )
    features[:, [0, -1]] = -1
    tags = np.where(in_bounds, tags.take(indices, mode="clip"), OUTSIDE)
    row_offsets = np.arange(len(indices) + 1)
    columns = [
        make_list_array(row_offsets * values[0].size, values.ravel())
        for values in (features, tags)
    ]
    return pa.record_batch(columns, ["features", "tags"])
