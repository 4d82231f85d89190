"""Shared pattern matching, span and redaction utilities for the PII and secret scanners."""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.documents import select_id_and_text
from wardlake.llm.kernels.batches import split_text_batches


class Span(NamedTuple):
    """A detection covering code points [`start`, `end`), with a score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


# Takes a text column and returns spans keyed by row index, omitting rows with no spans.
SpanFinder = Callable[[pa.Array], Mapping[int, list[Span]]]

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Pattern:
    """A regex that finds candidate spans of one kind, and a predicate that validates them.

    The expression must be valid in both Python and RE2. If it starts with a repeated character
    class, pass that class as `opening` so a long run is tried once instead of at every position.
    """

    kind: str
    expression: str
    confirms: Callable[[re.Match], bool] = bool
    opening: str | None = None

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield valid leftmost non-overlapping matches. Rejected matches are not rescanned."""
        lookbehind = f"(?<!{self.opening})" if self.opening else ""
        regex, guarded_regex = (
            re.compile(prefix + self.expression, re.ASCII)
            for prefix in ("", lookbehind)
        )
        pos = 0
        while match := regex.match(text, pos) or guarded_regex.search(text, pos):
            pos = match.end()
            if self.confirms(match):
                yield match


def find_validated_matches(
    texts: pa.Array, patterns: Sequence[Pattern]
) -> Iterator[tuple[int, Pattern, re.Match]]:
    """Yield (row index, pattern, match) for every validated match, in pattern order.

    Arrow's linear-time regex engine prefilters the texts, so Python scans only those that match.
    """
    combined_regex = "|".join(f"(?:{pattern.expression})" for pattern in patterns)
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, combined_regex))
    candidates = texts.take(row_indices)
    for pattern in patterns:
        has_match = pc.match_substring_regex(candidates, pattern.expression)
        for row, text in zip(
            row_indices.filter(has_match).to_pylist(),
            decode_texts(candidates.filter(has_match)),
        ):
            for match in pattern.matches(text):
                yield row, pattern, match


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def merge_spans(primary: Iterable[Span], secondary: Iterable[Span]) -> list[Span]:
    """Return all `primary` spans plus the `secondary` spans not contained in any of them.

    The result is sorted by start offset, and ties keep their input order.
    """
    primary = sorted(primary, key=lambda span: span.start)
    starts = [span.start for span in primary]
    max_ends = [0, *accumulate((span.end for span in primary), max)]
    uncovered = [
        span
        for span in secondary
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(primary + uncovered, key=lambda span: span.start)


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans share the first span's placeholder."""
    parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            parts += [text[pos : span.start], f"[{span.kind.upper()}]"]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


def scan_documents(docs: DataFrame, finder: SpanFinder, redact: bool) -> DataFrame:
    """Return each document's `doc_id`, `spans` and optional `redacted` text, without a shuffle."""
    fields = {"doc_id": pa.int64(), "spans": _SPANS_ARROW_TYPE}
    schema = pa.schema(fields | {"redacted": pa.string()} if redact else fields)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            spans_by_row = finder(batch["text"])
            spans = [spans_by_row.get(row, []) for row in range(len(batch))]
            columns = [batch["doc_id"], pa.array(spans, _SPANS_ARROW_TYPE)]
            if redact:
                columns.append(
                    pa.array(
                        map(redacted, decode_texts(batch["text"]), spans), pa.string()
                    )
                )
            yield pa.record_batch(columns, schema=schema)

    return select_id_and_text(docs).mapInArrow(scan_batches, from_arrow_schema(schema))
