"""Tokenise texts into words and punctuation, and extract word-shape features for each token."""

import string
from dataclasses import dataclass

import numpy as np

from wardlake.llm.kernels.batches import (
    IS_SPACE,
    TO_LOWER,
    SpanHasher,
    Texts,
    Tokens,
    make_byte_mask,
    mix64,
)

# Bit flags for the character types that can occur in a word.
LOWER = 1
UPPER = 2
DIGIT = 4
NON_ASCII = 8
NON_HEX = 16
_CHAR_FLAGS = (
    LOWER * make_byte_mask(string.ascii_lowercase.encode())
    + UPPER * make_byte_mask(string.ascii_uppercase.encode())
    + DIGIT * make_byte_mask(string.digits.encode())
    + NON_ASCII * make_byte_mask(bytes(range(128, 256)))
    + NON_HEX
    * (
        make_byte_mask(string.ascii_letters.encode())
        & ~make_byte_mask(string.hexdigits.encode())
    )
).astype(np.uint8)
# Whitespace is class 0 and word bytes are class 1; each punctuation byte has its own class.
_CHAR_CLASSES = np.select(
    [IS_SPACE, _CHAR_FLAGS > 0], [0, 1], np.arange(256) + 2
).astype(np.uint8)
_LENGTH_BUCKETS = np.digitize(np.arange(65), [2, 3, 4, 6, 8, 12, 16, 20, 28, 40, 64])


@dataclass(frozen=True)
class Shapes:
    """Token shapes for a text batch. Tokens are runs of alphanumerics or one punctuation mark."""

    texts: Texts
    tokens: Tokens
    owners: np.ndarray
    lower_cased: SpanHasher
    traits: np.ndarray  # bitwise OR of a word's character flags; 0 for punctuation
    outlines: (
        np.ndarray
    )  # packed shape: flags or punctuation byte, length bucket, adjacency bit

    @classmethod
    def of(cls, texts: Texts) -> "Shapes":
        """Tokenise whole texts and compute the shape of each token."""
        tokens = texts.runs(_CHAR_CLASSES.take(texts.data))
        starts, ends = tokens.starts, tokens.ends
        byte_flags = _CHAR_FLAGS.take(texts.data)
        first_bytes = texts.data[starts].astype(np.int64)
        token_flags = np.bitwise_or.reduceat(byte_flags, starts)
        text_ids = tokens.owners()
        is_adjacent = np.zeros(len(starts), bool)
        is_adjacent[1:] = (starts[1:] == ends[:-1]) & (text_ids[1:] == text_ids[:-1])
        token_types = np.where(token_flags > 0, token_flags, first_bytes + 32)
        shape_codes = (
            token_types << 5
            | _LENGTH_BUCKETS.take(ends - starts, mode="clip") << 1
            | is_adjacent
        )
        lowercase_hasher = SpanHasher(TO_LOWER.take(texts.data))
        return cls(
            texts,
            tokens,
            text_ids,
            lowercase_hasher,
            token_flags,
            shape_codes.astype(np.uint64),
        )

    def words(self) -> np.ndarray:
        """Return a hash of each token, with A-Z lower-cased."""
        return self.lower_cased(self.tokens.starts, self.tokens.ends)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and `length`-byte prefix hash of each token over `length` bytes."""
        long_tokens = np.flatnonzero(self.tokens.ends - self.tokens.starts > length)
        starts = self.tokens.starts[long_tokens]
        return self.owners[long_tokens], self.lower_cased(starts, starts + length)

    def neighbour(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` tokens ahead of each token, or 0 outside its text."""
        shifted = np.zeros_like(values)
        ahead = slice(abs(offset), None)
        behind = slice(None, -abs(offset))
        source, target = (ahead, behind) if offset > 0 else (behind, ahead)
        np.copyto(
            shifted[target],
            values[source],
            where=self.owners[target] == self.owners[source],
        )
        return shifted

    def restlessness(self) -> np.ndarray:
        """Count each word's transitions between lower case, upper case and digits, binned 0-4."""
        char_types = _CHAR_FLAGS.take(self.texts.data) & (LOWER | UPPER | DIGIT)
        transitions = np.flatnonzero(
            (char_types[1:] != char_types[:-1])
            & (char_types[1:] > 0)
            & (char_types[:-1] > 0)
        )
        token_indices = np.searchsorted(self.tokens.ends, transitions, "right")
        token_indices = token_indices[transitions + 1 < self.tokens.ends[token_indices]]
        counts = np.bincount(token_indices, minlength=len(self.owners))
        return np.digitize(np.arange(9), [1, 2, 4, 8]).take(counts, mode="clip")

    def openings(self) -> np.ndarray:
        """Return each token's three-byte prefix as an integer; 0 for tokens under eight bytes."""
        prefixes = np.zeros(len(self.owners), np.uint64)
        long_tokens = np.flatnonzero(self.tokens.ends - self.tokens.starts >= 8)
        prefix_bytes = self.texts.data[
            self.tokens.starts[long_tokens, None] + np.arange(3)
        ]
        prefixes[long_tokens] = prefix_bytes @ 256 ** np.arange(3)
        return prefixes

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's tokens selected by `mask`."""
        counts = np.diff(self.tokens.offsets)
        return np.bincount(self.owners[mask], minlength=len(counts)) / np.maximum(
            counts, 1
        )


def hash_features(
    family: int, components: tuple[np.ndarray, ...], bits: int
) -> np.ndarray:
    """Hash each combination of `components` to `bits` bits, seeded by the feature `family`."""
    hashes = mix64(np.array([family + 1]))
    for component in components:
        hashes = mix64(hashes + component.astype(np.uint64, copy=False))
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
