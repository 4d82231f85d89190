"""Build suffix arrays by two-stage sorting (Itoh and Tanaka, 1999), and their LCP arrays."""

import numpy as np

from wardlake.llm.kernels.batches import Texts

# Texts are concatenated as symbols: 0 is the final sentinel, 1 ends each text, bytes start at 2.
_SEPARATOR, _FIRST_BYTE, _ALPHABET = 1, 2, 258
_CODE_BITS, _CODES_PER_KEY = 10, 6


def mark_repeated_windows(texts: Texts, length: int) -> np.ndarray:
    """Flag each byte that starts a repeated window of `length` bytes. Windows never span texts."""
    symbols = concat_as_symbols(texts)
    suffix_array = build_suffix_array(symbols)
    matches = np.flatnonzero(build_lcp_array(symbols, suffix_array) >= length)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array[matches]] = is_repeated[suffix_array[matches - 1]] = True
    return is_repeated[symbols >= _FIRST_BYTE]


def mark_repeated_int_windows(sequences: Texts, length: int) -> np.ndarray:
    """Like `mark_repeated_windows`, for non-negative integers that may not fit in a byte.

    Each is encoded as 7-bit digits. The first digit has its high bit set to keep matches aligned.
    """
    width = max(1, (int(sequences.data.max(initial=0)).bit_length() + 6) // 7)
    digits = (sequences.data[:, None] >> 7 * np.arange(width) & 0x7F).astype(np.uint8)
    digits[:, 0] |= 0x80
    return mark_repeated_windows(
        Texts(digits.ravel(), width * sequences.offsets), width * length
    )[::width]


def concat_as_symbols(texts: Texts) -> np.ndarray:
    """Concatenate the texts into one symbol array, with separators and a final sentinel."""
    symbols = np.insert(
        texts.data + np.uint16(_FIRST_BYTE), texts.offsets[1:], _SEPARATOR
    )
    return np.append(symbols, np.uint16(0))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Only the *S-type* suffixes, those smaller than their successors, are sorted by comparison. The
    order of the remaining *L-type* suffixes is induced from theirs.
    """
    # A suffix is S-type if the next different symbol is greater; the last one counts as S-type.
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[run_ends] < symbols[run_ends + 1]
    is_s_type = np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)
    return _induce_l_type_suffixes(
        symbols, is_s_type, _sort_s_type_suffixes(symbols, is_s_type)
    )


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one.

    Prefixes stop at text boundaries. If both suffixes are preceded by the same byte, their LCP is
    one less than that of the pair starting there. Only other pairs are compared, 8 bytes at a time.
    """
    positions = np.arange(len(symbols))
    boundaries = np.flatnonzero(symbols < _FIRST_BYTE)
    remaining_bytes = np.repeat(boundaries, np.diff(boundaries, prepend=-1)) - positions
    prev_suffix = np.empty_like(suffix_array)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    prev_symbol = np.roll(symbols, 1)
    starts = np.flatnonzero(
        (prev_symbol != prev_symbol[prev_suffix]) | (prev_symbol < _FIRST_BYTE)
    )

    data = np.append((symbols - _FIRST_BYTE).astype(np.uint8), np.zeros(8, np.uint8))
    eight_bytes = np.ndarray(len(symbols), "<u8", data, strides=(1,)).copy()
    match_ends = np.zeros_like(suffix_array)
    prev_starts = prev_suffix[starts]
    depth = 0
    limit = np.minimum(remaining_bytes[starts], remaining_bytes[prev_starts])
    while starts.size:
        diff_bits = eight_bytes[starts + depth] ^ eight_bytes[prev_starts + depth]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        match_ends[starts] = starts + np.minimum(
            matched_bytes.astype(np.int64) + depth, limit
        )
        depth += 8
        active = np.flatnonzero((matched_bytes == 8) & (depth < limit))
        starts = starts[active]
        prev_starts = prev_starts[active]
        limit = limit[active]
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def _sort_s_type_suffixes(symbols: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Stage one: sort S-type suffixes by symbols up to the next one, then by prefix doubling."""
    starts = np.flatnonzero(is_s_type)
    # Among suffixes with the same first symbol, L-type sorts before S-type.
    codes = np.append(
        symbols.astype(np.int64) << 1 | is_s_type, np.zeros(_CODES_PER_KEY, np.int64)
    )

    def pack_keys(positions: np.ndarray, count: int) -> np.ndarray:
        keys = codes[positions]
        for offset in range(1, count):
            keys = keys << _CODE_BITS | codes[offset:][positions]
        return keys

    ranks = np.zeros(len(starts), np.int64)
    all_indices = np.arange(len(starts))
    tied = _refine_ranks(
        ranks,
        all_indices,
        pack_keys(starts, _CODES_PER_KEY),
        _CODES_PER_KEY * _CODE_BITS,
    )
    gaps = np.diff(starts, append=starts[-1])
    pending = tied
    depth = _CODES_PER_KEY
    while (pending := pending[gaps[pending] >= depth]).size:
        pending = _refine_ranks(
            ranks, pending, pack_keys(starts[pending] + depth, 3), 3 * _CODE_BITS
        )
        depth += 3
    stride = 1
    while tied.size:
        tied = _refine_ranks(ranks, tied, ranks[tied + stride], 31)
        stride *= 2
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranks] = starts
    return sorted_starts


def _refine_ranks(
    ranks: np.ndarray, indices: np.ndarray, keys: np.ndarray, key_bits: int
) -> np.ndarray:
    """Break ties in `ranks[indices]` by `keys`, in place, and return the indices still tied."""
    keys = ranks[indices] << key_bits | keys
    order = np.argsort(keys)
    indices, keys = indices[order], keys[order]
    positions = np.arange(len(indices))
    old_ranks = keys >> key_bits
    is_rank_start = np.ones(len(indices), bool)
    is_key_start = np.ones(len(indices) + 1, bool)
    is_rank_start[1:], is_key_start[1:-1] = (
        old_ranks[1:] != old_ranks[:-1],
        keys[1:] != keys[:-1],
    )
    rank_offsets = np.maximum.accumulate(
        positions * is_key_start[:-1]
    ) - np.maximum.accumulate(positions * is_rank_start)
    ranks[indices] = old_ranks + rank_offsets
    return indices[~(is_key_start[:-1] & is_key_start[1:])]


def _induce_l_type_suffixes(
    symbols: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan buckets left to right, placing each L-type predecessor at its bucket head."""
    sizes = np.bincount(symbols, minlength=_ALPHABET)
    l_type_sizes = sizes - np.bincount(symbols[s_suffixes], minlength=_ALPHABET)
    bucket_ends = np.cumsum(sizes)
    bucket_heads = bucket_ends - sizes
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[
        np.arange(len(s_suffixes)) + np.cumsum(l_type_sizes)[symbols[s_suffixes]]
    ] = s_suffixes
    # The bucket of each suffix's predecessor if that is L-type, else 0.
    predecessor_buckets = np.roll(symbols * ~is_s_type, 1)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        buckets = predecessor_buckets[suffixes]
        counts = np.bincount(buckets, minlength=_ALPHABET)
        insert_order = np.argsort(buckets, kind="stable")[counts[0] :]
        counts[0] = 0
        bucket_heads[:] += counts
        slots = np.repeat(bucket_heads - np.cumsum(counts), counts) + np.arange(
            len(insert_order)
        )
        suffix_array[slots] = suffixes[insert_order] - 1

    for bucket in np.flatnonzero(sizes):
        cursor = bucket_ends[bucket] - sizes[bucket]
        while cursor < (head := bucket_heads[bucket]):
            induce_predecessors(suffix_array[cursor:head])
            cursor = head
        induce_predecessors(suffix_array[cursor : bucket_ends[bucket]])
    return suffix_array
