"""Suffix array construction, longest common prefix (LCP) array construction and substring search for one shard."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from lendtally.llm.arrays import run_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``symbols`` in lexicographic order. Symbols must be non-negative.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting"). Suffixes that share their first
    ``depth`` symbols form a group, ranked by its last slot in the array. Sorting a group by the ranks of the
    suffixes ``depth`` positions later doubles the depth. Singleton groups are final and are skipped in later rounds.
    """
    size = len(symbols)
    index_bits = np.uint64(size.bit_length())
    keys, depth = _pack_prefix_keys(symbols, 64 - size.bit_length())
    slots = suffixes = np.arange(size, dtype=np.int32)
    order = np.empty(size, np.int32)
    # Ranks are 1-based. The extra entry with rank 0 is the empty suffix, which sorts before all others.
    ranks = np.zeros(size + 1, np.uint32)
    while len(suffixes):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        new_ranks = np.repeat(slots[group_offsets[1:] - 1] + 1, group_sizes)
        order[slots], ranks[suffixes] = suffixes, new_ranks

        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted].astype(np.uint64) << index_bits
        keys |= ranks[min(depth, size) :].take(suffixes, mode="clip")
        depth *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each suffix in the suffix array ``order`` and its predecessor.

    Based on Kasai et al. ("Linear-time longest-common-prefix computation"): in text order, the LCP decreases by at
    most one from one suffix to the next. It decreases by exactly one if a match continues with the predecessor also
    advancing by one, so only the remaining (irreducible) suffixes are compared, in a single vectorized batch.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )

    irreducible = np.flatnonzero(~is_reducible)
    match_ends = positions.copy()
    match_ends[irreducible] += _match_lengths(
        data, irreducible, predecessors[irreducible].astype(np.int64)
    )
    return (np.maximum.accumulate(match_ends) - positions)[order]


def occurs(text: bytes, order: np.ndarray, wanted: bytes) -> bool:
    """Return whether any suffix in the sorted ``order`` starts with ``wanted``, using binary search."""

    def get_prefix(start: int) -> bytes:
        return text[start : start + len(wanted)]

    slot = bisect_left(order.data, wanted, key=get_prefix)
    return slot < len(order) and get_prefix(order[slot]) == wanted


def _pack_prefix_keys(symbols: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into a zero-padded key. Return the keys and symbols per key."""
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = max(1, key_bits // symbol_bits)
    padded = np.concatenate(
        (symbols.astype(np.uint64) + np.uint64(1), np.zeros(depth, np.uint64))
    )
    keys = np.zeros(len(symbols), np.uint64)
    for offset in range(depth):
        keys <<= np.uint64(symbol_bits)
        keys |= padded[offset : offset + len(symbols)]
    return keys, depth


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. If a pair fits in 64 bits, a packed sort is several times faster than argsort."""
    if int(keys.max()).bit_length() + index_bits > 64:
        sort_order = np.argsort(keys)
        return keys[sort_order], suffixes[sort_order]
    packed = keys << index_bits
    packed |= suffixes.astype(np.uint64)
    packed.sort()
    return packed >> index_bits, (packed & np.uint64(2 ** int(index_bits) - 1)).view(
        np.int64
    )


def _match_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions, comparing eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int32)
    active, offset = np.arange(len(left_starts)), 0
    while len(active):
        diff_bits = (
            words[left_starts[active] + offset] ^ words[right_starts[active] + offset]
        )
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        offset += 8
        active = active[(diff_bits == 0) & (offset < max_lengths[active])]
    return np.minimum(lengths, max_lengths).astype(np.int32)
