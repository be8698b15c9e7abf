"""Compute and merge Burrows-Wheeler transforms (BWTs) of small shards of strings.

The merge follows Holt and McMillan (2014): the rows of each shard keep their order, and each pass refines only the
interleave between shards. As in Egidi and Manzini (2017), the pass that first separates two adjacent rows bounds the
length of their longest common prefix (LCP). Each pass here doubles the depth instead of adding one symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Byte b is encoded as symbol b + 1. Symbol 0 is the string terminator and matches nothing, not even another terminator.
_SYMBOL_BITS = 9


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of a shard, with one row per suffix in sorted order.

    `preceding` is the transform itself: the symbol before each suffix. `positions` is the suffix array: the offset of
    each suffix in the concatenated strings, each followed by its terminator.
    """

    preceding: np.ndarray
    positions: np.ndarray


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute the BWT of one or more strings by prefix doubling. Equal suffixes keep the order of their strings."""
    terminator_indices = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + 1
    symbols[terminator_indices] = 0
    rank = symbols.astype(np.int64) + len(terminator_indices)
    rank[terminator_indices] = np.arange(len(terminator_indices))
    depth = 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        keys = rank.copy()
        for offset in range(depth, depth * (63 // rank_bits), depth):
            keys <<= rank_bits
            keys[:-offset] |= rank[offset:]
        depth *= 63 // rank_bits
        order = np.argsort(keys)
        rank, tied = _compute_dense_ranks(keys, order)
        if not tied.any():
            return BurrowsWheelerTransform(symbols[order - 1], order)


def merge_transforms(
    shards: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs by their first `depth` symbols, without needing the original texts.

    Rows are numbered consecutively across shards. Returns the row indices in merged order and a lower bound on each
    row's LCP with the previous row: `depth` if they share that many symbols, otherwise at least half the true LCP.
    """
    offsets = np.cumsum([0, *map(len, shards)])
    # Inverse LF mapping: dropping a symbol from the k-th row that starts with it gives the k-th row that it precedes.
    inverse_lf = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(shards, offsets)
        ]
    )
    first_column = np.concatenate(shards)[inverse_lf].astype(np.int64)
    terminator_indices = np.flatnonzero(first_column == 0)
    first_column[terminator_indices] = np.arange(-len(terminator_indices), 0)

    interleave = np.argsort(first_column, kind="stable")
    rank, tied = _compute_dense_ranks(first_column, interleave)
    lcp = tied.astype(np.int32)
    symbols = first_column.clip(min=0)
    jump_table = inverse_lf
    current_depth = 1
    row_bits = len(first_column).bit_length()
    for binary_digit in f"{depth:b}"[1:]:
        keys = rank << row_bits | rank.take(jump_table)
        jump_table = jump_table.take(jump_table)
        current_depth = 2 * current_depth
        terminated = None
        if binary_digit == "1":
            next_symbols = symbols.take(jump_table)
            keys = keys << _SYMBOL_BITS | next_symbols
            terminated = next_symbols == 0
            jump_table = inverse_lf.take(jump_table)
            current_depth = current_depth + 1
        # Keys are already sorted within each shard, so this only merges one sorted run per shard.
        interleave = np.argsort(keys, kind="stable")
        rank, tied = _compute_dense_ranks(keys, interleave, terminated)
        if not tied.any():
            break
        np.maximum(lcp, tied * np.int32(current_depth), out=lcp)
    return interleave, lcp


def _compute_dense_ranks(
    keys: np.ndarray, order: np.ndarray, unique_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank and, in `order`, whether it ties with the previous key. Keys in `unique_mask` never tie."""
    sorted_keys = keys.take(order)
    tied = np.concatenate([[False], sorted_keys[1:] == sorted_keys[:-1]])
    if unique_mask is not None:
        tied &= ~unique_mask.take(order)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(~tied) - 1
    return rank, tied
