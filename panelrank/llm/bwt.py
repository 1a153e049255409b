"""Build Burrows-Wheeler transforms (BWTs) of small string shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in Egidi and Manzini's
variant (2017), longest common prefix (LCP) lengths are derived from the block boundaries. Each pass here doubles the
sorted prefix length instead of extending it by one symbol, so a depth of 200 takes eight passes.
"""

from dataclasses import dataclass

import numpy as np

from panelrank.llm.arrays import (
    Ragged,
    iter_chunk_bounds,
    lengths_to_offsets,
    run_start_mask,
    find_true_runs,
)

# String terminator; bytes are encoded as their value plus one. Terminators sort by position and never match.
END = 0

# At this size three ranks and a position fit in one sort key, and a shard's arrays fit in the CPU cache.
SHARD_SYMBOLS = 1 << 15


@dataclass(frozen=True)
class MergeLevel:
    """State of one merge pass. Rows are numbered consecutively across shards."""

    depth: int
    block: np.ndarray
    """Block id of each row, equal for rows whose suffixes share their first ``depth`` symbols."""
    onward: np.ndarray
    """Row index of the suffix that starts ``depth`` symbols later."""


def suffix_array(shard: np.ndarray) -> np.ndarray:
    """Return the start positions of a shard's suffixes in lexicographic order."""
    size = len(shard)
    terminators = np.flatnonzero(shard == END)
    rank = shard.astype(np.uint64) + np.uint64(len(terminators))
    rank[terminators] = np.arange(len(terminators))
    positions = np.arange(size, dtype=np.uint64)
    position_bits = (size - 1).bit_length()
    depth = 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        next_depth = (64 - position_bits) // rank_bits * depth
        keys = rank.copy()
        for shift in range(depth, min(next_depth, size), depth):
            keys <<= rank_bits
            keys[:-shift] |= rank[shift:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        is_new_rank = run_start_mask(keys >> position_bits)
        if is_new_rank.all():
            return order
        rank[order], depth = np.cumsum(is_new_rank, dtype=np.uint64), next_depth


def merge(
    transforms: list[np.ndarray], depth: int
) -> tuple[np.ndarray, list[MergeLevel]]:
    """Interleave the rows of several BWTs so that suffixes are sorted by more than their first ``depth`` symbols.

    Reads only the transforms, not the original strings. Rows keep their relative order within a shard: their keys are
    already ascending in every pass, so the stable sort finds one run per shard and only has to merge the runs.
    """
    offsets = lengths_to_offsets([len(transform) for transform in transforms])
    next_rows = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_symbols = np.concatenate(transforms)[next_rows]
    terminators = np.flatnonzero(first_symbols == END)
    block = first_symbols.astype(np.int64) + len(terminators)
    block[terminators], next_rows[terminators] = (
        np.arange(len(terminators)),
        terminators,
    )

    levels = [MergeLevel(1, block, next_rows)]
    while True:
        level = levels[-1]
        keys = level.block << 32
        keys |= level.block[level.onward]
        interleave = np.argsort(keys, kind="stable")
        if 2 * level.depth > depth:
            return interleave, levels
        block = np.empty_like(keys)
        block[interleave] = np.cumsum(run_start_mask(keys[interleave]))
        levels.append(MergeLevel(2 * level.depth, block, level.onward[level.onward]))


def common_prefix_lengths(
    levels: list[MergeLevel], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of the suffixes at each pair of rows, capped at the sum of the level depths."""
    lengths = np.zeros(len(left), np.int64)
    for level in reversed(levels):
        same_block = level.block[left] == level.block[right]
        lengths += same_block * level.depth
        left = np.where(same_block, level.onward[left], left)
        right = np.where(same_block, level.onward[right], right)
    return lengths


def find_repeated_ranges(
    strings: Ragged,
    counts: np.ndarray,
    window_size: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``(string, start, end)`` byte range of each run of repeated ``window_size``-byte windows.

    Every string must be at least ``window_size`` bytes long. ``counts`` gives the number of occurrences of each string.
    """
    symbols = np.insert(strings.values.astype(np.uint16) + 1, strings.offsets[1:], END)
    terminated = Ragged.of_lengths(symbols, strings.lengths + 1)
    transforms, positions = [], []
    for first, last in iter_chunk_bounds(terminated.offsets, shard_symbols):
        shard = terminated.part(first, last).values
        order = suffix_array(shard)
        transforms.append(shard[order - 1])
        positions.append(order + terminated.offsets[first])
    interleave, levels = merge(transforms, window_size)

    # A window is repeated if adjacent rows share it as a prefix, or if its string occurs more than once.
    candidates = np.flatnonzero(~run_start_mask(levels[-1].block[interleave]))
    matches = candidates[
        common_prefix_lengths(
            levels, interleave[candidates - 1], interleave[candidates]
        )
        >= window_size
    ]
    repeated = np.zeros(len(symbols), bool)
    repeated[
        np.concatenate(positions)[interleave[np.concatenate([matches - 1, matches])]]
    ] = True
    run_lengths = np.column_stack(
        [terminated.lengths - window_size, np.full(len(strings), window_size)]
    )
    repeated |= np.repeat(
        np.column_stack([counts > 1, np.zeros(len(strings), bool)]), run_lengths.ravel()
    )

    starts, ends = find_true_runs(repeated)
    string_ids = np.searchsorted(terminated.offsets, starts, "right") - 1
    return (
        string_ids,
        starts - terminated.offsets[string_ids],
        ends + window_size - 1 - terminated.offsets[string_ids],
    )
