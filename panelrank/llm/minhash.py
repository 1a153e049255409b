"""Compute shingle sets and MinHash signatures for batches of texts.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): a single hash per shingle, whose range is divided
into bins. Empty bins are filled by optimal densification (Shrivastava, 2017).
"""

from functools import cache

import numpy as np
import pandas as pd

from panelrank.llm.arrays import (
    ASCII_WHITESPACE,
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    word_hashes,
)

# Number of shingles compared per matrix multiplication. Small enough that counts stay exact in float32.
OVERLAP_COLUMNS = 4096


def shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words = word_hashes(texts, ASCII_WHITESPACE)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    rolling_hashes = padded.copy()
    for step in range(1, shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[:-step] += padded[step:]
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    padded_starts = words.starts + (shingle_size - 1) * np.arange(len(words))
    shingles = Ragged.of_lengths(
        mix64(rolling_hashes[ranges(padded_starts, counts)]), counts
    )
    for text_shingles in shingles:
        text_shingles.sort()
    is_first_occurrence = run_start_mask(shingles.values)
    is_first_occurrence[shingles.starts[counts > 0]] = True
    return Ragged(
        shingles.values[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[shingles.offsets],
    )


def set_digests(sets: Ragged) -> Ragged:
    """Return a 16-byte digest for each set. Equal sets have equal digests."""
    checksums = np.column_stack(
        [sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums()]
    )
    return Ragged(checksums.view(np.uint8).ravel(), 16 * np.arange(len(sets) + 1))


def signatures(sets: Ragged, bins: int) -> np.ndarray:
    """Return a MinHash signature of ``bins`` values for each set.

    The probability that two sets collide in a given bin equals their Jaccard similarity.
    """
    flat_indices = sets.owners * bins + (
        (sets.values >> 32) * np.uint64(bins) >> 32
    ).view(np.int64)
    is_bin_min = run_start_mask(flat_indices)
    values = np.zeros((len(sets), bins), np.uint64)
    is_filled = np.zeros((len(sets), bins), bool)
    np.put(values, flat_indices[is_bin_min], sets.values[is_bin_min])
    np.put(is_filled, flat_indices[is_bin_min], True)

    probe_ranks = _probe_attempts(bins)
    for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
        nonempty = np.flatnonzero(is_filled[row])
        empty = np.flatnonzero(~is_filled[row])
        values[row, empty] = values[
            row, nonempty[probe_ranks[empty].take(nonempty, axis=1).argmin(axis=1)]
        ]
    return values


@cache
def _probe_attempts(bins: int) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` is the attempt on which bin ``i`` probes bin ``j`` during densification.

    Each bin has an independent probe order. An empty bin copies the value of the first non-empty bin it probes.
    """
    hashes = mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(bins, bins)
    return hashes.argsort(axis=1).astype(np.int32)


def band_keys(signature_matrix: np.ndarray, bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each signature. Different bands produce different keys."""
    keys = np.broadcast_to(
        np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64,
        (len(signature_matrix), bands),
    )
    for block in np.split(signature_matrix, signature_matrix.shape[1] // bands, axis=1):
        keys = mix64(keys + block)
    return keys.view(np.int64)


def intersection_sizes(sets: Ragged, probe_indices: np.ndarray) -> np.ndarray:
    """Return the exact intersection size between each set in ``probe_indices`` and every other set."""
    codes, _ = pd.factorize(sets.values)
    is_shared = np.bincount(codes) > 1
    mask = is_shared[codes]
    rows, (block_ids, columns) = sets.owners[mask], np.divmod(
        lengths_to_offsets(is_shared)[codes[mask]], OVERLAP_COLUMNS
    )
    counts = np.zeros((len(probe_indices), len(sets)), np.int64)
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        membership = np.zeros((len(sets), columns[in_block].max() + 1), np.float32)
        membership[rows[in_block], columns[in_block]] = 1
        counts += (membership[probe_indices] @ membership.T).astype(np.int64)
    return counts
