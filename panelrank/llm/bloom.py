"""Bloom filters over arrays of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np

from panelrank.llm.arrays import mix64

BITS_PER_ITEM = 16
NUM_HASHES = 5
CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. An item's bits share one word, so an insert or lookup takes a single memory access."""

    words: np.ndarray

    @classmethod
    def for_items(cls, num_items: int) -> "BloomFilter":
        """Create an empty filter sized for a false positive rate below 1% at ``num_items`` items."""
        return cls(np.zeros(_required_words(num_items), np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        word_indices, masks = probe(hashes, len(self.words))
        np.bitwise_or.at(self.words, word_indices, masks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = probe(hashes, len(self.words))
        return self.words[word_indices] & masks == masks

    def folded(self, max_words: int) -> "BloomFilter":
        """Return a copy folded to at most ``max_words`` words. Folding adds false positives but no false negatives."""
        size = min(len(self.words), 1 << max(max_words, 1).bit_length() - 1)
        return BloomFilter(np.bitwise_or.reduce(self.words.reshape(-1, size), axis=0))


def probe(
    hashes: np.ndarray, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each hash. The filter size ``num_words`` must be a power of two."""
    mixed = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(NUM_HASHES):
        masks |= np.uint64(1) << (mixed >> 6 * i & 63)
    return (mixed >> 6 * NUM_HASHES).view(np.int64) & num_words - 1, masks


def build_duplicate_filter(hashes: np.ndarray, max_words: int) -> BloomFilter:
    """Build a filter that contains every duplicate hash, plus a few false positives.

    One filter tracks the hashes seen so far, and any hash seen again is added to a second filter. The second filter
    is then folded to the size required by the number of duplicates.
    """
    seen = BloomFilter.for_items(len(hashes))
    duplicates = BloomFilter.for_items(len(hashes))
    num_duplicates = 0
    for start in range(0, len(hashes), CHUNK_SIZE):
        distinct, counts = np.unique(
            hashes[start : start + CHUNK_SIZE], return_counts=True
        )
        repeated_hashes = distinct[(counts > 1) | seen.may_hold(distinct)]
        num_duplicates += int(np.count_nonzero(~duplicates.may_hold(repeated_hashes)))
        duplicates.add(repeated_hashes)
        seen.add(distinct)
    return duplicates.folded(min(max_words, _required_words(num_duplicates)))


def _required_words(num_items: int) -> int:
    return 1 << (num_items * BITS_PER_ITEM // 64).bit_length()
