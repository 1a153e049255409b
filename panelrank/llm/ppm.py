"""Byte-level prediction by partial matching (PPM) with a static model.

Each byte is encoded in the longest context in which it was observed, after escaping from each longer context. Escapes
use method C (Moffat, 1990): a context with d distinct bytes in n observations has escape probability d / (n + d). Bytes
predicted by a longer context are excluded from shorter ones, and the empty context backs off to a uniform distribution.

An n-gram is packed into an integer: a leading 1 followed by its bytes in text order.
"""

from dataclasses import dataclass

import numpy as np

from panelrank.llm.arrays import Ragged

MAX_ORDER = 6
EMPTY = 1

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

# All byte values plus an end-of-text symbol. That symbol is never counted, so every context has one to escape to.
ALPHABET_SIZE = 257


def newest(ngrams, length: int):
    """Return the ``length``-byte suffix of a packed n-gram, or of each n-gram in an array."""
    return ngrams & ((1 << 8 * length) - 1) | 1 << 8 * length


def extract_ngrams(texts: Ragged, order: int) -> Ragged:
    """Return one packed n-gram per byte of each text: the preceding ``order`` bytes followed by that byte."""
    ngrams = np.full(len(texts.values), EMPTY, np.int64)
    shifted, lags = texts.values, [texts.values]
    for _ in range(order):
        shifted = np.roll(shifted, 1)
        shifted[texts.starts[texts.lengths > 0]] = PADDING_BYTE
        lags.append(shifted)
    for lagged_bytes in reversed(lags):
        ngrams <<= 8
        ngrams |= lagged_bytes
    return Ragged(ngrams, texts.offsets)


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, stored as sorted arrays. Each node is a context plus a byte observed after it."""

    order: int
    nodes: np.ndarray
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray
    """Escape cost of each context in bits, minus the bits saved by excluding its bytes from the next shorter one."""

    @classmethod
    def from_counts(
        cls, order: int, nodes: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build a model from counts of n-grams of up to ``order + 1`` bytes, which must include all their suffixes."""
        sort_indices = np.argsort(nodes)
        nodes = nodes[sort_indices]
        counts = counts[sort_indices]
        contexts, context_indices, distinct_counts = np.unique(
            nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts) + distinct_counts
        probs = counts / totals[context_indices]

        backoff_probs = np.full(len(nodes), 1 / ALPHABET_SIZE)
        for length in range(1, order + 1):
            order_mask = nodes >> 8 * (length + 1) == EMPTY
            backoff_probs[order_mask] = probs[
                np.searchsorted(nodes, newest(nodes[order_mask], length))
            ]
        remaining_mass = 1 - np.bincount(context_indices, backoff_probs)
        return cls(
            order,
            nodes,
            -np.log2(probs),
            contexts,
            np.log2(remaining_mass * totals / distinct_counts),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each ``order + 1``-byte n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self.order + 1, 0, -1):
            suffixes = newest(ngrams[pending], length)
            has_node, node_indices = _find_in_sorted(self.nodes, suffixes)
            bits[pending[has_node]] += self.node_bits[node_indices]
            pending = pending[~has_node]
            has_context, context_indices = _find_in_sorted(
                self.contexts, suffixes[~has_node] >> 8
            )
            bits[pending[has_context]] += self.escape_bits[context_indices]
        bits[pending] += np.log2(ALPHABET_SIZE)
        return bits


def _find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries present in ``sorted_values``, and the indices at which they were found."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]
