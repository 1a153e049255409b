"""Batch tokenization using a ``tokenizers`` file.

Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at those boundaries and each distinct
word is encoded only once. This produces the same ids as encoding the full text and is several times faster.
"""

import json
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelrank.llm.arrays import ASCII_WHITESPACE, Ragged, iter_chunk_bounds, translate

DEFAULT_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 1 << 22
CALL_BYTES = 1 << 14
CACHE_BYTES = 1 << 24

BLANK, SOLID, ALPHANUMERIC, STOP = 1, 2, 4, 8
BOUNDARY_PUNCTUATION = b",."

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the tasks so that executors do not need a copy of the file.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text instead of special ids.
    """

    definition: str = field(repr=False)
    plain_specials: bool = True

    @classmethod
    def from_file(
        cls, path: str | None = None, plain_specials: bool = True
    ) -> "Vocabulary":
        """Load the tokenizer at ``path``, defaulting to the byte-level BPE file in ``TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"), plain_specials)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as 32-bit token ids without adding special tokens, truncating or padding."""
        return _get_encoder(self).encode(texts)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> "_Encoder":
    return _Encoder(vocabulary)


class _Encoder:
    """Tokenizer wrapper that caches token ids for the first words it sees, which tend to include the frequent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = vocabulary.plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._classes = _byte_classes(json.loads(vocabulary.definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Ragged) -> Ragged:
        if self._classes is None:
            return self._encode_each(texts)
        boundaries = _find_word_boundaries(texts, self._classes)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = Ragged.of_lists(self._look_up(words.dictionary).take(words.indices))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for an array of distinct words, encoding only the cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, self._encode_each(Ragged.of_bytes(new_words)).to_lists()]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_each(self, texts: Ragged) -> Ragged:
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for start, end in iter_chunk_bounds(texts.offsets, CALL_BYTES):
            decoded = [
                text.decode(errors="replace")
                for text in texts.part(start, end).to_binary().to_numpy(False)
            ]
            encoding = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=end - start
                )
            )
        return Ragged.of_lengths(np.concatenate(ids), np.concatenate(lengths))


def _byte_classes(definition: dict) -> bytes | None:
    """Build the byte class table for word splitting, or return ``None`` if the tokenizer's boundaries are unknown."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    token_contents = [token["content"].encode() for token in added_tokens]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or set(b"".join(token_contents)) & set(ASCII_WHITESPACE + BOUNDARY_PUNCTUATION)
    ):
        return None
    ambiguous_bytes = UNICODE_SPACE_LEAD_BYTES + bytes(
        content[0] for content in token_contents
    )
    return bytes(
        BLANK * (byte in ASCII_WHITESPACE)
        + SOLID * (byte > ord(" ") and byte not in ambiguous_bytes)
        + ALPHANUMERIC * (chr(byte) in string.ascii_letters + string.digits)
        + STOP * (byte in BOUNDARY_PUNCTUATION)
        for byte in range(256)
    )


def _find_word_boundaries(texts: Ragged, byte_classes: bytes) -> np.ndarray:
    """Return the text boundaries plus offsets where the pre-tokenizer always splits, regardless of context.

    Splits occur before the last whitespace byte preceding non-whitespace, after that byte if it is a newline, and
    between an alphanumeric character and a comma or period.
    """
    flags = translate(texts.values, byte_classes)
    is_interior = np.ones(len(flags) + 1, bool)
    is_interior[texts.offsets] = False
    space_before_text = (
        (flags[:-1] & BLANK > 0) & (flags[1:] & SOLID > 0) & is_interior[1:-1]
    )
    is_boundary = ~is_interior
    is_boundary[:-2] |= space_before_text
    is_boundary[1:-1] |= space_before_text & (texts.values[:-1] == ord("\n"))
    is_boundary[1:-1] |= (flags[:-1] & ALPHANUMERIC > 0) & (flags[1:] & STOP > 0)
    return np.flatnonzero(is_boundary)
