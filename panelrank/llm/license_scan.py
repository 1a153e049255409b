"""Detect license text in documents using a word-level suffix automaton built from license templates.

Each text is streamed through the automaton once, giving the longest template match that ends at each word. Long matches
that follow each other in both the text and a template are then chained, so a notice is still detected when names have
been filled in or words have been changed. The scan requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrank.llm.arrays import (
    Ragged,
    ranges,
    iter_chunks,
    find_true_runs,
    word_hashes,
)
from panelrank.llm.automaton import SuffixAutomaton
from panelrank.llm.corpus import get_document_texts
from panelrank.llm.execution import Batches, map_batches
from panelrank.llm.license_templates import DEFAULT_TEMPLATES, Template

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
UNKNOWN = -1

SPAN_FIELDS = ("start", "end", "template_start", "template_end")
MATCH_TYPE = pa.struct(
    {"label": pa.string(), "template": pa.string(), "coverage": pa.float64()}
    | dict.fromkeys(SPAN_FIELDS, pa.int64())
)
SCHEMA = (
    "doc_id long, n_words long, matches array<struct<label: string, template: string, coverage: double, "
    "start: long, end: long, template_start: long, template_end: long>>"
)


@dataclass(frozen=True)
class ChainSettings:
    """Thresholds for chaining exact matches.

    Matches of at least ``min_words`` words are chained across gaps of up to ``max_gap`` words. A chain must cover at
    least the fraction ``min_coverage`` of its template.
    """

    min_words: int = 4
    max_gap: int = 15
    min_coverage: float = 0.6


class Chain(NamedTuple):
    """A text span from word ``start`` to ``end`` that matches ``covered`` words of a template span."""

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and license ``matches`` sorted by start position.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Each match has the ``label`` and
    name of its ``template``, the fraction of template words covered, and its spans in the text and the template as
    zero-based, end-exclusive word offsets. Every occurrence of a phrase is a match. Overlapping matches of other
    templates are resolved by most words covered, then highest coverage, then template order.

    Null or empty texts have no words and no matches, and long texts are not truncated. Rows with the same id are
    treated as one document. Rows with a null id and any extra columns are ignored.
    """
    return map_batches(
        get_document_texts(docs),
        _scan_batches,
        SCHEMA,
        LicenseMatcher(templates, settings),
    )


def _scan_batches(batches: Batches, matcher: "LicenseMatcher") -> Batches:
    for chunk in iter_chunks(batches):
        words = word_hashes(Ragged.of_bytes(chunk["text"]), SEPARATORS)
        matches = pa.array(matcher.matches(words), pa.list_(MATCH_TYPE))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_words": words.lengths, "matches": matches}
        )


class LicenseMatcher:
    """Match texts against templates using a suffix automaton whose size is linear in the templates' word count."""

    def __init__(self, templates: Sequence[Template], settings: ChainSettings):
        words = word_hashes(
            Ragged.of_bytes(pa.array([t.text for t in templates], pa.string())),
            SEPARATORS,
        )
        if not templates or not words.lengths.all():
            raise ValueError("A scan needs templates, and each of them needs words.")
        tokens, vocabulary = pd.factorize(words.values)
        self._templates = list(templates)
        self._sizes = words.lengths.tolist()
        self._settings = settings
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(
            [sequence.tolist() for sequence in Ragged(tokens, words.offsets)]
        )
        self._shortest = min(settings.min_words, *self._sizes)

    def matches(self, words: Ragged) -> list[list[tuple]]:
        """Return the license matches in each text, given its word hashes."""
        results = [[] for _ in range(len(words))]
        for text_idx, hits in groupby(self._long_stretches(words), key=itemgetter(0)):
            hits = [hit[1:] for hit in hits]
            chains = sorted(
                [*self._phrases(hits), *self._notices(hits)], key=lambda x: x[1].start
            )
            results[text_idx] = [
                self._describe(template_idx, chain) for template_idx, chain in chains
            ]
        return results

    def _long_stretches(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(text_idx, end, length, state)`` for each position whose match reaches the minimum length."""
        tokens = np.insert(
            self._vocabulary.get_indexer(words.values), words.offsets[1:], UNKNOWN
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        # An unknown word resets the automaton, so short runs of known words can be skipped.
        starts, ends = find_true_runs(tokens != UNKNOWN)
        is_long_run = ends - starts >= self._shortest
        positions = ranges(starts[is_long_run], (ends + 1 - starts)[is_long_run])
        states, lengths = np.array(
            self._automaton.matching_statistics(tokens[positions].tolist()), np.int64
        )
        mask = lengths >= self._shortest
        rows = np.searchsorted(offsets, positions[mask], "right") - 1
        return zip(
            *(
                arr.tolist()
                for arr in (
                    rows,
                    positions[mask] + 1 - offsets[rows],
                    lengths[mask],
                    states[mask],
                )
            )
        )

    def _phrases(self, hits: list[tuple[int, int, int]]) -> Iterator[tuple[int, Chain]]:
        for end, length, state in hits:
            for template_idx in self._automaton.whole_sequences(state, length):
                if self._templates[template_idx].phrase:
                    size = self._sizes[template_idx]
                    yield template_idx, Chain(size, end - size, end, 0, size)

    def _notices(self, hits: list[tuple[int, int, int]]) -> Iterator[tuple[int, Chain]]:
        anchors: dict[int, list[Chain]] = {}
        non_maximal = {(end - 1, length - 1) for end, length, _ in hits}
        for end, length, state in hits:
            if length >= self._settings.min_words and (end, length) not in non_maximal:
                for template_idx, pos in self._automaton.places(state):
                    if not self._templates[template_idx].phrase:
                        anchors.setdefault(template_idx, []).append(
                            Chain(length, end - length, end, pos - length, pos)
                        )

        chains = [
            (template_idx, chain)
            for template_idx, template_anchors in anchors.items()
            for chain in chain_matches(template_anchors, self._settings.max_gap)
            if chain.covered >= self._settings.min_coverage * self._sizes[template_idx]
        ]
        matched_positions: set[int] = set()
        for template_idx, chain in sorted(
            chains, key=lambda x: (-x[1].covered, self._sizes[x[0]], x[0])
        ):
            if matched_positions.isdisjoint(range(chain.start, chain.end)):
                matched_positions.update(range(chain.start, chain.end))
                yield template_idx, chain

    def _describe(self, template_idx: int, chain: Chain) -> tuple:
        template = self._templates[template_idx]
        return (
            template.label,
            template.name,
            chain.covered / self._sizes[template_idx],
            *chain[1:],
        )


def chain_matches(anchors: list[Chain], max_gap: int) -> list[Chain]:
    """Return the highest-coverage chain ending at each anchor. Anchors are exact matches, sorted by end position."""
    chains: list[Chain] = []
    for anchor in anchors:
        best = anchor
        for previous in reversed(chains):
            if anchor.start - previous.end > max_gap:
                break
            gain = min(
                anchor.covered,
                anchor.end - previous.end,
                anchor.template_end - previous.template_end,
            )
            can_extend = (
                gain > 0 and anchor.template_start - previous.template_end <= max_gap
            )
            if can_extend and previous.covered + gain > best.covered:
                best = previous._replace(
                    covered=previous.covered + gain,
                    end=anchor.end,
                    template_end=anchor.template_end,
                )
        chains.append(best)
    return chains
