"""Exact deduplication of long substrings using merged Burrows-Wheeler transforms (BWTs).

A single BWT over the whole corpus would shuffle every byte on each refinement pass. Instead, the corpus is partitioned
so that identical windows are always processed by the same task:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of length ``anchor_bytes``. Identical windows
   have the same anchor and adjacent windows usually do, so each text splits into short overlapping *pieces* with one
   anchor each.
2. A piece can only contain a duplicate if its anchor occurs more than once, possibly within that piece. Identical
   pieces are counted and fetched only once.
3. Each task builds a BWT per shard of its pieces, merges them, and extracts the duplicate ranges.
4. If a skewed anchor has too many distinct pieces for one task, they are split recursively with longer anchors. This
   terminates because an anchor spanning the whole window has only one piece.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, lit, sort_array, struct

from panelrank.llm import bwt
from panelrank.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    iter_chunk_bounds,
    sliding_uint64,
    hash_spans,
    to_list_array,
    ranges,
    run_start_mask,
    iter_chunks,
)
from panelrank.llm.corpus import get_document_texts
from panelrank.llm.execution import (
    Batches,
    materialize_lookup,
    map_batches,
    spread,
    materialize,
)

SPLIT_CHUNK_BYTES = 1 << 16
MERGE_BYTES = 2 * bwt.SHARD_SYMBOLS - 2048

# Maximum windows per piece, since periodic text can keep the same anchor indefinitely.
PIECE_WINDOWS = 256

# The longest window whose pieces still leave room for two ranks and a position in a shard's sort key.
MAX_WINDOW_BYTES = 1 << 20

PIECE_KEY = ["anchor", "digest"]


@dataclass(frozen=True)
class RepeatSettings:
    """Substring deduplication settings. Only ``window_bytes`` affects the result; the others control partitioning."""

    window_bytes: int = 200
    anchor_bytes: int = 64
    pieces_per_anchor: int = 1024

    def __post_init__(self):
        if not 1 <= self.anchor_bytes <= self.window_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"Lengths must satisfy 1 <= anchor_bytes <= window_bytes <= {MAX_WINDOW_BYTES}."
            )

    def with_longer_anchors(self) -> "RepeatSettings":
        return replace(
            self,
            anchor_bytes=self.window_bytes
            - (self.window_bytes - self.anchor_bytes) // 8,
        )


def remove_duplicate_substrings(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove long duplicated substrings from each document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as ``(start, end)``, and the remaining bytes as ``kept``.

    A byte of the UTF-8 text is removed if it falls in a window that also occurs at another position, in the same or
    any other document, including overlapping occurrences. All occurrences are removed, and windows never cross
    document boundaries. Spans are maximal and end-exclusive. They may split a character, so ``kept`` is binary.

    Null text is treated as empty, and text shorter than the window is unchanged. Repeated rows with the same id count
    as one document, not as duplicate text. Rows with a null id and extra columns are ignored.
    """
    texts = get_document_texts(docs).select(col("doc_id").alias("id"), "text")
    duplicate_ranges = _find_duplicate_ranges(
        texts.withColumn("copies", lit(1).cast("long")), settings
    )
    ranges_by_doc = duplicate_ranges.groupBy("id").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(texts.join(ranges_by_doc, "id", "left"), _remove_spans, schema)


def _find_duplicate_ranges(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return ``(id, start, end)`` byte ranges covering all duplicated windows in ``(id, text, copies)`` rows."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, copies long, start int, length int, "
    pieces = materialize(
        map_batches(
            texts,
            _find_pieces,
            schema + "anchor long, digest long, recurs boolean",
            settings,
        )
    )
    is_repeated = ((F.sum("copies") > 1) | bool_or("recurs")).alias("twice")
    repeated_anchors = materialize(
        pieces.groupBy("anchor").agg(is_repeated).filter("twice").select("anchor")
    )
    candidates = materialize(pieces.join(repeated_anchors, "anchor", "left_semi"))

    representative = F.min(struct("id", "start", "length")).alias("example")
    distinct_pieces = materialize(
        candidates.groupBy(*PIECE_KEY).agg(
            F.sum("copies").alias("copies"), representative
        )
    )
    pieces_by_text = distinct_pieces.groupBy("example.id").agg(
        collect_list(
            struct("example.start", "example.length", *PIECE_KEY, "copies")
        ).alias("pieces")
    )
    sources = (
        texts.select("id", "text")
        .join(pieces_by_text, "id")
        .select("text", sort_array("pieces").alias("pieces"))
    )
    piece_texts = map_batches(
        sources, _fetch_pieces, "anchor long, digest long, copies long, text binary"
    )

    piece_counts = distinct_pieces.groupBy("anchor").count()
    skewed_anchors = materialize_lookup(
        piece_counts.filter(col("count") > settings.pieces_per_anchor).select("anchor")
    )
    if settings.anchor_bytes == settings.window_bytes or skewed_anchors.isEmpty():
        piece_ranges = _find_repeats_in_pieces(piece_texts, settings)
    else:
        piece_texts = materialize(piece_texts)
        skewed_pieces = piece_texts.join(skewed_anchors, "anchor", "left_semi").select(
            struct(*PIECE_KEY).alias("id"), "text", "copies"
        )
        skewed_ranges = _find_duplicate_ranges(
            skewed_pieces, settings.with_longer_anchors()
        ).select("id.*", "start", "end")
        piece_ranges = _find_repeats_in_pieces(
            piece_texts.join(skewed_anchors, "anchor", "left_anti"), settings
        ).unionByName(skewed_ranges)

    occurrences = candidates.select(*PIECE_KEY, "id", col("start").alias("base")).join(
        materialize(piece_ranges), PIECE_KEY
    )
    return occurrences.select(
        "id", *((col("base") + col(bound)).alias(bound) for bound in ("start", "end"))
    )


def _find_repeats_in_pieces(pieces: DataFrame, settings: RepeatSettings) -> DataFrame:
    by_anchor = spread(pieces, "anchor").sortWithinPartitions("anchor")
    return map_batches(
        by_anchor,
        _merge_shards,
        "anchor long, digest long, start long, end long",
        settings,
    )


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    width = 8 if length >= 8 else 1
    hashes = (
        sliding_uint64(content)[:-7] if width == 8 else content.astype(np.uint64)
    ) * GOLDEN_RATIO_64
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= GOLDEN_RATIO_64
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_pieces(batches: Batches, settings: RepeatSettings) -> Batches:
    for batch in batches:
        piece_batches = [
            pieces
            for chunk in iter_chunks([batch], SPLIT_CHUNK_BYTES)
            if (pieces := _extract_pieces(chunk, settings))
        ]
        if piece_batches:
            yield from pa.Table.from_batches(
                piece_batches
            ).combine_chunks().to_batches()


def _extract_pieces(
    chunk: pa.RecordBatch, settings: RepeatSettings
) -> pa.RecordBatch | None:
    texts = Ragged.of_bytes(chunk["text"])
    window = settings.window_bytes
    if texts.lengths.max() < window:
        return None
    hashes = _substring_hashes(texts.values, settings.anchor_bytes)
    anchors = _sliding_minima(hashes, window - settings.anchor_bytes + 1)
    is_run_start = run_start_mask(anchors)
    # If a window starts with its anchor and the next window has the same anchor, that anchor must occur again.
    recurrences = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
    )
    is_run_start[texts.starts[texts.starts < len(is_run_start)]] = True
    run_starts = np.flatnonzero(is_run_start)
    row_indices = np.searchsorted(texts.offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(anchors)),
        texts.offsets[row_indices + 1] - window + 1,
    )

    counts = np.maximum(-((run_starts - run_ends) // PIECE_WINDOWS), 0)
    starts = np.repeat(run_starts, counts) + PIECE_WINDOWS * ranges(0, counts)
    row_indices = np.repeat(row_indices, counts)
    lengths = (
        np.minimum(np.repeat(run_ends, counts) - starts, PIECE_WINDOWS) + window - 1
    )
    return pa.record_batch(
        {
            "id": chunk["id"].take(row_indices),
            "copies": chunk["copies"].take(row_indices),
            "start": (starts - texts.offsets[row_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "digest": hash_spans(texts.values, starts, lengths).view(np.int64),
            "recurs": recurrences.searchsorted(starts)
            < recurrences.searchsorted(starts + lengths - window),
        }
    )


def _fetch_pieces(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        texts, pieces = Ragged.of_bytes(chunk["text"]), chunk["pieces"].flatten()
        starts = Ragged.of_lists(chunk["pieces"], "start")
        lengths = pieces.field("length").to_numpy()
        content = texts.values[
            ranges(texts.offsets[starts.owners] + starts.values, lengths)
        ]
        keys = {name: pieces.field(name) for name in (*PIECE_KEY, "copies")}
        yield pa.record_batch(
            keys | {"text": Ragged.of_lengths(content, lengths).to_binary()}
        )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch rows so that no anchor spans multiple batches. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        anchors = combined["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def _merge_shards(batches: Batches, settings: RepeatSettings) -> Batches:
    for batch in _rebatch_by_anchor(batches):
        pieces = Ragged.of_bytes(batch["text"])
        copies = batch["copies"].to_numpy()
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(pieces)
        )
        for first_anchor, last_anchor in iter_chunk_bounds(
            pieces.offsets[bounds], MERGE_BYTES
        ):
            low, high = bounds[first_anchor], bounds[last_anchor]
            piece_indices, starts, ends = bwt.find_repeated_ranges(
                pieces.part(low, high), copies[low:high], settings.window_bytes
            )
            keys = {name: batch[name].take(piece_indices + low) for name in PIECE_KEY}
            yield pa.record_batch(keys | {"start": starts, "end": ends})


def _remove_spans(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        texts = Ragged.of_bytes(chunk["text"])
        starts, ends = _merge_ranges(
            texts,
            *(Ragged.of_lists(chunk["ranges"], bound) for bound in ("start", "end")),
        )
        base_offsets = texts.offsets[starts.owners]
        bounds = np.column_stack(
            [starts.values + base_offsets, ends.values + base_offsets]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(texts.values)),
        )
        spans = pa.StructArray.from_arrays(
            [starts.values, ends.values], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["id"],
                "n_bytes": texts.lengths,
                "spans": to_list_array(spans, starts.offsets),
                "kept": Ragged.of_lengths(
                    texts.values[keep_mask], texts.lengths - ends.sums() + starts.sums()
                ).to_binary(),
            }
        )


def _merge_ranges(texts: Ragged, starts: Ragged, ends: Ragged) -> tuple[Ragged, Ragged]:
    """Merge overlapping or adjacent ranges per text. A one-byte gap between texts prevents merging across them."""
    base_offsets = texts.offsets + np.arange(len(texts.offsets))
    shift = base_offsets[starts.owners]
    low = np.sort(starts.values + shift)
    high = np.sort(ends.values + shift)
    is_span_start = np.ones(len(low), bool)
    is_span_start[1:] = low[1:] > high[:-1]
    offsets = np.searchsorted(low[is_span_start], base_offsets)
    return Ragged((low - shift)[is_span_start], offsets), Ragged(
        (high - shift)[np.roll(is_span_start, -1)], offsets
    )
