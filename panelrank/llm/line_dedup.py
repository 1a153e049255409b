"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and disclaimers.

Most lines are unique, so two Bloom filters are used to avoid shuffling them:

1. The filters are hash-partitioned into enough slices to bound the size of each. All line hashes are shuffled to their
   slices as packed arrays, eight bytes per hash. A hash already in the seen-once filter is added to the seen-twice
   (duplicate) filter.
2. The seen-once filter grows with the corpus and stays on the executors. The duplicate filter is folded to at most
   ``filter_bytes`` and broadcast. A saturated filter yields more false positives but does not change the result.
3. Candidate lines are shuffled by text to compute exact document counts and select the document that keeps each line.
   Only documents that may have lines removed are shuffled for the final join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from panelrank.llm import bloom
from panelrank.llm.arrays import Ragged, iter_chunks
from panelrank.llm.corpus import deduplicate_by_key
from panelrank.llm.execution import (
    Batches,
    map_batches,
    map_groups,
    shuffle_partitions,
    bloom_filter_join,
    materialize,
    materialize_with_sum,
)

CHUNK_BYTES = 1 << 23
BLANK_PATTERN = r"\A[\x20\x09-\x0D]*\z"

# Spark reads materialized rows thousands at a time regardless of size, so keep rows of packed hashes small.
STORED_ROW_BYTES = 1 << 10


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for line-level deduplication.

    A line with at least ``min_chars`` characters that appears in at least ``min_documents`` documents is kept only in
    the one with the lowest id, or the highest if ``keep_first`` is false.

    The remaining settings only bound memory: ``filter_bytes`` caps the broadcast filter size, and ``slice_hashes`` is
    the approximate limit on hashes per slice.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_first: bool = True
    filter_bytes: int = 1 << 27
    slice_hashes: int = 1 << 23

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("A line is shared only if at least two documents have it.")
        if self.slice_hashes < 1:
            raise ValueError("A slice must hold at least one hash.")


def dedup_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, original ``n_lines``, ``n_dropped`` and the deduplicated ``text``.

    Texts are split on line feeds. Lines are compared by a key with ASCII whitespace trimmed and A-Z lowercased, and
    ``min_chars`` counts the code points of that key. The document selected to keep a line retains every occurrence of
    it; all occurrences in other documents are removed.

    A null or empty text counts as one empty line. Rows with the same id are treated as one document and counted once.
    Rows with a null id and any extra columns are ignored.
    """
    unique_docs = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return _dedup_lines_with_source_row(unique_docs, settings).drop("row")


def drop_duplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Replace each document's ``text`` with the output of ``dedup_lines``, preserving all other columns.

    Documents with no lines removed are returned unchanged. Documents left blank by deduplication are dropped.
    """
    deduped = _dedup_lines_with_source_row(deduplicate_by_key(docs), settings)
    is_unchanged = col("n_dropped") == 0
    row = when(is_unchanged, col("row")).otherwise(
        col("row").withField("text", col("text"))
    )
    return (
        deduped.filter(is_unchanged | ~col("text").rlike(BLANK_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def _dedup_lines_with_source_row(
    source_df: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the ``dedup_lines`` output plus each document's original columns in a ``row`` struct."""
    docs = source_df.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        struct("*").alias("row"),
    )
    texts = docs.drop("row")
    duplicate_filter = source_df.sparkSession.sparkContext.broadcast(
        _build_duplicate_line_filter(texts, settings)
    )
    candidates = materialize(
        map_batches(
            texts,
            _find_candidate_lines,
            "key binary, doc_id long, lines array<int>",
            duplicate_filter,
            settings,
        )
    )

    retained_doc_id = (F.min if settings.keep_first else F.max)("doc_id").alias(
        "keeper"
    )
    doc_counts = candidates.groupBy("key").agg(
        count("*").alias("documents"), retained_doc_id
    )
    duplicate_keys = materialize(
        doc_counts.filter(col("documents") >= settings.min_documents)
    )
    duplicates = candidates.join(duplicate_keys, "key").filter("doc_id != keeper")
    lines_to_drop = duplicates.groupBy("doc_id").agg(
        flatten(collect_list("lines")).alias("dropped")
    )

    newline_count = octet_length("text") - octet_length(
        replace("text", lit("\n"), lit(""))
    )
    # Wrap the lines in a one-element array so the text is split once rather than once per line.
    deduped_text = transform(array(split("text", "\n")), _join_remaining_lines)[0]
    return bloom_filter_join(docs, lines_to_drop, "doc_id", "left").select(
        "doc_id",
        (newline_count + 1).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        when(col("dropped").isNull(), col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        "row",
    )


def _join_remaining_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    return array_join(transform(retained_indices, lambda i: lines[i]), "\n")


def _build_duplicate_line_filter(
    texts: DataFrame, settings: LineDedupSettings
) -> Ragged:
    """Build the Bloom filter of duplicate lines and return its 64-bit words, one row per slice."""
    line_hashes = map_batches(texts, _hash_lines, "hashes binary", settings)
    materialized, total_bytes = materialize_with_sum(
        line_hashes, octet_length("hashes")
    )
    n_slices = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / 8 / settings.slice_hashes),
    )
    partitioned = map_batches(
        materialized, _partition_hashes, "slice long, hashes binary", n_slices
    )
    words_per_slice = settings.filter_bytes // 8 // n_slices
    filter_slices = map_groups(
        partitioned,
        ["slice"],
        _build_filter_slice,
        "slice long, words binary",
        words_per_slice,
    )
    words = [np.zeros(1, np.uint64)] * n_slices
    for slice_id, buffer in filter_slices.collect():
        words[slice_id] = np.frombuffer(buffer, np.uint64)
    return Ragged.of_lengths(
        np.concatenate(words), [len(slice_words) for slice_words in words]
    )


def _iter_line_keys(chunk: pa.RecordBatch) -> Iterator[list[bytes]]:
    """Yield each text's normalized line keys. Uses ``bytes`` methods deliberately, as they only affect ASCII."""
    for text in chunk["text"].cast(pa.large_binary()):
        yield list(map(bytes.strip, text.as_py().lower().split(b"\n")))


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def _cap_at_two_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Keep at most two copies of each hash: enough to detect duplicates without frequent lines inflating a batch."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    return np.repeat(unique_hashes, np.minimum(counts, 2))


def _hash_lines(batches: Batches, settings: LineDedupSettings) -> Batches:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        keys = [
            key
            for lines in _iter_line_keys(chunk)
            for key in set(lines)
            if len(key) >= settings.min_chars
        ]
        hash_bytes = _cap_at_two_occurrences(_hash_keys(keys)).view(np.uint8)
        offsets = np.append(
            np.arange(0, len(hash_bytes), STORED_ROW_BYTES), len(hash_bytes)
        )
        yield pa.record_batch({"hashes": Ragged(hash_bytes, offsets).to_binary()})


def _partition_hashes(batches: Batches, slices: int) -> Batches:
    for batch in batches:
        hashes = _cap_at_two_occurrences(
            Ragged.of_bytes(batch["hashes"]).values.view(np.uint64)
        )
        slice_ids = (hashes % np.uint64(slices)).view(np.int64)
        unique_slice_ids, counts = np.unique(slice_ids, return_counts=True)
        packed = Ragged.of_lengths(
            hashes[np.argsort(slice_ids)].view(np.uint8), 8 * counts
        )
        yield pa.record_batch({"slice": unique_slice_ids, "hashes": packed.to_binary()})


def _build_filter_slice(group: pa.Table, max_words: int) -> pa.Table:
    duplicate_filter = bloom.build_duplicate_filter(
        Ragged.of_bytes(group["hashes"]).values.view(np.uint64), max_words
    )
    return pa.table(
        {"slice": group["slice"][:1], "words": [duplicate_filter.words.tobytes()]}
    )


def _find_candidate_lines(
    batches: Batches, repeats: Broadcast, settings: LineDedupSettings
) -> Batches:
    filter_slices = repeats.value
    for chunk in iter_chunks(batches):
        keys_by_doc = list(_iter_line_keys(chunk))
        keys = [key for lines in keys_by_doc for key in lines]
        hashes = Ragged.of_lengths(
            _hash_keys(keys), [len(lines) for lines in keys_by_doc]
        )
        slice_ids = (hashes.values % np.uint64(len(filter_slices))).view(np.int64)
        word_indices, masks = bloom.probe(
            hashes.values, filter_slices.lengths[slice_ids]
        )
        hits = np.flatnonzero(
            filter_slices.values[filter_slices.offsets[slice_ids] + word_indices]
            & masks
            == masks
        )
        rows = hashes.owners[hits]

        candidates: dict[tuple[int, bytes], list[int]] = {}
        for row, line_idx in zip(rows.tolist(), (hits - hashes.offsets[rows]).tolist()):
            if (
                len(keys_by_doc[row][line_idx].decode(errors="replace"))
                >= settings.min_chars
            ):
                candidates.setdefault((row, keys_by_doc[row][line_idx]), []).append(
                    line_idx
                )
        yield pa.record_batch(
            {
                "key": pa.array([key for _, key in candidates], pa.binary()),
                "doc_id": chunk["doc_id"].take(
                    pa.array([row for row, _ in candidates], pa.int64())
                ),
                "lines": pa.array(list(candidates.values()), pa.list_(pa.int32())),
            }
        )
