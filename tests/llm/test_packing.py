"""Test that packings are valid, improve on best-fit where possible, and preserve each document's token IDs."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm import queries
from panelrank.llm.genetic_packing import Island
from panelrank.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from panelrank.session import create_small_dataframe
from tests.comparing import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Best-fit decreasing uses 11 bins of capacity 100 per copy of these lengths; the optimum is 9.
BEST_FIT_WORST_CASE = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def get_sequence_lengths(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def expected_pieces(tokenizer, texts, capacity):
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for piece_index, (start, piece_tokens) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 99))
def test_crossover_assigns_each_item_once_without_empty_or_overfull_bins(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    bin_loads = np.bincount(island.crossover(*island.founders(2)), lengths)
    assert 0 < bin_loads.min() and bin_loads.max() <= 20


def test_genetic_packing_beats_best_fit_regardless_of_row_order(spark):
    lengths = BEST_FIT_WORST_CASE * 2
    (best_fit,) = Island(np.array(lengths), 100, np.random.default_rng(0)).founders(1)
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, piece int, length long")
    )
    packing_settings = PackingSettings(100, generations=100)
    columns = ("doc_id", "sequence_id", "offset", "pool")
    packed_df, repacked_df = (
        pack_pieces(df, packing_settings)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert (
        len(get_sequence_lengths(packed_df.collect(), 100)) <= 20 < best_fit.max() + 1
    )
    assert collect_tuples(packed_df, *columns) == collect_tuples(repacked_df, *columns)


def test_preserves_edge_case_texts_across_multiple_pools(spark, vocabulary, tokenizer):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(80)),
        generate_text(rng, 5000),
    ]
    texts += [" a" * 63, " a" * 64, " a" * 127, "<|endoftext|>"]
    rows = pack_documents(
        documents(spark, texts), vocabulary, PackingSettings(64, pool_pieces=100)
    ).collect()
    actual = sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids) for row in rows
    )
    assert actual == list(expected_pieces(tokenizer, texts, 64))
    assert np.mean(get_sequence_lengths(rows, 64)) > 0.95 * 64


def test_assemble_sequences_concatenates_pieces_in_offset_order(spark):
    rows = [
        (7, 2, 1, 1, 0, [5]),
        (7, 0, 2, 2, 0, [50_000, 0]),
        (7, 3, 1, 3, 0, [5]),
        (8, 0, 4, 1, 1, [6, 7, 8, 0]),
    ]
    schema = "sequence_id long, offset long, length long, doc_id long, start long, ids binary"
    pieces_df = create_small_dataframe(
        spark, [(*row[:-1], np.array(row[-1], "<u4").tobytes()) for row in rows], schema
    )
    pieces_df = with_clashing_columns(pieces_df).withColumns(
        dict.fromkeys(("pieces", "n_tokens"), pieces_df["doc_id"])
    )
    first, second = (
        assemble_sequences(pieces_df.repartition(3)).orderBy("sequence_id").collect()
    )
    assert (first.n_tokens, np.frombuffer(first.ids, "<u4").tolist()) == (
        4,
        [50_000, 0, 5, 5],
    )
    assert (first.pieces, second.pieces) == (
        [(0, 2, 2, 0), (2, 1, 1, 0), (3, 1, 3, 0)],
        [(0, 4, 1, 1)],
    )
    assert assemble_sequences(pieces_df.limit(0)).isEmpty()


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()


def test_query_returns_piece_checksums_and_near_optimal_packing(
    spark, corpus_dir, tokenizer
):
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = queries.sequence_packing(spark, corpus_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer, texts, 2048)
    ]
    assert sorted(tuple(row[:5]) for row in rows) == expected
    assert np.mean(get_sequence_lengths(rows, 2048)) > 0.99 * 2048
