"""Test BWT merging against a full suffix sort, and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm import bwt, queries
from panelrank.llm.arrays import Ragged
from panelrank.llm.suffix_dedup import RepeatSettings, remove_duplicate_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    mutate_text,
    generate_text,
)

BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), min_size=9, max_size=30).map(bytes),
    min_size=1,
    max_size=6,
)


def brute_force_suffix_dedup(texts, window_bytes):
    contents = [
        text if isinstance(text, bytes) else (text or "").encode() for text in texts
    ]
    window_counts = Counter(
        data[start : start + window_bytes]
        for data in contents
        for start in range(len(data) - window_bytes + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_bytes + 1):
            if window_counts[content[start : start + window_bytes]] > 1:
                duplicate_mask[start : start + window_bytes] = b"\1" * window_bytes
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                len(content),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=4))
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = np.concatenate(
            [[*(byte + 1 for byte in string), bwt.END] for string in strings]
        ).astype(np.uint16)
        shard_suffixes, suffix_array = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ], bwt.suffix_array(symbols)
        transforms.append(symbols[suffix_array - 1])
        suffixes += [shard_suffixes[position] for position in suffix_array]
    interleave, levels = bwt.merge(transforms, 31)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    expected = [len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])]
    assert (
        bwt.common_prefix_lengths(levels, interleave[:-1], interleave[1:]).tolist()
        == expected
    )


@settings(deadline=None)
@given(BYTE_STRINGS, st.integers(1, 9), st.integers(1, 2))
def test_repeated_ranges_cover_exactly_the_duplicate_windows(
    strings, window_bytes, first_copy_count
):
    copy_counts = np.array([first_copy_count] + [1] * (len(strings) - 1))
    actual = bwt.find_repeated_ranges(
        Ragged.of_bytes(pa.array(strings)), copy_counts, window_bytes, shard_symbols=40
    )
    expected = brute_force_suffix_dedup(
        strings + strings[: first_copy_count - 1], window_bytes
    )[: len(strings)]
    assert {
        (string_index, offset)
        for string_index, start, end in zip(*actual)
        for offset in range(start, end)
    } == {
        (string_index, offset)
        for string_index, (_, spans, _) in enumerate(expected)
        for span in spans
        for offset in range(*span)
    }


@pytest.mark.parametrize(
    "chosen",
    [RepeatSettings(), RepeatSettings(pieces_per_anchor=3), RepeatSettings(16, 5)],
)
def test_dedup_matches_brute_force_on_edge_case_texts(spark, chosen):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    text_to_split = generate_text(rng, 50)
    digits = "".join(rng.choices("0123456789", k=399))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(12)
        ),
        *(
            long_text,
            mutate_text(rng, long_text[5000:9000], 9),
            "ab" * 2000,
            "q" * 200,
            "z" * 201,
        ),
        *(
            f"<{digits[:200]}>",
            f"[{digits[:200]}]",
            f"<{digits[200:]}>",
            f"[{digits[200:]}]",
        ),
        *(text_to_split[:150], text_to_split[150:300], text_to_split),
        *(
            (generate_text(rng, 99).replace("é", "e")[:period] * 99)[: period + 200]
            for period in range(7, 300, 3)
        ),
    ]
    actual = collect_by_doc_id(
        remove_duplicate_substrings(documents(spark, texts), chosen),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == brute_force_suffix_dedup(texts, chosen.window_bytes)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_query_returns_sha256_of_deduplicated_text(spark, corpus_dir):
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for n_bytes, spans, deduplicated in brute_force_suffix_dedup(texts, 200)
    ]
    assert (
        collect_by_doc_id(
            queries.suffix_dedup(spark, corpus_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
