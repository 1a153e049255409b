"""Test MinHash similarity estimates and compare near-duplicate groups with a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelrank.llm import minhash, queries, queries_sql
from panelrank.llm.arrays import Ragged
from panelrank.llm.near_dedup import NearDuplicateSettings, group_near_duplicates
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    mutate_text,
    generate_text,
)


def compute_reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_near_dedup(texts, settings):
    shingle_sets, roots = [
        compute_reference_shingles(text, settings.shingle_words) for text in texts
    ], list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= settings.min_percent * len(left | right):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (len(shingles), root, root == doc_id)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def make_shingle_sets(texts, width=1):
    return minhash.shingle_sets(Ragged.of_bytes(pa.array(texts)), width)


@pytest.mark.parametrize("words", [3, 30, 900])
def test_signatures_estimate_jaccard_similarity_despite_empty_bins(words):
    pairs = [(range(words), range(words // 3, words + words // 3))] * 200
    texts = [
        " ".join(f"{pair_id}-{word}" for word in side)
        for pair_id, pair in enumerate(pairs)
        for side in pair
    ]
    shingle_sets = make_shingle_sets(texts)
    signatures = minhash.signatures(shingle_sets, 120)
    assert all(
        set(signature) <= set(shingles)
        for signature, shingles in zip(signatures, shingle_sets)
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_intersection_sizes_are_exact_across_multiple_matrix_products():
    rng = random.Random(5)
    texts = [
        mutate_text(rng, generate_text(random.Random(0), 10_000), 50 * i)
        for i in range(4)
    ]
    expected = [
        len(
            compute_reference_shingles(texts[0], 3)
            & compute_reference_shingles(text, 3)
        )
        for text in texts[1:]
    ]
    assert (
        minhash.intersection_sizes(make_shingle_sets(texts, 3), np.array([0]))[
            0, 1:
        ].tolist()
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [NearDuplicateSettings(), NearDuplicateSettings(3, 85, tile_documents=12)],
)
def test_groups_match_brute_force(spark, settings):
    rng = random.Random(6)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 90_000)
    mutation_chain = [generate_text(rng, 150)]
    for _ in range(12):
        mutation_chain.append(mutate_text(rng, mutation_chain[-1], 3))
    texts = [
        *(mutate_text(rng, base_text, rng.randint(0, 6)) for _ in range(60)),
        *mutation_chain,
    ]
    texts += [
        long_text,
        mutate_text(rng, long_text, 99),
        *(
            f"{long_text[:900]} {generate_text(rng, n_words)}"
            for n_words in range(4, 60)
        ),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É é",
        "é é",
    ]
    rng.shuffle(texts)
    actual = collect_by_doc_id(
        group_near_duplicates(documents(spark, texts), settings),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == brute_force_near_dedup(texts, settings)


def test_links_near_duplicates_when_neither_matches_their_only_bucket_center(spark):
    settings = NearDuplicateSettings(1, 85, band_rows=1, miss_chance=0.5)
    words = [f"w{i}" for i in range(80)]
    min_hash_word = words.pop(int(np.argmin(make_shingle_sets(words).values)))
    parts = [words[:19], words[20:39], words[20:36], words[40:59], words[40:55]]
    grouped_df = group_near_duplicates(
        documents(spark, [" ".join([min_hash_word, *part]) for part in parts]), settings
    )
    assert settings.bands == 1 and collect_by_doc_id(grouped_df, "component_id") == [
        0,
        1,
        1,
        3,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, corpus_dir):
    assert_same_rows(
        queries.near_dedup(spark, corpus_dir),
        run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, corpus_dir),
    )
