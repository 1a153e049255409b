"""Test containment search against a brute-force reference. The benchmark items are synthetic."""

import random

import pytest
import regex

from panelrank.llm import queries, queries_sql
from panelrank.llm.decontamination import (
    WORD_PATTERN,
    ContainmentSettings,
    find_contamination,
)
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, mutate_text, generate_text


def benchmark(spark, texts):
    return (
        documents(spark, texts).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


def brute_force_contamination(texts, items, settings):
    def get_shingles(text):
        words = regex.findall(WORD_PATTERN, (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(settings.shingle_words))))

    return [
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(map(get_shingles, texts))
        for item_id, item_shingles in enumerate(map(get_shingles, items))
        if item_shingles
        and 100 * len(doc_shingles & item_shingles)
        >= settings.min_percent * len(item_shingles)
    ]


@pytest.mark.parametrize(
    "settings", [ContainmentSettings(), ContainmentSettings(3, 50)]
)
def test_matches_brute_force_across_item_sizes_and_thresholds(
    spark, settings, any_group_size
):
    rng = random.Random(7)
    items = [
        generate_text(rng, num_words)
        for num_words in (4, 5, 6, 9, 14, 20, 21, 36, 37, 150)
    ]
    items += [items[4], "la " * 30, *EDGE_CASE_TEXTS]
    truncated_items = [
        " ".join(item.split()[:-num_dropped])
        for item in items[:10]
        for num_dropped in range(1, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *truncated_items,
        *(
            f"{generate_text(rng, 40)} {mutate_text(rng, item, 1)}"
            for item in items[:10] * 3
        ),
    ]
    texts += [
        f"{generate_text(rng, 60_000)} {items[1]}",
        items[5].upper().replace(" ", ",\n"),
        " ".join(items[:12] * 2),
    ]
    actual = collect_tuples(
        find_contamination(documents(spark, texts), benchmark(spark, items), settings)
    )
    assert (
        actual == brute_force_contamination(texts, items, settings) and len(actual) > 40
    )


def test_detects_items_dominated_by_boilerplate(spark):
    rng = random.Random(8)
    instruction = generate_text(rng, 30)
    items = [
        f"{instruction} {generate_text(rng, num_words)}" for num_words in range(20)
    ]
    texts = [instruction, items[-1], instruction[:-30]]
    actual = collect_tuples(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert actual == brute_force_contamination(texts, items, ContainmentSettings())


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    texts = ["one two three four five six"]
    assert find_contamination(documents(spark, []), benchmark(spark, texts)).isEmpty()
    assert find_contamination(documents(spark, texts), benchmark(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    actual = queries.decontamination(spark, corpus_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.CONTAINED_ITEMS, corpus_dir))
    assert actual.num_rows
