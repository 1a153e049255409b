"""Test the Bloom filter guarantees, and line deduplication against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from panelrank.llm import bloom, queries, queries_sql
from panelrank.llm.line_dedup import (
    LineDedupSettings,
    _build_duplicate_line_filter,
    dedup_lines,
    drop_duplicate_lines,
)
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

SMALL_SLICE_SETTINGS = LineDedupSettings(slice_hashes=2)


def brute_force_line_dedup(texts, settings):
    def normalize(line):
        return line.encode().strip().lower().decode()

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(lines_by_doc):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line_key: (min if settings.keep_first else max)(doc_ids)
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= settings.min_chars
        and len(doc_ids) >= settings.min_documents
    }
    retained_by_doc = [
        [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in enumerate(lines_by_doc)
    ]
    return [
        (len(lines), len(lines) - len(retained_lines), "\n".join(retained_lines))
        for lines, retained_lines in zip(lines_by_doc, retained_by_doc)
    ]


def test_duplicate_filter_has_few_false_positives_and_no_false_negatives():
    hashes = np.random.default_rng(10).integers(2**64, size=200_000, dtype=np.uint64)
    hash_stream = np.concatenate([hashes[:10], hashes, hashes[10:5000]])
    large_filter = bloom.build_duplicate_filter(hash_stream, 2**20)
    small_filter = bloom.build_duplicate_filter(hash_stream, 100)
    assert (
        large_filter.may_hold(hashes[:5000]).all()
        and large_filter.may_hold(hashes[5000:]).mean() < 0.02
    )
    assert (
        small_filter.may_hold(hashes[:5000]).all()
        and len(small_filter.words) <= 100 < len(large_filter.words) <= 4096
    )


@pytest.mark.parametrize(
    "settings",
    [
        LineDedupSettings(),
        LineDedupSettings(keep_first=False, filter_bytes=8),
        LineDedupSettings(0, 2),
        SMALL_SLICE_SETTINGS,
    ],
)
def test_dedup_lines_matches_brute_force_on_edge_cases(spark, settings):
    rng = random.Random(11)
    footer = "Terms Of Use apply to every page of this site"
    borderline_duplicate = "y" * 40
    lines = [
        footer,
        f" \t{footer.upper()}\r",
        f"\xa0{footer}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    texts = [
        "\n".join(rng.choices([*lines, generate_text(rng, 9)], k=rng.randint(1, 7)))
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[f"{borderline_duplicate}\n{borderline_duplicate}"] * 4,
        "\n".join([footer, "mine"] * 30_000),
        footer,
    ]
    actual = collect_by_doc_id(
        dedup_lines(documents(spark, texts), settings), "n_lines", "n_dropped", "text"
    )
    assert actual == brute_force_line_dedup(texts, settings)


@pytest.mark.parametrize("lines", [3000, 9000])
def test_slice_count_scales_with_distinct_lines_not_duplicates(spark, lines):
    text_expr = "concat(lpad(id, 40, '0'), '\n', repeat('x', 40)) AS text"
    docs_df = spark.range(0, lines, 1, 2).selectExpr("id AS doc_id", text_expr)
    assert (
        len(_build_duplicate_line_filter(docs_df, LineDedupSettings(slice_hashes=100)))
        == lines // 100 + 1
    )


def test_texts_with_only_short_lines_are_unchanged(spark):
    assert (
        collect_by_doc_id(
            dedup_lines(documents(spark, ["a\nb"] * 6)), "n_dropped", "text"
        )
        == [(0, "a\nb")] * 6
    )


def test_drop_duplicate_lines_preserves_schema_and_drops_only_emptied_documents(spark):
    docs_df = documents(spark, ["menu\nfirst", "menu\nsecond", "MENU\n ", None, ""])
    deduplicated_df = drop_duplicate_lines(
        docs_df, LineDedupSettings(min_chars=4, min_documents=2)
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (0, "menu\nfirst"),
        (1, "second"),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.line_dedup(spark, corpus_dir),
        run_sql(queries_sql.DEDUPLICATED_LINES, corpus_dir),
    )
