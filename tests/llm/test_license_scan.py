"""Test the suffix automaton against a brute-force search, and license detection on synthetic texts."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelrank.llm import queries, queries_sql
from panelrank.llm.automaton import SuffixAutomaton
from panelrank.llm.license_scan import scan_licenses
from panelrank.llm.license_templates import NOTICES, Template, phrase
from panelrank.session import create_small_dataframe
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

TOKENS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@given(st.lists(TOKENS, min_size=1, max_size=4), TOKENS)
def test_matching_statistics_and_occurrences_match_brute_force(sequences, tokens):
    def find_occurrences(pattern):
        end_positions = (
            (seq_id, end)
            for seq_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
        )
        return [
            (seq_id, end)
            for seq_id, end in end_positions
            if sequences[seq_id][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(
        zip(*automaton.matching_statistics(tokens)), 1
    ):
        assert length == max(
            size
            for size in range(end + 1)
            if find_occurrences(tokens[end - size : end])
        )
        if length:
            assert sorted(automaton.places(state)) == find_occurrences(
                tokens[end - length : end]
            )
        full_match_ids = [
            seq_id
            for seq_id, sequence in enumerate(sequences)
            if tokens[:end][-len(sequence) :] == sequence
        ]
        assert sorted(automaton.whole_sequences(state, length)) == full_match_ids


def test_distinguishes_similar_license_notices(spark):
    matches_by_doc = collect_by_doc_id(
        scan_licenses(
            documents(spark, [f"one two {notice.text} end" for notice in NOTICES]),
            NOTICES,
        ),
        "matches",
    )
    assert [
        [(match.label, match.coverage, match.start) for match in matches]
        for matches in matches_by_doc
    ] == [[(notice.label, 1.0, 2)] for notice in NOTICES]


def test_matches_chain_across_edits_but_not_across_long_gaps_or_reordering(spark):
    words = [f"w{index}" for index in range(20)]
    filler = generate_text(random.Random(3), 40).split()
    texts = [
        words[:8] + ["Jane", "Doe"] + words[9:],
        words[:10] + filler + words[10:],
        words[10:] + words[:10],
        words + words,
        words[4:18],
    ]
    scanned_df = scan_licenses(
        documents(spark, list(map(" ".join, texts))),
        [Template("own", "own", " ".join(words))],
    )
    assert [
        [tuple(match[2:]) for match in matches]
        for matches in collect_by_doc_id(scanned_df, "matches")
    ] == [
        [(0.95, 0, 21, 0, 20)],
        [],
        [],
        [(1.0, 0, 20, 0, 20), (1.0, 20, 40, 0, 20)],
        [(0.7, 0, 14, 4, 18)],
    ]


def test_reports_overlapping_and_nested_phrase_matches(spark):
    scanned_df = scan_licenses(
        documents(spark, ["go GO, go"]),
        [phrase("go go", "twice"), phrase("go", "once")],
    )
    (matches,) = collect_by_doc_id(scanned_df, "matches")
    assert sorted((match.start, match.end) for match in matches) == [
        (0, 1),
        (0, 2),
        (1, 2),
        (1, 3),
        (2, 3),
    ]


def test_query_matches_reference_sql_on_edge_cases_and_corpus(
    spark, corpus_dir, tmp_path
):
    long_text = f"{generate_text(random.Random(4), 100_000)} under the MIT license"
    texts = [
        *EDGE_CASE_TEXTS,
        "under the",
        "mit license",
        "cc cc_BY-nc;cc by nc",
        "under the mit licenseé",
    ]
    texts += [NOTICES[1].text, long_text]
    create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (str(tmp_path), corpus_dir):
        actual = queries.license_scan(spark, data_dir).toArrow()
        expected = run_sql(queries_sql.BASE_LICENSE_PHRASES, data_dir)
        assert_same_rows(actual.select(expected.column_names), expected)
        for row in actual.to_pylist():
            assert set(row["base_labels"].split(",")) - {""} <= set(
                row["labels"].split(",")
            )
            assert row["score"] == bool(row["labels"])


def test_empty_input_returns_no_rows_and_empty_templates_raise(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(documents(spark, []), [phrase("...", "nothing")])
