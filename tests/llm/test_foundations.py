"""Tests for hashing, tokenization, connected components and deduplication by document id."""

import os
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from panelrank.llm.arrays import ASCII_WHITESPACE, Ragged, iter_chunks, word_hashes
from panelrank.llm.components import connected_components
from panelrank.llm.corpus import deduplicate_by_key, exclude_documents
from panelrank.llm.execution import (
    MATERIALIZE_CONF,
    materialize_lookup,
    lookup_join,
    bloom_filter_join,
    materialize_with_count,
)
from panelrank.llm.tokenization import Vocabulary
from panelrank.session import create_small_dataframe
from tests.comparing import collect_tuples
from tests.llm.samples import documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
    "a",
    "The",
    "'s",
    "'",
    ",",
    ".",
    "7",
    "é",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*FRAGMENTS, "\x00", "longer-than-8", "<|endoftext|>"])
    ).map("".join)
)


def make_ragged(texts):
    return Ragged.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(make_ragged(texts), ASCII_WHITESPACE)
    word_lists = [text.encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, word_lists))
    all_words = [word for words in word_lists for word in words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


def test_chunks_respect_size_limit_except_for_oversized_text():
    batch = pa.record_batch({"text": ["aa", "", "bb", "cccccc", "d"]})
    assert [chunk["text"].to_pylist() for chunk in iter_chunks([batch], 4)] == [
        ["aa", "", "bb"],
        ["cccccc"],
        ["d"],
    ]


@pytest.mark.parametrize(
    ("file", "plain_specials"),
    [
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", True),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(file, plain_specials):
    vocabulary = replace(
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], file)),
        plain_specials=plain_specials,
    )
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    reference_tokenizer.encode_special_tokens = plain_specials

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_same_ids(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            list(map(np.ndarray.tolist, vocabulary.encode(make_ragged(texts))))
            == expected
        )

    assert_same_ids()


def test_connected_components_on_path_star_and_cycle(spark, any_group_size):
    path_nodes = random.Random(1).sample(range(-6, 10), 16)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (20, 21),
        (21, 22),
        (22, 20),
        (30, 30),
    ]
    expected = (
        [(node, -6) for node in range(-5, 10)]
        + [(21, 20), (22, 20)]
        + [(n, 50) for n in [*range(51, 90), 99]]
    )
    assert (
        collect_tuples(
            connected_components(
                create_small_dataframe(spark, edges, "node long, root long")
            )
        )
        == expected
    )


def test_deduplicate_by_key_keeps_row_with_max_text(spark, any_group_size):
    rows = [
        (1, "b", "x"),
        (1, "a", "y"),
        (1, None, "z"),
        (2, None, None),
        (2, None, None),
        (None, "c", "x"),
    ]
    rows += [(3, "c", "x"), (3, "c", "y"), (4, "d", "x")]
    deduplicated_df = deduplicate_by_key(
        create_small_dataframe(spark, rows, "doc_id long, text string, count string")
    )
    assert collect_tuples(deduplicated_df) == [
        (1, "b", "x"),
        (2, None, None),
        (3, "c", "y"),
        (4, "d", "x"),
    ]


def test_exclude_documents_preserves_all_columns(spark, any_group_size):
    docs_df = documents(spark, ["a", None, "c", "d"]).withColumn(
        "doc_id", col("doc_id").cast("int")
    )
    filtered_df = exclude_documents(
        docs_df, create_small_dataframe(spark, [(2,), (2,), (3,), (9,)], "doc_id long")
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df, "doc_id", "text", "row") == [
        (0, "a", "clash"),
        (1, None, "clash"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [1000, 2])
def test_bloom_filter_join_matches_regular_join_even_when_saturated(
    spark, monkeypatch, how, filter_words
):
    monkeypatch.setattr("panelrank.llm.execution.FILTER_WORDS", filter_words)
    df = spark.range(-500, 500)
    lookup_df = spark.range(-600, 600, 7).selectExpr("id", "array(id) AS list")
    assert collect_tuples(
        bloom_filter_join(df, lookup_df, "id", how)
    ) == collect_tuples(df.join(lookup_df, "id", how))


@pytest.fixture
def nothing_is_small(spark, large_groups):
    """Prevent size-based broadcast joins in both the library and Spark."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_lookup_join_filters_before_shuffle_and_keeps_all_matches(
    spark, nothing_is_small, capsys
):
    df = spark.range(1000).selectExpr("id % 100 AS key")
    lookup_df = spark.range(30).selectExpr("id % 10 AS key", "id")
    joined_df = lookup_join(df, lookup_df, "key", "inner")
    joined_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning(key")
        < plan.index("BroadcastHashJoin")
    )
    assert collect_tuples(joined_df) == collect_tuples(df.join(lookup_df, "key"))


def test_lookup_is_broadcast_only_when_small(spark, large_groups, capsys):
    for num_rows, expect_broadcast in ((2, True), (3, False)):
        materialize_lookup(spark.range(num_rows)).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast


def test_materialize_with_count_counts_rows_and_restores_session_conf(spark):
    original_conf = list(map(spark.conf.get, MATERIALIZE_CONF))
    materialized_df, count = materialize_with_count(
        spark.range(10).selectExpr("id % 3").distinct()
    )
    assert count == 3 and list(map(spark.conf.get, MATERIALIZE_CONF)) == original_conf
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
