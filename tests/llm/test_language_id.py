"""Test code lengths against a reference PPM coder, and language predictions against held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from panelrank.llm import ppm, queries
from panelrank.llm.arrays import Ragged
from panelrank.llm.language_id import (
    LanguageSettings,
    code_lengths,
    identify_languages,
    is_held_out,
    filter_by_language_confidence,
    train_language_models,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id, documents

TRAINING_TEXTS = ["abracadabra", "cadabra abra", "bárbara", "", None]
ORDER = LanguageSettings.order


def compute_reference_bits(training_texts, text):
    def get_context_byte_pairs(sample):
        padded = bytes([ppm.PADDING_BYTE] * ORDER) + sample.encode()
        return [
            (padded[end - ORDER : end], padded[end])
            for end in range(ORDER, len(padded))
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair
        for sample in training_texts
        if sample
        for pair in get_context_byte_pairs(sample)
    ):
        for start in range(ORDER + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(ORDER + 1))
        ):
            total = sum(
                count
                for other_byte, count in counts.items()
                if other_byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(ppm.ALPHABET_SIZE - len(excluded))
    return bits


def make_labelled_documents(spark, texts, lang):
    return documents(spark, texts).withColumn("lang", lit(lang))


@pytest.fixture(scope="module")
def tree(spark):
    return train_language_models(make_labelled_documents(spark, TRAINING_TEXTS, "aa"))[
        "aa"
    ]


def test_code_lengths_match_reference_ppm_with_escapes_and_exclusion(tree):
    texts = ["abracadabra", "", "arba dá", "zzz", "😀abr", "a"]
    bits = code_lengths(Ragged.of_bytes(pa.array(texts)), {"aa": tree})[0]
    assert bits.tolist() == pytest.approx(
        [compute_reference_bits(TRAINING_TEXTS, text) for text in texts]
    )


def test_pruned_model_respects_max_nodes_and_probabilities_sum_to_one(spark, tree):
    pruned_tree = train_language_models(
        make_labelled_documents(spark, TRAINING_TEXTS, "aa"),
        LanguageSettings(max_nodes=30),
    )["aa"]
    assert 0 < len(pruned_tree.nodes) <= 30 < len(tree.nodes)
    for model in (tree, pruned_tree):
        probabilities = np.exp2(
            -model.code_lengths(int.from_bytes(b"\1abr\0", "big") + np.arange(256))
        )
        # The end-of-text symbol has the same probability as any unseen byte.
        assert probabilities.sum() + probabilities[0] == pytest.approx(1)


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, tree
):
    texts = [*EDGE_CASE_TEXTS, "abra " * 300_000]
    actual = collect_by_doc_id(
        identify_languages(documents(spark, texts), {"bb": tree, "aa": tree}),
        "lang_pred",
        "score",
    )
    assert actual == [
        ("aa", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0.0)
        for text in texts
    ]


def test_language_is_undetermined_without_training_labels(spark):
    assert (
        train_language_models(make_labelled_documents(spark, ["abra"], None))
        == train_language_models(make_labelled_documents(spark, [], "aa"))
        == {}
    )
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["abra"]), {}), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), {}).isEmpty()


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_models(
            make_labelled_documents(spark, ["a", "b", "c"], col("text")),
            LanguageSettings(max_languages=2),
        )


def test_confidence_filter_drops_texts_that_no_model_compresses(spark, tree):
    docs_df = documents(
        spark, ["abracadabra abra", "Съешь ещё этих булок", "1234", None]
    )
    assert collect_tuples(
        filter_by_language_confidence(docs_df, {"aa": tree}), "doc_id"
    ) == [(0,)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    predictions_df = queries.language_id(spark, corpus_dir)
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    accuracy, held_out_count = (
        predictions_df.filter("held_out")
        .join(docs_df, "doc_id")
        .agg(avg(is_correct), F.count("*"))
        .first()
    )
    assert accuracy > 0.98 and 150 < held_out_count < 250

    mislabelled_df = docs_df.withColumn(
        "lang", when(is_held_out("doc_id"), "xx").otherwise(col("lang"))
    )
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.language_id(spark, str(tmp_path)), predictions_df)
