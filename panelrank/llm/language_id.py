"""Identify the language of a text by choosing the byte-level model that compresses it best.

Training counts byte n-grams in all labelled texts, with map-side aggregation before the shuffle. Scoring needs no
shuffle: the trained models are broadcast, and their size is bounded by ``max_nodes``.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    when,
)

from panelrank.llm import ppm
from panelrank.llm.arrays import Ragged, iter_chunks
from panelrank.llm.corpus import (
    deduplicate_by_key,
    get_document_texts,
    exclude_documents,
)
from panelrank.llm.execution import Batches, map_batches, materialize
from panelrank.session import create_small_dataframe

UNDETERMINED = "und"
CHUNK_BYTES = 1 << 20

# A task flushes its buffered counts once they exceed this many rows.
MAX_BUFFERED_COUNTS = 1_000_000

# Counts are 64-bit, so there are at most this many power-of-two buckets.
MAGNITUDES = 64

LanguageModels = dict[str, ppm.ContextTree]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Contexts have up to ``order`` bytes, and ``max_nodes`` is split evenly across languages.

    A language that exceeds its node budget has its rarest nodes pruned, and their bytes back off to shorter contexts.
    More than ``max_languages`` distinct labels is treated as invalid input and raises an error.
    """

    order: int = 3
    max_nodes: int = 2_000_000
    max_languages: int = 1000

    def __post_init__(self):
        if not 0 <= self.order <= ppm.MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {ppm.MAX_ORDER}.")


def is_held_out(doc_id: Column | str, num_folds: int = 5) -> Column:
    """Return whether a document belongs to the fold held out from training."""
    return crc32(concat_ws("", doc_id)) % num_folds == 0


def train_language_models(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModels:
    """Train one model per ``lang`` on the full ``text`` of every labelled, non-empty document.

    Rows are deduplicated by id. Returns an empty dict if there are no such documents.
    """
    deduplicated = deduplicate_by_key(
        docs.select("doc_id", col("text").cast("string"), col("lang").cast("string"))
    )
    labelled = deduplicated.where(col("lang").isNotNull() & (col("text") != "")).select(
        "lang", "text"
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, string long, n long", settings.order
    )
    ngram_counts = partial_counts.groupBy("lang", "string").agg(F.sum("n").alias("n"))
    suffixes = [
        col("string") % (1 << 8 * length) + (1 << 8 * length)
        for length in range(1, settings.order + 2)
    ]
    nodes = (
        ngram_counts.withColumn("node", explode(array(*suffixes)))
        .groupBy("lang", "node")
        .agg(F.sum("n").alias("n"))
    )

    table = _prune_rare_nodes(materialize(nodes), settings).toArrow()
    models = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_nodes = table.filter(pc.equal(table["lang"], lang))
        models[lang] = ppm.ContextTree.from_counts(
            settings.order, lang_nodes["node"].to_numpy(), lang_nodes["n"].to_numpy()
        )
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability as ``score``, and ``bits_per_byte`` for each document.

    Predictions use only the text, without truncation. Languages have a uniform prior, and ties are broken
    alphabetically. A text that is null or has no letters is labelled ``und`` with score 0 and null ``bits_per_byte``,
    as is every text if ``models`` is empty. Rows are deduplicated by id; rows with a null id and extra columns are
    ignored.
    """
    scorable_text = when(col("text").rlike(r"\p{L}"), col("text")).otherwise("")
    texts = get_document_texts(docs).select("doc_id", scorable_text.alias("text"))
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return map_batches(
        texts,
        _predict_batches,
        schema,
        docs.sparkSession.sparkContext.broadcast(models),
    )


def filter_by_language_confidence(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Keep the documents confidently identified as one of the models' languages, preserving all columns.

    Drops texts that have no letters, are ambiguous between languages, or compress poorly under every model, such as
    encoded data or an unknown script. Ordinary text takes two to four bits per byte.
    """
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return exclude_documents(
        docs,
        identify_languages(docs, models).where(~coalesce(is_confident, lit(False))),
    )


def code_lengths(texts: Ragged, models: LanguageModels) -> np.ndarray:
    """Return code lengths in bits, with shape ``(n_models, n_texts)``. N-grams are deduplicated before lookup."""
    ngrams = ppm.extract_ngrams(texts, max(tree.order for tree in models.values()))
    codes, distinct = pd.factorize(ngrams.values, sort=True, size_hint=1 << 16)
    return np.array(
        [
            Ragged(tree.code_lengths(distinct)[codes], texts.offsets).sums()
            for tree in models.values()
        ]
    )


def _prune_rare_nodes(nodes: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Prune each language's nodes using the lowest power-of-two count threshold that meets its node budget."""
    binned = nodes.withColumn("magnitude", F.length(F.bin("n")))
    histogram = (
        binned.groupBy("lang", "magnitude")
        .count()
        .take(MAGNITUDES * settings.max_languages + 1)
    )
    num_languages = len({row.lang for row in histogram})
    if num_languages > settings.max_languages:
        raise ValueError(
            f"The column lang has more than {settings.max_languages} values; see max_languages."
        )
    cumulative_counts, min_magnitudes = Counter(), {}
    for lang, magnitude, count in sorted(histogram, reverse=True):
        cumulative_counts[lang] += count
        if cumulative_counts[lang] <= settings.max_nodes // num_languages:
            min_magnitudes[lang] = magnitude
    thresholds = create_small_dataframe(
        nodes.sparkSession, min_magnitudes.items(), "lang string, lowest int"
    )
    return (
        binned.join(broadcast(thresholds), "lang")
        .where("magnitude >= lowest")
        .select("lang", "node", "n")
    )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in iter_chunks(
                [batch.filter(pc.equal(batch["lang"], lang))], CHUNK_BYTES
            ):
                ngrams, counts = np.unique(
                    ppm.extract_ngrams(Ragged.of_bytes(chunk["text"]), order).values,
                    return_counts=True,
                )
                buffer.append(
                    pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "string": ngrams,
                            "n": counts,
                        }
                    )
                )
                if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                    yield from _sum_counts(buffer)
                    buffer = []
    yield from _sum_counts(buffer)


def _sum_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    sums = (
        pa.Table.from_batches(counts)
        .group_by(["lang", "string"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        sums.select(["lang", "string", "n_sum"])
        .rename_columns(["lang", "string", "n"])
        .to_batches()
    )


def _predict_batches(batches: Batches, shared: Broadcast) -> Batches:
    models = dict(sorted(shared.value.items()))
    labels = pa.array([*models, UNDETERMINED])
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        texts = Ragged.of_bytes(chunk["text"])
        bits = code_lengths(texts, models) if models else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        is_undetermined = (texts.lengths == 0) | (not models)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(
                    np.where(is_undetermined, len(models), bits.argmin(axis=0))
                ),
                "score": np.where(
                    is_undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)
                ),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(texts.lengths, 1), mask=is_undetermined
                ),
            }
        )
