"""Entry points of the form ``query(spark, data_dir)`` that run the operators on a directory of ``<table>.parquet``.

Texts and token ids are reported as digests to keep results small and easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from panelrank.llm.decontamination import find_contamination
from panelrank.llm.language_id import (
    identify_languages,
    is_held_out,
    train_language_models,
)
from panelrank.llm.license_scan import scan_licenses
from panelrank.llm.license_templates import BASE_PHRASES
from panelrank.llm.line_dedup import LineDedupSettings, dedup_lines
from panelrank.llm.near_dedup import NearDuplicateSettings, group_near_duplicates
from panelrank.llm.packing import split_into_pieces, pack_pieces
from panelrank.llm.suffix_dedup import remove_duplicate_substrings
from panelrank.llm.tokenization import Vocabulary
from panelrank.llm.top_k_search import search_top_k, to_sparse_vectors

QUERY_ID_STEP = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring and return per-document removal statistics."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest coverage, and base phrase match count and positions."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin([phrase.name for phrase in BASE_PHRASES]),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have at least 85% Jaccard similarity."""
    settings = NearDuplicateSettings(shingle_words=3, min_percent=85)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), settings)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out("doc_id")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by quantized inner product."""
    vectors = to_sparse_vectors(read_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        Vocabulary.from_file(plain_specials=False),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by at least five documents from all but the last, and return per-document statistics."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents"), LineDedupSettings(keep_first=False)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
