"""Document conventions and helpers shared by all operators.

A document is a row with an integer ``doc_id`` and a ``text``. Rows with a null id cannot be reported and are dropped.
Duplicate ids are resolved by keeping the row with the lexicographically greatest text. Operators read only the columns
they reference, so other columns may have any names.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from panelrank.llm.execution import lookup_join, materialize


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one full row per non-null ``key``. Keys are counted first so that only duplicate rows are shuffled."""
    keyed = df.filter(col(key).isNotNull())
    duplicate_keys = (
        keyed.groupBy(col(key).alias("id"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    if duplicate_keys.isEmpty():
        return keyed
    wrapped = keyed.select(col(key).alias("id"), struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[content_col], to_json("row"))).alias(
        "row"
    )
    deduplicated = materialize(
        lookup_join(wrapped, duplicate_keys, "id", "left_semi")
        .groupBy("id")
        .agg(max_row)
    )
    return (
        lookup_join(wrapped, duplicate_keys, "id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for each document, replacing null text with an empty string."""
    deduplicated = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return deduplicated.select("doc_id", coalesce("text", lit("")).alias("text"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    doc_id = col("doc_id").cast("long").alias("id")
    wrapped = deduplicate_by_key(docs).select(doc_id, struct("*").alias("row"))
    return lookup_join(
        wrapped, rejected.select(doc_id).distinct(), "id", "left_anti"
    ).select("row.*")
