"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from panelrank.session import create_small_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id row key count hash words place anchor digest copies start end length ranges kept score lines dropped n_dropped "
    "component centre bucket load probe item_id string n piece pool offset sequence_id matches side message part"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\x0b\x0c",
    "x",
    "\x00\x00",
    "É É é",
    "😀" * 70,
    "a b c",
    "12 345",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: lit("clash") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols | {"odd.name": create_map(lit("a"), lit(1))})


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of texts with ids 0, 1, ..., plus duplicate rows, a null-id row and clashing column names."""
    rows = list(enumerate(texts))
    raw_rows = [*rows, *rows[::3], *((None, text) for text in texts[-1:])]
    return with_clashing_columns(
        create_small_dataframe(spark, raw_rows, "doc_id long, text string")
    ).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by ``doc_id``, asserting that ids start at 0 with no gaps or duplicates."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(range(len(rows)))
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows]
