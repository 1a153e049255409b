"""Detect short benchmark items inside long documents using only built-in Spark functions.

Jaccard similarity is unsuitable because an item is a tiny part of a long document. The search uses containment MinHash
instead, with items partitioned by size and each partition tuned separately:

* An item's sketch is its k smallest shingle hashes. A matching document can miss only a bounded number of the item's
  shingles, and k exceeds that bound for the partition's largest size, so there are no false negatives.
  Boilerplate shingles shared by many items sort last, so that they do not pair those items with every document.
* A partition's ceiling is the largest hash in its sketches. A document's sketch consists of all its hashes up to the
  ceilings of the partitions whose items it is long enough to contain.

Documents that match enough of an item's sketch are then verified against the exact shingle text.

A small benchmark is broadcast. For a large one, a Bloom filter of its hashes prefilters the corpus shingles, so that
only the few that pass are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelrank.llm.corpus import (
    deduplicate_by_key,
    get_document_texts,
    exclude_documents,
)
from panelrank.llm.execution import materialize_lookup, lookup_join, materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Extra hashes per sketch beyond those allowed to be missing, so that one chance match does not produce a candidate.
SKETCH_MARGIN = 3

# A shingle is treated as boilerplate if it appears in more than this many items.
BOILERPLATE_ITEM_THRESHOLD = 8


@dataclass(frozen=True)
class ContainmentSettings:
    """A match requires at least ``min_percent`` percent of an item's distinct ``shingle_words``-word shingles."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "Need 0 < min_percent <= 100 and at least one word per shingle."
            )

    def may_lack(self, n_shingles: Column) -> Column:
        """Return how many of an item's ``n_shingles`` shingles may be missing from a matching document."""
        return floor(n_shingles.cast("long") * (100 - self.min_percent) / 100)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``doc_id, item_id, n_shared, n_shingles, containment`` for each matching document-item pair.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is tokenized into lower-cased runs of letters and digits,
    so matching ignores case, punctuation and spacing. ``n_shingles`` counts the item's distinct shingles, and
    ``n_shared`` counts those found anywhere in the document, regardless of its length.

    Texts that are null or shorter than one shingle never match. Identical items with different ids are reported
    separately. Both inputs are deduplicated by id; rows with a null id and extra columns are ignored. If either input
    is empty, the result is empty.
    """
    width = settings.shingle_words
    texts = get_document_texts(docs)
    items = deduplicate_by_key(
        benchmark.select(col("item_id").cast("long"), "text"), "item_id"
    )
    item_shingles = materialize(
        _explode_shingles(items, "item_id", width)
        .select(
            "item_id",
            _shingle_text(width).alias("shingle"),
            _shingle_hash(width).alias("hash"),
        )
        .distinct()
    )
    sketches = materialize(_sketch_items(item_shingles, settings))
    candidates = materialize_lookup(_find_candidate_pairs(texts, sketches, settings))

    candidate_docs = lookup_join(
        texts, candidates.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_shingles = _explode_shingles(candidate_docs, "doc_id", width).select(
        "doc_id", _shingle_text(width).alias("shingle"), _shingle_hash(width)
    )
    hash_matches = (
        lookup_join(
            doc_shingles, item_shingles.select("hash").distinct(), "hash", "left_semi"
        )
        .drop("hash")
        .distinct()
    )
    shared_shingles = item_shingles.join(candidates, "item_id").join(
        hash_matches, ["doc_id", "shingle"], "left_semi"
    )
    overlap_counts = shared_shingles.groupBy("doc_id", "item_id", "n_shingles").agg(
        count("*").alias("n_shared")
    )
    n_shared = col("n_shared")
    n_shingles = col("n_shingles")
    return overlap_counts.filter(
        n_shingles - n_shared <= settings.may_lack(n_shingles)
    ).select(
        "doc_id",
        "item_id",
        "n_shared",
        "n_shingles",
        (n_shared / n_shingles).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, settings))


def _explode_shingles(df: DataFrame, key: str, width: int) -> DataFrame:
    """Return one row per shingle, with the tokenized text in ``words`` and the shingle's start index in ``place``."""
    tokenized = df.select(
        key, regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    last_start = size("words") - width
    return tokenized.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _words(width: int) -> list[Column]:
    return [col("words")[col("place") + offset] for offset in range(width)]


def _shingle_hash(width: int) -> Column:
    return xxhash64(*_words(width)).alias("hash")


def _shingle_text(width: int) -> Column:
    return concat_ws(" ", *_words(width))


def _sketch_items(item_shingles: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """Return each item's shingle count, size ``partition`` (next power of two), ``sketch`` and minimum hit count."""
    boilerplate = materialize_lookup(
        item_shingles.groupBy("hash")
        .count()
        .filter(col("count") > BOILERPLATE_ITEM_THRESHOLD)
    )
    hashes = sort_array(collect_set(struct(zeroifnull("count"), "hash")))["hash"].alias(
        "hashes"
    )
    item_hashes = (
        item_shingles.join(boilerplate, "hash", "left")
        .groupBy("item_id")
        .agg(count("*").alias("n_shingles"), hashes)
    )
    binned = item_hashes.withColumn(
        "partition", F.pow(2, ceil(log2("n_shingles"))).cast("long")
    )
    sketch = F.slice(
        "hashes", 1, (settings.may_lack(col("partition")) + SKETCH_MARGIN).cast("int")
    )
    min_hits = size(sketch) - settings.may_lack(col("n_shingles"))
    return binned.select(
        "item_id",
        "n_shingles",
        "partition",
        sketch.alias("sketch"),
        min_hits.alias("needed"),
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return ``(doc_id, item_id, n_shingles)`` for pairs whose sketch overlap meets the item's minimum hit count."""
    width = settings.shingle_words
    min_words = (
        F.min(col("n_shingles") - settings.may_lack(col("n_shingles"))) + width - 1
    )
    partitions = (
        sketches.groupBy("partition")
        .agg(F.max(array_max("sketch")), min_words)
        .drop("partition")
    )
    ceiling = lit(None).cast("long")
    for max_hash, required_words in sorted(partitions.collect()):
        ceiling = when(size("words") >= required_words, lit(max_hash)).otherwise(
            ceiling
        )

    doc_hashes = _explode_shingles(texts, "doc_id", width).select(
        "doc_id", _shingle_hash(width), ceiling.alias("ceiling")
    )
    inverted_index = sketches.select(
        "item_id", "n_shingles", "needed", explode("sketch").alias("hash")
    )
    hits = lookup_join(
        doc_hashes.filter("hash <= ceiling").drop("ceiling"),
        inverted_index,
        "hash",
        "inner",
    )
    hit_counts = hits.groupBy("doc_id", "item_id", "n_shingles", "needed").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter("hits >= needed").select("doc_id", "item_id", "n_shingles")
