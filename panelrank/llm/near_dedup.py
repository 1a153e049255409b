"""Group near-duplicate documents using MinHash LSH.

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Each signature band hashes to a bucket whose candidate edges form a star graph, so n documents need n - 1
   comparisons. The centre is the most representative member: the one whose shared buckets have the largest total size.
3. Candidate edges are verified on the full shingle sets, and the verified edges define connected components.
4. A star misses pairs of leaves that are similar to each other but not to the centre. If a bucket's leaves still span
   multiple components, those outside the largest component are also compared with the other leaves. In large groups,
   such as those caused by a common passage, leaves with too many unique shingles are pruned first.

Comparisons run in bounded-size tiles, each returning only a spanning forest rather than all matching pairs. The runtime
for a near-duplicate group is proportional to its size times the number of members that narrowly miss the threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelrank.llm import minhash
from panelrank.llm.arrays import Ragged, iter_chunks
from panelrank.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from panelrank.llm.corpus import get_document_texts, exclude_documents
from panelrank.llm.execution import (
    Batches,
    materialize_lookup,
    lookup_join,
    map_batches,
    map_groups,
    materialize,
)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Documents are linked if their shingle sets (``shingle_words`` words per shingle) have a Jaccard similarity of at
    least ``min_percent`` percent. The band count is chosen so that a pair exactly at the threshold shares no bucket
    with probability at most ``miss_chance``. A tile holds about ``tile_documents`` documents or ``tile_shingles``
    shingles, whichever limit is reached first.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6
    tile_documents: int = 512
    tile_shingles: int = 500_000

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or not 0 < self.miss_chance < 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Need 0 < min_percent <= 100, 0 < miss_chance < 1 and at least one word per shingle."
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def group_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in its group) and ``kept``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size produces
    one shingle. Null, empty or blank texts have no shingles, match nothing and are kept. Long texts are not truncated.
    Rows with the same id are treated as one document. Rows with a null id and any extra columns are ignored.
    """
    texts = get_document_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(map_batches(texts, _sketch_documents, schema, settings))
    nonempty = sketches.filter("n_shingles > 0")
    digest_groups = nonempty.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    members = sketches.join(
        materialize_lookup(digest_groups.filter("n > 1")), "digest", "left"
    )
    members = members.withColumn("component", coalesce("first", "doc_id"))

    stars, doc_stats = _build_bucket_stars(
        members.filter("doc_id = component"), settings
    )
    candidate_texts = materialize(
        lookup_join(texts, doc_stats.select("doc_id"), "doc_id", "left_semi")
    )
    candidates = stars.select("centre", "doc_id").distinct().join(doc_stats, "doc_id")
    candidates = candidates.withColumns(
        {"component": col("doc_id"), "probe": col("doc_id") == col("centre")}
    )
    star_components = connected_components(
        _verify_candidates(candidates, candidate_texts, settings)
    )

    leaves = _prune_dissimilar_leaves(
        materialize(
            _find_unresolved_leaves(stars, star_components).join(doc_stats, "doc_id")
        ),
        candidate_texts,
        settings,
    )
    leaf_components = connected_components(
        _verify_candidates(_with_probes(leaves), candidate_texts, settings)
    )

    labeled = _relabel_components(
        _relabel_components(members, star_components), leaf_components
    )
    is_root = col("doc_id") == col("component")
    return labeled.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_root.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the lowest-id document in each group from ``group_near_duplicates``, preserving all columns."""
    return exclude_documents(
        docs, group_near_duplicates(docs, settings).filter(~col("kept"))
    )


def _build_bucket_stars(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``(bucket, doc_id, centre)`` rows for multi-document buckets, and size statistics for those documents.

    A document's ``load`` is the fraction of a tile it occupies.
    """
    buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    collisions = materialize(
        buckets.join(
            materialize(buckets.groupBy("bucket").count().filter(col("count") > 1)),
            "bucket",
        )
    )
    centrality = collisions.groupBy("doc_id").agg(F.sum("count").alias("company"))
    load = greatest(
        lit(1 / settings.tile_documents), col("n_shingles") / settings.tile_shingles
    )
    doc_stats = materialize_lookup(
        centrality.join(
            sketches.select("doc_id", "n_shingles", load.alias("load")), "doc_id"
        )
    )
    centre_id = max_by("doc_id", struct("company", "doc_id")).alias("centre")
    centres = materialize(
        collisions.join(doc_stats, "doc_id").groupBy("bucket").agg(centre_id)
    )
    return materialize(collisions.drop("count").join(centres, "bucket")), doc_stats


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with its root from ``components``, if it has one."""
    joined = df.join(
        components.withColumnRenamed("node", "component"), "component", "left"
    )
    return joined.withColumn("component", coalesce("root", "component")).drop("root")


def _find_unresolved_leaves(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct leaves per centre from buckets whose leaves span multiple components."""
    leaves = _relabel_components(
        stars.filter("doc_id != centre").withColumn("component", col("doc_id")),
        components,
    )
    unresolved = (
        leaves.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        leaves.join(materialize(unresolved), "bucket", "left_semi")
        .select("centre", "doc_id", "component")
        .distinct()
    )


def _prune_dissimilar_leaves(
    leaves: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop leaves that cannot reach the similarity threshold, for centres whose leaves exceed one tile.

    Uses an upper bound on Jaccard similarity: a leaf can only share shingles that also occur in another leaf, and any
    leaf it is compared with is at least as large as the smallest in the group.
    """
    groups = leaves.groupBy("centre").agg(
        F.sum("load").alias("tiles"), F.min("n_shingles").alias("smallest")
    )
    large_groups = materialize_lookup(groups.filter("tiles > 1"))
    if large_groups.isEmpty():
        return leaves
    leaf_texts = texts.join(
        leaves.join(large_groups, "centre").select("doc_id").distinct(), "doc_id"
    )
    shingles = map_batches(
        leaf_texts, _list_shingles, "doc_id long, shingle long", settings
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    unique_counts = materialize_lookup(
        doc_freqs.filter("n = 1").groupBy("doc_id").agg(count("*").alias("unshared"))
    )

    size = col("n_shingles")
    max_overlap = col("n_shingles") - zeroifnull("unshared")
    can_match = 100 * max_overlap >= settings.min_percent * (
        size + greatest("smallest", max_overlap) - max_overlap
    )
    leaf_stats = leaves.join(large_groups, "centre", "left").join(
        unique_counts, "doc_id", "left"
    )
    return materialize(
        leaf_stats.filter(col("smallest").isNull() | can_match).select(*leaves.columns)
    )


def _with_probes(leaves: DataFrame) -> DataFrame:
    """Add a ``probe`` column that flags leaves outside their centre's largest component."""
    sizes = leaves.groupBy("centre", "component").count()
    largest = materialize_lookup(
        sizes.groupBy("centre").agg(
            F.max(struct("count", "component"))["component"].alias("largest")
        )
    )
    return leaves.join(largest, "centre").withColumn(
        "probe", col("component") != col("largest")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare each centre's probes with all of its candidates and return the verified edges between components.

    If a centre needs multiple tiles, the first tiles hold only probes, and each of those is paired with every tile.
    """

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least("load", lit(1.0))).otherwise(0.0)))

    is_probe = col("probe")
    fits_one_tile = F.sum("load") <= 1
    other_tiles = when(fits_one_tile, 0).otherwise(count_tiles(~is_probe))
    tile_counts = materialize_lookup(
        candidates.groupBy("centre").agg(
            count_tiles(is_probe).alias("probing"), other_tiles.alias("others")
        )
    )

    probe_tiles = col("probing")
    other_tiles = col("others")
    doc_hash = xxhash64("doc_id")
    tile_id = when(
        is_probe | (other_tiles == 0), pmod(doc_hash, probe_tiles)
    ).otherwise(probe_tiles + pmod(doc_hash, other_tiles))
    paired_tile_id = explode(
        sequence(
            lit(0), when(is_probe, probe_tiles + other_tiles).otherwise(probe_tiles) - 1
        )
    )
    assignments = (
        candidates.join(tile_counts, "centre")
        .withColumn("own", tile_id)
        .withColumn("met", paired_tile_id)
    )
    pair_key = [least("own", "met").alias("low"), greatest("own", "met").alias("high")]
    tiled_docs = assignments.select(
        "doc_id", "component", "probe", "centre", *pair_key
    ).join(texts, "doc_id")
    return map_groups(
        tiled_docs, ["centre", "low", "high"], _compare_tile, EDGE_SCHEMA, settings
    )


def _sketch_documents(batches: Batches, settings: NearDuplicateSettings) -> Batches:
    bands = settings.bands
    for chunk in iter_chunks(batches):
        sets = minhash.shingle_sets(
            Ragged.of_bytes(chunk["text"]), settings.shingle_words
        )
        keys = minhash.band_keys(
            minhash.signatures(sets, bands * settings.band_rows), bands
        )
        nonempty = sets.lengths > 0
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sets.lengths,
                "digest": minhash.set_digests(sets).to_binary(),
                "buckets": Ragged.of_lengths(
                    keys[nonempty].ravel(), bands * nonempty
                ).to_lists(),
            }
        )


def _list_shingles(batches: Batches, settings: NearDuplicateSettings) -> Batches:
    for chunk in iter_chunks(batches):
        sets = minhash.shingle_sets(
            Ragged.of_bytes(chunk["text"]), settings.shingle_words
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(sets.owners),
                "shingle": sets.values.view(np.int64),
            }
        )


def _compare_tile(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    sets = minhash.shingle_sets(Ragged.of_bytes(tile["text"]), settings.shingle_words)
    probe_indices = np.flatnonzero(tile["probe"].to_numpy())
    components = tile["component"].to_numpy()
    intersection_sizes = minhash.intersection_sizes(sets, probe_indices)
    union_sizes = sets.lengths[probe_indices, None] + sets.lengths - intersection_sizes
    rows, columns = np.nonzero(
        100 * intersection_sizes >= settings.min_percent * union_sizes
    )
    return local_connected_components(
        components[probe_indices[rows]], components[columns]
    )
