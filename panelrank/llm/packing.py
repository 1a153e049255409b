"""Pack tokenized documents into as few training sequences as possible.

Pieces are hash-partitioned into bounded-size pools, so each pool reflects the corpus's length distribution. Each pool
is packed by an island-model grouping genetic algorithm, with each island running as a separate Spark group. Between
epochs, a shuffle migrates each island's best packing to the next island in the ring. The search uses only piece
lengths, not tokens.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from panelrank.llm import tokenization
from panelrank.llm.arrays import Ragged, ranges, iter_chunks
from panelrank.llm.corpus import get_document_texts
from panelrank.llm.execution import (
    Batches,
    map_batches,
    map_groups,
    materialize,
    materialize_with_count,
)
from panelrank.llm.genetic_packing import Island

PIECE_KEY = ["doc_id", "piece"]
POPULATION_SCHEMA = (
    "pool long, island int, lengths array<long>, packing array<int>, bins int"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Each sequence holds up to ``capacity`` tokens, and ``end_id`` is appended to each document. The remaining settings
    configure the genetic algorithm.
    """

    capacity: int = 2048
    end_id: int = 0
    pool_pieces: int = 4096
    islands: int = 3
    population: int = 5
    epochs: int = 3
    generations: int = 30
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.capacity,
                self.pool_pieces,
                self.islands,
                self.population,
                self.epochs,
            )
            < 1
        ):
            raise ValueError(
                "The capacity and the sizes of the search must be positive."
            )


def split_into_pieces(
    docs: DataFrame,
    vocabulary: tokenization.Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize documents and split them into pieces with columns ``doc_id, piece, start, length, ids``.

    ``ids`` holds token ids as little-endian 32-bit integers. Only documents that exceed the capacity are split. The
    first piece holds the remainder, so all other pieces are full. A null or empty text produces the single token
    ``end_id``. Rows with the same id are treated as one document. Rows with a null id and any extra columns are
    ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        get_document_texts(docs), _tokenize_and_split, schema, vocabulary, settings
    )


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each row from ``split_into_pieces`` a ``sequence_id`` and a contiguous, zero-based ``offset`` within it.

    Only ``doc_id``, ``piece`` and ``length`` are read. Other columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. No pool uses more sequences than best-fit decreasing would. The
    result depends on the seed but not on row order or partitioning. Empty input produces no sequences.
    """
    pieces_df, piece_count = materialize_with_count(
        pieces.drop("sequence_id", "offset")
    )
    pool_count = max(1, math.ceil(piece_count / settings.pool_pieces))
    pool_id = pmod(xxhash64(*PIECE_KEY), lit(pool_count)).alias("pool")
    members = sort_array(
        collect_list(struct(col("length").cast("long").alias("length"), *PIECE_KEY))
    )
    pools = materialize(pieces_df.groupBy(pool_id).agg(members.alias("members")))

    island_ids = explode(sequence(lit(0), lit(settings.islands - 1)))
    population = pools.select(
        "pool", island_ids.alias("island"), col("members.length").alias("lengths")
    )
    for epoch in range(settings.epochs):
        population = map_groups(
            population,
            ["pool", "island"],
            _run_epoch,
            POPULATION_SCHEMA,
            epoch,
            settings,
        )
    best_packings = population.groupBy("pool").agg(
        F.min(struct("bins", "packing"))["packing"].alias("packing")
    )

    assignments = pools.join(best_packings, "pool").select(
        "pool", inline(arrays_zip("members", "packing"))
    )
    assignments = assignments.select(
        "members.*",
        (col("packing").cast("long") * pool_count + col("pool")).alias("sequence_id"),
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(*PIECE_KEY)
    )
    return pieces_df.join(
        assignments.select(
            *PIECE_KEY, "sequence_id", (end_offset - col("length")).alias("offset")
        ),
        PIECE_KEY,
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: tokenization.Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Run ``split_into_pieces`` then ``pack_pieces``. A sequence is its pieces' ``ids`` ordered by ``offset``."""
    return pack_pieces(split_into_pieces(docs, vocabulary, settings), settings)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per training sequence: ``sequence_id, n_tokens, ids, pieces``.

    ``ids`` holds unpadded token ids as little-endian 32-bit integers. ``pieces`` lists ``(offset, length, doc_id,
    start)`` in order, marking where attention masks and position ids reset. No group exceeds the capacity, extra
    columns are ignored, and empty input produces no sequences.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize_and_split(
    batches: Batches, vocabulary: tokenization.Vocabulary, settings: PackingSettings
) -> Batches:
    capacity = settings.capacity
    for chunk in iter_chunks(batches, tokenization.CHUNK_BYTES):
        encoded = vocabulary.encode(Ragged.of_bytes(chunk["text"]))
        ids = np.insert(encoded.values, encoded.offsets[1:], settings.end_id).astype(
            "<u4"
        )
        n_tokens = encoded.lengths + 1
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_indices = ranges(0, n_pieces)
        ends = (
            n_tokens[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Ragged.of_lengths(ids.view(np.uint8), 4 * lengths).to_binary(),
            }
        )


def _run_epoch(group: pa.Table, epoch: int, settings: PackingSettings) -> pa.Table:
    """Evolve an island for one epoch. Return its survivors and a copy of its best packing keyed to the next island."""
    pool_id = group["pool"][0].as_py()
    island_id = group["island"][0].as_py()
    lengths = group["lengths"].drop_null()[0].values.to_numpy()
    island = Island(
        lengths,
        settings.capacity,
        np.random.default_rng([settings.seed, pool_id, island_id, epoch]),
    )
    if epoch:
        population = sorted(
            (p.astype(np.int64) for p in Ragged.of_lists(group["packing"])),
            key=np.ndarray.tobytes,
        )
    else:
        population = island.founders(settings.population)
    survivors = island.evolve(population, settings.population, settings.generations)
    packings = [*survivors, survivors[0]]
    return pa.table(
        {
            "pool": pa.array([pool_id] * len(packings), pa.int64()),
            "island": pa.array(
                [island_id] * len(survivors) + [(island_id + 1) % settings.islands],
                pa.int32(),
            ),
            "lengths": pa.array(
                [lengths] + [None] * len(survivors), pa.list_(pa.int64())
            ),
            "packing": pa.array(
                [packing.astype(np.int32) for packing in packings], pa.list_(pa.int32())
            ),
            "bins": pa.array([packing.max() + 1 for packing in packings], pa.int32()),
        }
    )
