"""Exact search for the largest inner products, by term-at-a-time accumulation.

Queries are divided into blocks and candidates into shards, and each block meets each shard in one task. The task
inverts its shard into a posting list per term. Every term of a query then adds its weighted postings to the query's
dense array of scores, from which partitioning selects the best. Only those leave the task, to be merged per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from panelrank.llm.arrays import Ragged, run_starts
from panelrank.llm.corpus import one_row_per_id
from panelrank.llm.execution import ship_code, spread, store

# The score arrays of as many queries as fit in this many cells are filled together.
SCORE_CELLS = 1 << 17

# A posting list that reaches this share of a shard is spread out once and added as a whole row.
DENSE_SHARE = 0.1

LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class SearchSettings:
    """Each query gets ``k`` rows. A block or shard has up to about ``part_rows`` and ``part_postings``."""

    k: int = 5
    part_rows: int = 8192
    part_postings: int = 2_000_000

    def __post_init__(self):
        if min(self.k, self.part_rows, self.part_postings) < 1:
            raise ValueError("k and the sizes of a part must be positive.")


def sparse_rows(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, postings)`` from ``(vec_id, embedding)``: each non-zero ``floor(scale * x)`` as ``(term, weight)``.

    A vector that is null or has a null or non-finite component is left out. An empty one stays, without postings.
    Rows with the same id are one vector, the greatest; rows without an id and other columns are ignored.
    """
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    weighted = transform(
        "embedding",
        lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight")),
    )
    postings = F.filter(weighted, lambda posting: posting["weight"] != 0)
    return (
        one_row_per_id(rows, "vec_id", "embedding")
        .filter(finite)
        .select("vec_id", postings.alias("postings"))
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Each query's ``k`` best candidates, or all if there are fewer: ``query_id, rank, vec_id, score``.

    Both tables have the form of ``sparse_rows``, with each id once and each term once per row. A query is never its
    own result, and ties go to the smaller id. Terms that a row lacks count as 0, so rows of any lengths compare and
    scores of 0 or less are results like any other. A score beyond 64 bits stays at the nearest end of that range.
    Without queries or candidates the result is empty.
    """
    queries, blocks = _divided(queries, "block", settings)
    candidates, shards = _divided(candidates, "shard", settings)
    asking = queries.withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
    offered = candidates.withColumn("block", explode(sequence(lit(0), lit(blocks - 1))))

    ship_code(queries.sparkSession)
    left, right = (
        spread(side, "block", "shard").groupBy("block", "shard")
        for side in (asking, offered)
    )
    best = left.cogroup(right).applyInArrow(
        lambda block, shard: _search_shard(block, shard, settings.k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= settings.k
    )


def _divided(
    rows: DataFrame, name: str, settings: SearchSettings
) -> tuple[DataFrame, int]:
    """The rows with the number of their part as ``name``, and how many parts there are."""
    stored = store(rows.select("vec_id", "postings"))
    count, postings = stored.agg(F.count("*"), F.sum(array_size("postings"))).first()
    parts = max(
        1,
        math.ceil(count / settings.part_rows),
        math.ceil((postings or 0) / settings.part_postings),
    )
    return (
        stored.withColumn(name, pmod(xxhash64("vec_id"), lit(parts)).cast("int")),
        parts,
    )


def _posting_lists(
    terms: Ragged, weights: np.ndarray
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Each term with the rows that have it and their weights."""
    order = np.argsort(terms.values, kind="stable")
    ordered = terms.values[order]
    rows = terms.owners[order]
    weights = weights[order]
    for start, end in pairwise([*np.flatnonzero(run_starts(ordered)), len(ordered)]):
        yield int(ordered[start]), (rows[start:end], weights[start:end])


def _score_type(asked: Ragged, offered: Ragged) -> type:
    """The narrowest type that holds every partial sum, by the Cauchy-Schwarz inequality."""
    squares = (
        Ragged(side.values.astype(np.float64) ** 2, side.offsets).sums().max()
        for side in (asked, offered)
    )
    bound = math.sqrt(math.prod(squares))
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    found = [
        pa.table(dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64)))
    ]
    if not block.num_rows or not shard.num_rows:
        return found[0]
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    query_terms, query_weights = (
        Ragged.of_lists(block["postings"], field) for field in ("term", "weight")
    )
    terms, weights = (
        Ragged.of_lists(shard["postings"], field) for field in ("term", "weight")
    )
    kind = _score_type(query_weights, weights)
    index = dict(_posting_lists(terms, weights.values.astype(kind)))
    dense = {}
    for term, (rows, values) in index.items():
        if len(rows) >= DENSE_SHARE * len(ids):
            dense[term] = np.zeros(len(ids), kind)
            dense[term][rows] = values

    step = max(1, SCORE_CELLS // len(ids))
    for start in range(0, len(query_ids), step):
        asked = query_terms.part(start, start + step)
        asked_weights = query_weights.part(start, start + step)
        scores = np.zeros((len(asked), len(ids)), kind)
        for term, (askers, factors) in _posting_lists(
            asked, asked_weights.values.astype(kind)
        ):
            if term in dense:
                scores[askers] += factors[:, None] * dense[term]
            elif term in index:
                scores[np.ix_(askers, index[term][0])] += (
                    factors[:, None] * index[term][1]
                )
        if kind is object:
            scores = np.clip(scores, LONG.min, LONG.max).astype(np.int64)
        # One more than is wanted, since a query may find itself.
        askers, rows = select_best(scores, k + 1)
        best = {"query_id": query_ids[start + askers], "vec_id": ids[rows]}
        table = pa.table(best | {"score": scores[askers, rows].astype(np.int64)})
        found.append(table.filter(best["query_id"] != best["vec_id"]))
    return pa.concat_tables(found).combine_chunks()


def select_best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of each row's ``k`` highest scores. Of equal scores, the leftmost are taken."""
    place = max(scores.shape[1] - k, 0)
    lowest = np.partition(scores, place, axis=1)[:, place]
    rows, columns = np.nonzero(scores >= lowest[:, None])
    order = np.argsort(
        2 * rows + (scores[rows, columns] == lowest[rows]), kind="stable"
    )
    chosen = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[chosen], columns[chosen]
