"""Vectorised two-pass algorithm for exact medians on large tables.

The first pass compresses the values into a quantile summary of weighted points, which yields a bracket: lower and upper
bounds guaranteed to contain the median. The second pass counts the values below the bracket and the occurrences of each
value inside it.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    floor,
    lit,
    spark_partition_id,
)

from panelrank.functions.names import double_array

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each compression underestimates a value's rank by less than 1 / SUMMARY_POINTS of the value count. Summaries are
# compressed four times: per sort, per task, per bundle of tasks, and across all bundles.
SUMMARY_POINTS = 2048
RANK_ERROR = 4 / SUMMARY_POINTS

# Number of task summaries merged into each bundle before the final merge.
SUMMARIES_PER_MERGE = 256

# Total number of Arrow batch columns buffered at once (20 MB at Spark's default batch size).
COLUMNS_PER_SORT = 256

KEYS = ("subset_no", "feature_no")
BRACKETS = "subset_no int, feature_no int, value_count bigint, low double, high double"

_SUMMARIES = "subset_no bigint, feature_no bigint, points binary, weights binary"
_TALLIES = (
    "subset_no int, feature_no int, value_count bigint, value double, count bigint"
)

# Ascending points and their weights. A weight counts the point itself and the values since the previous point.
_Summary = tuple[np.ndarray, np.ndarray]


def find_median_brackets(
    rows: DataFrame, features: Sequence[str], subsets: Sequence[Column]
) -> list[Row]:
    """Return a ``BRACKETS`` row per feature and non-empty subset. Both bounds are null if there are no values."""
    num_features = len(features)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries_by_key = defaultdict(list)
        for key, values in _iter_feature_values(batches, num_features):
            sorted_values = np.sort(values[~np.isnan(values)])
            summaries_by_key[key].append(
                _compress_summary(sorted_values, np.arange(1, len(sorted_values) + 1))
            )
        for key, summaries in summaries_by_key.items():
            yield pa.record_batch(_summary_to_row(key, _merge_summaries(summaries)))

    summaries = _pack_subset_features(rows, features, subsets).mapInArrow(
        summarise_partition, _SUMMARIES
    )
    bundled = summaries.withColumn(
        "bundle", floor(spark_partition_id() / SUMMARIES_PER_MERGE)
    )
    bundle_summaries = bundled.groupBy(*KEYS, "bundle").applyInArrow(
        _merge_group_summaries, _SUMMARIES
    )
    return (
        bundle_summaries.groupBy(*KEYS)
        .applyInArrow(_compute_group_bracket, BRACKETS)
        .collect()
    )


def count_bracket_values(
    rows: DataFrame,
    features: Sequence[str],
    subsets: Sequence[Column],
    brackets: Sequence[Row],
) -> DataFrame:
    """Count each distinct ``value`` within ``brackets``. Values below a bracket are counted as negative infinity."""
    num_features = len(features)
    bounds = {tuple(row[:2]): tuple(row[2:]) for row in brackets if row.value_count}

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, values in _iter_feature_values(batches, num_features):
            if key in bounds:
                value_count, low, high = bounds[key]
                uniques, counts = np.unique(
                    values[(values >= low) & (values <= high)], return_counts=True
                )
                uniques, counts = np.append(uniques, -np.inf), np.append(
                    counts, np.count_nonzero(values < low)
                )
                key_arrays = [
                    np.full(len(uniques), field)
                    for field in (*map(np.int32, key), value_count)
                ]
                yield pa.record_batch(
                    [*key_arrays, uniques, counts],
                    [*KEYS, "value_count", "value", "count"],
                )

    partial_counts = _pack_subset_features(rows, features, subsets).mapInArrow(
        count_partition_values, _TALLIES
    )
    return partial_counts.groupBy(*KEYS, "value_count", "value").agg(
        F.sum("count").alias("count")
    )


def _pack_subset_features(
    rows: DataFrame, features: Sequence[str], subsets: Sequence[Column]
) -> DataFrame:
    flags = (
        coalesce(condition, lit(False)).alias(f"within_{i}")
        for i, condition in enumerate(subsets)
    )
    return rows.filter(array_contains(F.array(*subsets), True)).select(
        double_array(features).alias("values"), *flags
    )


def _iter_feature_values(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield the values for each subset and feature, a few batches at a time, with nulls converted to NaN."""
    while buffered_batches := list(islice(batches, max(1, COLUMNS_PER_SORT // width))):
        arrays, *flags = pa.Table.from_batches(buffered_batches).columns
        chunks = [
            chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T
            for chunk in arrays.chunks
        ]
        columns = np.concatenate(chunks, axis=1, out=np.empty((width, len(arrays))))
        for subset_no, mask in enumerate(flag.to_numpy() for flag in flags):
            if mask.any():
                indexer = slice(None) if mask.all() else mask
                yield from (
                    ((subset_no, feature_no), values[indexer])
                    for feature_no, values in enumerate(columns)
                )


def _compress_summary(points: np.ndarray, ranks: np.ndarray) -> _Summary:
    if len(points) > SUMMARY_POINTS:
        indices = np.unique(
            ranks.searchsorted(
                -(np.arange(1, SUMMARY_POINTS + 1) * ranks[-1] // -SUMMARY_POINTS)
            )
        )
        points, ranks = points[indices], ranks[indices]
    return points, np.diff(ranks, prepend=0)


def _merge_summaries(summaries: Sequence[_Summary]) -> _Summary:
    points, weights = map(np.concatenate, zip(*summaries))
    order = points.argsort()
    return _compress_summary(points[order], weights[order].cumsum())


def _summary_to_row(key: Sequence[int], summary: _Summary) -> dict[str, list]:
    fields = (*key, *(array.tobytes() for array in summary))
    return {name: [value] for name, value in zip((*KEYS, "points", "weights"), fields)}


def _get_key_and_summary(group: pa.Table) -> tuple[list[int], _Summary]:
    rows = group.to_pylist()
    summaries = [
        (np.frombuffer(row["points"]), np.frombuffer(row["weights"], np.int64))
        for row in rows
    ]
    return [rows[0][name] for name in KEYS], _merge_summaries(summaries)


def _merge_group_summaries(group: pa.Table) -> pa.Table:
    return pa.table(_summary_to_row(*_get_key_and_summary(group)))


def _compute_group_bracket(group: pa.Table) -> pa.Table:
    key, (points, weights) = _get_key_and_summary(group)
    count, bounds = int(weights.sum()), [None, None]
    if count:
        bounds = points[
            weights.cumsum().searchsorted(
                [(count + 1) // 2 - RANK_ERROR * count, count // 2 + 1]
            )
        ]
    fields = [
        *(pa.array([i], pa.int32()) for i in key),
        [count],
        *(pa.array([x], pa.float64()) for x in bounds),
    ]
    return pa.table(fields, [*KEYS, "value_count", "low", "high"])
