"""Data model and batch inference for a boosted-tree classifier."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, lit, posexplode
from pyspark.sql.types import StructType

from panelrank.functions.transfer import pack_columns, unpack_columns
from panelrank.operators.features import Medians, align_features, impute_medians
from panelrank.session import materialize

# Number of Arrow batches scored together to amortize the overhead of each NumPy call.
BATCHES_PER_TRAVERSAL = 4

# Number of factors multiplied before taking one logarithm. Each is at most 2, so the product cannot overflow.
FACTORS_PER_LOGARITHM = 512

_LOSS_SUM_SCHEMA = "step bigint, loss double, rows bigint"
_TRAVERSAL_SCHEMA = "_log_odds double, _losses array<double>, _rows bigint"

_TraversalFn = Callable[[Sequence[pa.Array]], Iterator[np.ndarray]]


class Node(NamedTuple):
    """A decision tree node. Node 1 is the root, and a node without a feature is a leaf.

    At split node n, a row goes to node 2n if its value is below the threshold, or if it is null and ``missing_left``
    is set. Otherwise it goes to node 2n + 1.
    """

    node_no: int | None
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose leaf values sum to the log-odds of outperforming the benchmark.

    ``medians`` holds the values used to impute nulls during training, and ``notes`` holds training metadata.
    """

    trees: Sequence[Sequence[Node]]
    features: Sequence[str]
    medians: Medians = field(default_factory=dict)
    notes: Mapping = field(default_factory=dict)

    @classmethod
    def constant(cls, probability: float, features: Sequence[str] = ()) -> "TreeModel":
        """Create a model that predicts the same probability for every row."""
        with np.errstate(divide="ignore"):
            log_odds = float(np.log(probability) - np.log1p(-probability))
        return cls([[Node(1, leaf_value=log_odds)]], features)

    def first_trees(self, count: int) -> "TreeModel":
        """Return the model truncated to the first ``count`` boosting steps."""
        return replace(self, trees=self.trees[:count])

    def noting(self, **notes) -> "TreeModel":
        """Return a copy of the model with the given metadata merged into ``notes``."""
        return replace(self, notes={**self.notes, **notes})

    def training_medians(self) -> Medians:
        """Return ``medians``, raising ``ValueError`` if the model has features but no medians."""
        if self.features and not self.medians:
            raise ValueError("This model was saved without its training medians")
        return self.medians

    def probability(self, feature_cols: Mapping[str, Column] | None = None) -> Column:
        """Return the predicted probability of label 1.

        ``feature_cols`` maps feature names to columns, and any model feature it omits is treated as 0. It defaults to
        the row's own columns, imputed with the training medians.
        """
        if feature_cols is None:
            feature_cols = impute_medians(self.training_medians())
        return predict_probabilities([self], feature_cols)[0].alias("probability")

    def log_loss_by_step(self, df: DataFrame, known: int = 0) -> list[float]:
        """Compute the mean log loss on labelled rows after each boosting step, in a single pass.

        The first ``known`` losses are omitted.
        """
        thresholds = _index_thresholds(self.trees)
        traverse = _make_traversal_fn(
            [_encode_tree(tree, thresholds) for tree in self.trees], thresholds
        )
        sum_log_loss = _make_loss_sum_fn()

        def compute_batch_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while batch_group := list(islice(batches, BATCHES_PER_TRAVERSAL)):
                labels, feature_arrays = pa.Table.from_batches(batch_group).columns
                features = unpack_columns(feature_arrays.chunks, len(thresholds))
                signs = 1.0 - 2 * labels.to_numpy()
                losses = [
                    sum_log_loss(signs * log_odds)
                    for log_odds in islice(accumulate(traverse(features)), known, None)
                ]
                yield pa.record_batch(
                    {
                        "step": range(len(losses)),
                        "loss": losses,
                        "rows": [len(signs)] * len(losses),
                    }
                )

        packed_features = pack_columns(
            align_features(impute_medians(self.training_medians()), list(thresholds))
        )
        loss_sums = df.select("label", packed_features.alias("features")).mapInArrow(
            compute_batch_losses, _LOSS_SUM_SCHEMA
        )
        return [
            loss
            for _, loss in sorted(
                loss_sums.groupBy("step").agg(F.sum("loss") / F.sum("rows")).collect()
            )
        ]

    def scores_and_losses(
        self, df: DataFrame, passthrough_cols: Sequence[str], eval_filter: Column
    ) -> tuple[DataFrame, list[float]]:
        """Return materialized scores for all rows and ``log_loss_by_step`` for the rows matching ``eval_filter``.

        The scores contain ``passthrough_cols`` and ``probability``. The trees are traversed only once per row. The loss
        sums for each group of batches are attached to its first row.
        """
        thresholds = _index_thresholds(self.trees)
        traverse = _make_traversal_fn(
            [_encode_tree(tree, thresholds) for tree in self.trees], thresholds
        )
        sum_log_loss = _make_loss_sum_fn()
        schema = StructType(
            [
                *df.select(*passthrough_cols).schema,
                *StructType.fromDDL(_TRAVERSAL_SCHEMA),
            ]
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while batch_group := list(islice(batches, BATCHES_PER_TRAVERSAL)):
                *passthrough_arrays, eval_mask, labels, feature_arrays = (
                    pa.Table.from_batches(batch_group).columns
                )
                eval_indices = np.flatnonzero(eval_mask.to_numpy())
                log_odds = np.zeros(len(labels))
                losses = []
                signs = 1.0 - 2 * labels.to_numpy()[eval_indices]
                for leaf_values in traverse(
                    unpack_columns(feature_arrays.chunks, len(thresholds))
                ):
                    log_odds += leaf_values
                    losses.append(sum_log_loss(signs * log_odds.take(eval_indices)))
                null_padding = [None] * (len(labels) - 1)
                columns = [
                    *passthrough_arrays,
                    log_odds,
                    [losses, *null_padding],
                    [len(eval_indices), *null_padding],
                ]
                yield from pa.table(columns, schema.names).combine_chunks().to_batches()

        packed_features = pack_columns(
            align_features(impute_medians(self.training_medians()), list(thresholds))
        )
        inputs = df.select(
            *passthrough_cols,
            eval_filter.alias("_counted"),
            col("label").alias("_label"),
            packed_features.alias("_values"),
        )
        scored = materialize(inputs.mapInArrow(score_batches, schema))
        loss_sums = scored.filter("_rows > 0").select(
            "_rows", posexplode("_losses").alias("step", "loss")
        )
        losses = [
            loss
            for _, loss in sorted(
                loss_sums.groupBy("step").agg(F.sum("loss") / F.sum("_rows")).collect()
            )
        ]
        return (
            scored.select(
                *passthrough_cols, _logistic(col("_log_odds")).alias("probability")
            ),
            losses,
        )


def predict_probabilities(
    models: Sequence[TreeModel], feature_cols: Mapping[str, Column]
) -> list[Column]:
    """Return one probability column per model. When selected together, they serialize each row to Python only once."""
    thresholds = _index_thresholds([tree for model in models for tree in model.trees])
    encoded_models = [
        [_encode_tree(tree, thresholds) for tree in model.trees] for model in models
    ]
    if thresholds:
        traverse = _make_traversal_fn(
            list(chain.from_iterable(encoded_models)), thresholds
        )
        log_odds = _sum_leaf_values(
            traverse,
            list(map(len, encoded_models)),
            align_features(feature_cols, list(thresholds)),
        )
    else:
        log_odds = [
            lit(float(sum(leaf_values[0] for _, leaf_values in trees)))
            for trees in encoded_models
        ]
    return list(map(_logistic, log_odds))


def predict_label(probability: Column) -> Column:
    """Return 1 if the probability is strictly greater than 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _make_loss_sum_fn() -> Callable[[np.ndarray], float]:
    """Build a function that sums the log loss from negated margins (the log-odds against each row's true label).

    The function is nested so that it is serialized with the task.
    """

    def sum_log_loss(neg_margins: np.ndarray) -> float:
        # Equivalent to summing ``logaddexp(0, neg_margins)``, but avoids computing a logarithm for every value.
        chunk_starts = np.arange(0, len(neg_margins), FACTORS_PER_LOGARITHM)
        products = np.multiply.reduceat(1 + np.exp(-np.abs(neg_margins)), chunk_starts)
        return np.maximum(neg_margins, 0).sum() + np.log(products).sum()

    return sum_log_loss


def _get_threshold(node: Node) -> float:
    """Return the node's threshold, mapping None and NaN to -inf so that no value falls below it."""
    return (
        -math.inf
        if node.threshold is None or math.isnan(node.threshold)
        else node.threshold
    )


def _index_thresholds(trees: Sequence[Sequence[Node]]) -> dict[str, dict[float, int]]:
    """Map each split feature's distinct thresholds to 0-based indices in ascending order."""
    thresholds = defaultdict(set)
    for node in chain.from_iterable(trees):
        if node.feature is not None:
            thresholds[node.feature].add(_get_threshold(node))
    return {
        name: {value: index for index, value in enumerate(sorted(values))}
        for name, values in thresholds.items()
    }


def _encode_tree(
    tree: Sequence[Node], thresholds: Mapping[str, Mapping[float, int]]
) -> tuple[tuple | int, np.ndarray]:
    """Encode a tree as nested ``(feature, missing_left, threshold_index, left, right)`` tuples plus its leaf values.

    Leaves are encoded as indices that increase from left to right. A missing node or leaf value contributes 0.
    """
    nodes = {node.node_no: node for node in tree}
    leaf_values = []

    def encode_node(node_no: int) -> tuple | int:
        node = nodes.get(node_no) or Node(node_no)
        if node.feature is None:
            leaf_values.append(node.leaf_value or 0.0)
            return len(leaf_values) - 1
        left = encode_node(2 * node_no)
        right = encode_node(2 * node_no + 1)
        return (
            node.feature,
            bool(node.missing_left),
            thresholds[node.feature][_get_threshold(node)],
            left,
            right,
        )

    return encode_node(1), np.array(leaf_values)


def _make_traversal_fn(
    encoded_trees: Sequence[tuple[tuple | int, np.ndarray]],
    thresholds: Mapping[str, Mapping[float, int]],
) -> _TraversalFn:
    """Build a vectorised function that takes the features in ``thresholds`` and yields the rows' leaf values per tree.

    A single SQL expression with ten thousand splits would take Spark longer to compile than to run. Instead, each value
    is first binned by the number of its feature's thresholds it meets or exceeds, so a split becomes one branch-free
    comparison of small integers over many rows. The helpers are nested so that they are serialized with the task.
    """
    bin_edges = {
        name: np.array(list(values), float) for name, values in thresholds.items()
    }
    leaf_index_type = np.min_scalar_type(
        max(len(leaf_values) for _, leaf_values in encoded_trees)
    ).type

    def bin_feature(name: str, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return two arrays of bin indices: for splits that send nulls right (last bin) and left (first bin)."""
        np_values = values.to_numpy(zero_copy_only=False)
        edges = bin_edges[name]
        bins = edges.searchsorted(np_values, "right").astype(
            np.min_scalar_type(len(edges))
        )
        return bins, bins * ~np.isnan(np_values) if values.null_count else bins

    def find_leaf_indices(
        node: tuple | int, binned_features: dict[str, tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        if not isinstance(node, tuple):
            return leaf_index_type(node)
        feature, missing_left, threshold_index, left, right = node
        goes_right = (binned_features[feature][missing_left] > threshold_index).view(
            np.uint8
        )
        if isinstance(left, tuple):
            return np.maximum(
                find_leaf_indices(left, binned_features),
                goes_right * find_leaf_indices(right, binned_features),
            )
        leaf_offset = (
            goes_right * (find_leaf_indices(right, binned_features) - left)
            if isinstance(right, tuple)
            else goes_right
        )
        return leaf_offset + leaf_index_type(left)

    def traverse(features: Sequence[pa.ChunkedArray]) -> Iterator[np.ndarray]:
        binned_features = {
            name: bin_feature(name, values) for name, values in zip(bin_edges, features)
        }
        return (
            leaf_values.take(find_leaf_indices(root, binned_features))
            for root, leaf_values in encoded_trees
        )

    return traverse


def _sum_leaf_values(
    traverse: _TraversalFn, tree_counts: Sequence[int], feature_cols: Sequence[Column]
) -> list[Column]:
    """Sum the predicted leaf values per model. ``tree_counts`` gives the number of consecutive trees in each model."""
    feature_count = len(feature_cols)
    field_names = [f"model_{i}" for i in range(len(tree_counts))]

    def predict_log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        while batch_group := list(islice(batches, BATCHES_PER_TRAVERSAL)):
            tree_outputs = traverse(unpack_columns(batch_group, feature_count))
            totals = np.zeros((len(field_names), sum(map(len, batch_group))))
            for total, tree_count in zip(totals, tree_counts):
                for leaf_values in islice(tree_outputs, tree_count):
                    total += leaf_values
            yield pa.StructArray.from_arrays(list(totals), field_names)

    sums = arrow_udf(
        predict_log_odds, ", ".join(f"{name} double" for name in field_names)
    )(pack_columns(feature_cols))
    return [sums[name] for name in field_names]
