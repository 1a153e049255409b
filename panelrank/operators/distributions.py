"""Rank statistics for features: correlation with outcomes and distribution drift."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from panelrank.functions.names import column
from panelrank.functions.numbers import round_decimals
from panelrank.operators.cleaning import stack_by_name
from panelrank.operators.ordering import (
    max_group_size,
    with_average_rank,
    with_running_totals,
)
from panelrank.operators.quantiles import (
    feature_name_from_index,
    unpivot_features,
    add_missing_features,
)
from panelrank.operators.splits import TEST, TRAIN, in_split
from panelrank.session import checkpoint, get_max_task_rows

# Values are rounded to this many decimals before comparison, so that floating-point noise does not break ties.
TIE_DECIMALS = 8

# Number of bins per factor of e in a feature's log-scale histogram. 750,000 bins cover the full range of doubles.
BINS_PER_FOLD = 512

SPLITS = (TRAIN, TEST)


def daily_rank_correlations(
    rows: DataFrame, features: Sequence[str], outcome: str
) -> DataFrame:
    """Compute each feature's Spearman correlation with ``outcome`` across symbols, per date.

    Returns ``feature, trade_date, pair_count, correlation``. A date is included only if it has at least three non-null
    pairs and neither variable is constant. ``rows`` is read more than once and should be materialised or checkpointed.
    """
    valid_df = rows.select("trade_date", outcome, *map(column, features)).filter(
        col(outcome).isNotNull()
    )
    fits_in_task = max_group_size(valid_df, ["trade_date"]) <= get_max_task_rows(
        rows.sparkSession
    )
    daily = (_correlate_in_memory if fits_in_task else _correlate_distributed)(
        valid_df, features, outcome
    )
    return daily.filter(
        (col("pair_count") >= 3) & col("correlation").isNotNull()
    ).select(
        feature_name_from_index(features),
        "trade_date",
        "pair_count",
        greatest(least("correlation", lit(1.0)), lit(-1.0)).alias("correlation"),
    )


def distribution_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count and mean in the 'train' and 'test' splits, and the ``distance`` between the splits.

    The distance is the exact two-sample Kolmogorov-Smirnov statistic, or null if either split has no values. A
    histogram gives the CDF difference at each bin's upper edge and an upper bound on the difference within the bin.
    Only the few bins whose bound exceeds the largest edge difference are sorted and evaluated per value. ``rows`` is
    read more than once and should be materialised or checkpointed.
    """
    value = _round_for_ties("unrounded")
    signed_log = signum(value) * log1p(F.abs(value))
    values = (
        unpivot_features(rows.filter(col("split").isin(*SPLITS)), features, "split")
        .withColumnRenamed("value", "unrounded")
        .withColumns(
            {"value": value, "bin": floor(signed_log * BINS_PER_FOLD).cast("int")}
        )
    )
    bins = checkpoint(_build_histogram(values))
    summary = (
        stack_by_name(
            bins, _cdf_differences_within_bins(values, bins.filter("is_open"))
        )
        .groupBy(feature_name_from_index(features))
        .agg(
            *(F.sum(split).alias(f"{split}_count") for split in SPLITS),
            *(
                try_divide(F.sum(f"{split}_sum"), F.sum(split)).alias(f"{split}_mean")
                for split in SPLITS
            ),
            F.max("difference").alias("distance"),
        )
    )
    return add_missing_features(summary, features).fillna(
        {f"{split}_count": 0 for split in SPLITS}
    )


def _build_histogram(values: DataFrame) -> DataFrame:
    """Compute each bin's counts and sum per split, and the CDF ``difference`` at its upper edge.

    ``is_open`` flags bins that could contain a difference larger than the feature's largest edge difference.
    """
    feature_window = Window.partitionBy("feature_no")
    sums = (
        F.sum(when(in_split(split), col("unrounded"))).alias(f"{split}_sum")
        for split in SPLITS
    )
    bin_totals = values.groupBy("feature_no", "bin").agg(*_split_counts(), *sums)
    bins = bin_totals.withColumns(
        {
            f"{split}_before": F.sum(split).over(feature_window.orderBy("bin"))
            - col(split)
            for split in SPLITS
        }
        | {f"{split}_count": F.sum(split).over(feature_window) for split in SPLITS}
    )
    train = col(TRAIN)
    test = col(TEST)
    zero = lit(0)
    upper_bound = greatest(_cdf_difference(train, zero), _cdf_difference(zero, test))
    edge_differences = bins.withColumn("difference", _cdf_difference(train, test))
    return edge_differences.withColumn(
        "is_open", upper_bound > F.max("difference").over(feature_window)
    )


def _cdf_differences_within_bins(values: DataFrame, bins: DataFrame) -> DataFrame:
    keys = ["feature_no", "bin"]
    # Safe to broadcast: the number of bins is bounded by the range of doubles, regardless of row count.
    bin_values = values.join(broadcast(bins.select(*keys)), keys, "left_semi")
    value_counts = bin_values.groupBy(*keys, "value").agg(*_split_counts())
    running_counts = with_running_totals(
        value_counts, keys, ["value"], {split: col(split) for split in SPLITS}
    )
    difference = _cdf_difference(col(TRAIN), col(TEST)).alias("difference")
    return running_counts.join(bins.drop(*SPLITS), keys).select(
        "feature_no", difference
    )


def _split_counts() -> list[Column]:
    return [count_if(in_split(split)).alias(split) for split in SPLITS]


def _cdf_difference(train_in_bin: Column, test_in_bin: Column) -> Column:
    """Return the absolute difference between the train and test CDFs, given cumulative counts within a bin."""
    train_cdf = try_divide(col("train_before") + train_in_bin, "train_count")
    return F.abs(train_cdf - try_divide(col("test_before") + test_in_bin, "test_count"))


def _correlate_in_memory(
    rows: DataFrame, features: Sequence[str], outcome: str
) -> DataFrame:
    """Compute each date's correlations in NumPy, avoiding two Spark sorts of the unpivoted values."""

    # The helpers are nested so that they are pickled by value with the task.
    def to_rounded_matrix(group: pa.Table) -> np.ndarray:
        values = np.array([group[name].to_numpy() for name in (outcome, *features)])
        scale = 10.0**TIE_DECIMALS
        roundable = np.abs(values) < 2.0**53 / scale
        fraction, whole = np.modf(values[roundable] * scale)
        values[roundable] = (whole + np.trunc(2 * fraction)) / scale
        return values

    def compute_centred_ranks(sorted_values: np.ndarray) -> np.ndarray:
        edges = np.concatenate(
            ([True], sorted_values[1:] != sorted_values[:-1], [True])
        ).nonzero()[0]
        return ((edges[:-1] + edges[1:] - len(sorted_values)) / 2).repeat(
            edges[1:] - edges[:-1]
        )

    def correlate(group: pa.Table) -> pa.Table:
        matrix = to_rounded_matrix(group)
        counts = []
        correlations = []
        outcomes, *feature_arrays = matrix.take(matrix[0].argsort(), axis=1)
        for values in feature_arrays:
            is_valid = ~np.isnan(values)
            order = values[is_valid].argsort()
            x = compute_centred_ranks(values[is_valid][order])
            y = compute_centred_ranks(outcomes[is_valid])[order]
            denominator = ((x @ x) * (y @ y)) ** 0.5
            counts.append(len(x))
            correlations.append(x @ y / denominator if denominator else None)
        return pa.table(
            {
                "trade_date": pa.repeat(group["trade_date"][0], len(counts)),
                "feature_no": pa.array(range(len(counts)), pa.int32()),
                "pair_count": counts,
                "correlation": pa.array(correlations, pa.float64()),
            }
        )

    schema = "trade_date date, feature_no int, pair_count bigint, correlation double"
    return rows.groupBy("trade_date").applyInArrow(correlate, schema)


def _correlate_distributed(
    rows: DataFrame, features: Sequence[str], outcome: str
) -> DataFrame:
    keys = ["trade_date", "feature_no"]
    pairs = unpivot_features(
        rows.withColumn(outcome, _round_for_ties(outcome)),
        features,
        "trade_date",
        outcome,
    )
    ranked = with_average_rank(
        pairs.withColumn("value", _round_for_ties("value")), keys, "value", "x"
    )
    ranked = with_average_rank(checkpoint(ranked.drop("value")), keys, outcome, "y")
    coefficient = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    return ranked.groupBy(*keys).agg(
        count("*").alias("pair_count"), coefficient.alias("correlation")
    )


def _round_for_ties(name: str) -> Column:
    return round_decimals(column(name), TIE_DECIMALS)
