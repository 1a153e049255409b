"""Compute medians and quantiles for multiple features at once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    ceil,
    col,
    expr,
    floor,
    get,
    inline,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    raise_error,
    spark_partition_id,
    when,
)

from panelrank.functions.names import double_array, quoted, text_array
from panelrank.operators.brackets import (
    BRACKETS,
    count_bracket_values,
    find_median_brackets,
)
from panelrank.operators.ordering import max_group_size, with_running_totals
from panelrank.session import (
    broadcast_if_small,
    create_small_dataframe,
    get_max_task_rows,
)

# Half-width of the bracket (lower and upper bound) around the median, in normalized rank.
BRACKET_MARGIN = 0.003
BRACKET = (0.5 - BRACKET_MARGIN, 0.5 + BRACKET_MARGIN)

# A KLL sketch of size k has a normalized rank error below 3 / k with 99% confidence. Sizing it for a quarter of the
# error tolerance puts that tolerance ten standard deviations away.
SKETCH_SIZE_BY_ERROR = 12

# Number of per-partition sketches combined by each task before the final merge.
SKETCHES_PER_MERGE = 256


def summarise_features(
    rows: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    **statistics: str,
) -> DataFrame:
    """Compute the named statistics in a single pass, returning one row per group and ``feature``.

    Each statistic is a SQL aggregate with ``{0}`` as a placeholder for the feature. Passing one SQL string to Spark
    is much faster than passing thousands of Column objects.
    """

    def summary_sql(feature: str) -> str:
        return f"struct({', '.join(f'{sql.format(quoted(feature))} AS {name}' for name, sql in statistics.items())})"

    summaries = rows.groupBy(*group_cols).agg(
        expr(f"array({', '.join(map(summary_sql, features))})").alias("summaries")
    )
    exploded = summaries.select(
        *group_cols, posexplode("summaries").alias("feature_no", "summary")
    )
    return exploded.select(*group_cols, feature_name_from_index(features), "summary.*")


def unpivot_features(rows: DataFrame, features: Sequence[str], *kept: str) -> DataFrame:
    """Unpivot non-null feature values to long format: the ``kept`` columns, ``feature_no`` and ``value``.

    Features are identified by index, which is cheaper to shuffle and sort than a name. Use
    ``feature_name_from_index`` to restore the name.
    """
    unpivoted = rows.select(
        *kept, posexplode(double_array(features)).alias("feature_no", "value")
    )
    return unpivoted.filter(col("value").isNotNull())


def feature_name_from_index(features: Sequence[str]) -> Column:
    """Look up the feature name for each row's ``feature_no``."""
    return get(text_array(features), "feature_no").alias("feature")


def add_missing_features(summary: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from ``summary``, which is keyed by ``feature``."""
    all_features = create_small_dataframe(
        summary.sparkSession, [(name,) for name in features], "feature string"
    )
    return all_features.join(summary, "feature", "left")


def exact_medians(
    rows: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    group_rows: int | None = None,
) -> DataFrame:
    """Return ``feature, value_count, median`` per group, averaging the two middle values for even counts.

    Spark's ``median`` collects all of a group's values in one task, so it is only used for groups known to be small.
    ``rows`` is scanned several times and should be materialized or checkpointed. ``group_cols`` must not contain nulls.
    ``group_rows`` is the row count of the largest group, if known.
    """
    if group_rows is None:
        group_rows = max_group_size(rows, group_cols)
    if (
        features
        and not group_cols
        and group_rows > get_max_task_rows(rows.sparkSession)
    ):
        return exact_medians_by_subset(rows, features, [lit(True)], group_rows).drop(
            "subset_no"
        )
    if group_rows * len(features) > get_max_task_rows(rows.sparkSession):
        return _medians_by_bracket(rows, features, group_cols, group_rows)
    return summarise_features(
        rows, features, group_cols, value_count="count({0})", median="median({0})"
    )


def exact_medians_by_subset(
    rows: DataFrame,
    features: Sequence[str],
    subset_filters: Sequence[Column],
    max_subset_rows: int,
) -> DataFrame:
    """Compute ``exact_medians`` per ``subset_no`` for the possibly overlapping subsets defined by ``subset_filters``.

    All subsets share the same two scans. ``max_subset_rows`` is the row count of the largest subset.
    """
    bounds = find_median_brackets(rows, features, subset_filters)
    counts = count_bracket_values(rows, features, subset_filters, bounds)
    brackets = create_small_dataframe(rows.sparkSession, bounds, BRACKETS)
    return _medians_from_counts(
        counts, brackets, features, ["subset_no"], max_subset_rows
    )


def approx_medians(
    rows: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return ``feature, value_count, median`` in one pass, with a normalized rank error of at most ``rank_error``."""
    quantiles = add_missing_features(
        _sketch_quantiles(rows, features, (), [0.5], rank_error), features
    ).fillna({"value_count": 0})
    return quantiles.select(
        "feature", "value_count", get("estimate", 0).alias("median")
    )


def approx_percentiles(
    rows: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    group_cols: Sequence[str],
    rank_error: float = 0.005,
) -> DataFrame:
    """Return ``feature, percentile, value_count, estimate`` from one sketch per feature and group, skipping empty ones."""
    quantiles = _sketch_quantiles(
        rows,
        features,
        group_cols,
        [percentile / 100 for percentile in percentiles],
        rank_error,
    )
    estimates = arrays_zip(lit(list(percentiles)).alias("percentile"), "estimate")
    exploded = quantiles.select(
        "feature", *group_cols, "value_count", inline(estimates)
    )
    return exploded.select(
        "feature", *group_cols, "percentile", "value_count", "estimate"
    )


def _medians_by_bracket(
    rows: DataFrame, features: Sequence[str], group_cols: Sequence[str], group_rows: int
) -> DataFrame:
    """Compute exact medians in two scans, shuffling less than 1% of the values.

    A sketch provides lower and upper bounds for the median. Values outside this bracket only need to be counted, so
    they are mapped to +/- infinity and only the values inside are sorted. Sketch error cannot produce a wrong result:
    if the bracket misses the median, the middle value is infinite and an error is raised.
    """
    keys = [*group_cols, "feature_no"]
    brackets = _brackets_from_sketches(
        _sketch_quantiles(rows, features, group_cols, BRACKET, BRACKET_MARGIN),
        features,
        group_cols,
    )
    joined = unpivot_features(rows, features, *group_cols).join(brackets, keys)
    counts = joined.groupBy(
        *keys, "value_count", _collapse_outside_bracket("low", "high").alias("value")
    ).count()
    return _medians_from_counts(counts, brackets, features, group_cols, group_rows)


def _brackets_from_sketches(
    quantiles: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    return broadcast_if_small(
        quantiles.select(
            *group_cols,
            (array_position(text_array(features), col("feature")) - 1)
            .cast("int")
            .alias("feature_no"),
            "value_count",
            get("estimate", 0).alias("low"),
            get("estimate", 1).alias("high"),
        )
    )


def _collapse_outside_bracket(low_col: str, high_col: str) -> Column:
    value = col("value")
    return (
        when(value < col(low_col), -math.inf)
        .when(value > col(high_col), math.inf)
        .otherwise(value)
    )


def _medians_from_counts(
    counts: DataFrame,
    brackets: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    group_rows: int,
) -> DataFrame:
    """Compute medians from the ``count`` per ``value``, where values outside the bracket are +/- infinity."""
    keys = [*group_cols, "feature_no"]
    value = col("value")
    max_bracket_rows = math.ceil(4 * BRACKET_MARGIN * group_rows) + 4
    ranked = with_running_totals(
        counts, keys, ["value"], {"last_rank": col("count")}, max_bracket_rows
    )

    def half_value_at_rank(rank: Column) -> Column:
        rank_value = F.min(when(col("last_rank") >= rank, value))
        return when(F.abs(rank_value) < math.inf, rank_value / 2).otherwise(
            raise_error("A median is outside its bracket")
        )

    median_rank = (col("value_count") + 1) / 2
    median = half_value_at_rank(floor(median_rank)) + half_value_at_rank(
        ceil(median_rank)
    )
    medians = ranked.groupBy(*keys, "value_count").agg(median.alias("median"))
    empty_groups = (
        brackets.filter(col("value_count") == 0)
        .withColumnRenamed("low", "median")
        .drop("high")
    )
    return medians.unionByName(empty_groups).select(
        *group_cols, feature_name_from_index(features), "value_count", "median"
    )


def _sketch_quantiles(
    rows: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return ``value_count`` and an ``estimate`` array of quantiles per group and ``feature``.

    The array has one element per probability, or is null if there are no values. Sketches are merged in two stages
    so that no single task receives a sketch from every task on a large cluster.
    """
    return _estimate_from_sketches(
        _sketches(rows, features, group_cols, rank_error),
        group_cols,
        probabilities,
        rank_error,
    )


def _sketch_size(rank_error: float) -> int:
    return math.ceil(SKETCH_SIZE_BY_ERROR / rank_error)


def _sketches(
    rows: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    rank_error: float,
) -> DataFrame:
    bucketed = rows.withColumn(
        "_bundle", floor(spark_partition_id() / SKETCHES_PER_MERGE)
    )
    sketch_sql = (
        f"kll_sketch_agg_double(CAST({{0}} AS double), {_sketch_size(rank_error)})"
    )
    return summarise_features(
        bucketed, features, [*group_cols, "_bundle"], sketch=sketch_sql
    )


def _estimate_from_sketches(
    sketches: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    size = _sketch_size(rank_error)
    merged = sketches.groupBy(*group_cols, "feature").agg(
        expr(f"kll_merge_agg_double(sketch, {size})").alias("sketch")
    )
    value_count = kll_sketch_get_n_double("sketch")
    estimate = when(
        value_count > 0,
        kll_sketch_get_quantile_double("sketch", lit(list(probabilities))),
    )
    return merged.select(
        *group_cols,
        "feature",
        value_count.alias("value_count"),
        estimate.alias("estimate"),
    )
