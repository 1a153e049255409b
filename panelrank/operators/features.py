"""Feature selection and missing value imputation."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType

from panelrank.defaults import MAX_MISSING_RATIO
from panelrank.functions.names import column
from panelrank.operators.quantiles import (
    approx_medians,
    exact_medians,
    exact_medians_by_subset,
    summarise_features,
)
from panelrank.session import broadcast_if_small, run_concurrently, get_max_task_rows

# Identifiers, metadata, columns that leak the outcome, and columns added by training and ranking.
NON_FEATURE_COLUMNS = (
    "symbol",
    "trade_date",
    "report_date",
    "sector",
    "metric_count",
    "outcome_date",
    "future_return",
    "benchmark_return",
    "label",
    "row_no",
    "split",
    "probability",
    "dataset_rows",
)

# Spark's generated code for a scan of hundreds of columns is too large for the JVM to compile and runs much slower.
FEATURES_PER_SCAN = 32

Medians = Mapping[str, float | None]


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns, based only on the schema."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def feature_columns(dataset: DataFrame) -> list[str]:
    """Return the columns usable as model features, in schema order."""
    return [
        name for name in numeric_columns(dataset) if name not in NON_FEATURE_COLUMNS
    ]


def missing_ratios(
    rows: DataFrame, features: Sequence[str], max_ratio: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Compute each feature's null count and ratio. ``kept`` is true if the ratio is strictly below ``max_ratio``."""
    counts = summarise_features(
        rows, features, row_count="count(*)", value_count="count({0})"
    )
    missing = col("row_count") - col("value_count")
    ratio = try_divide(missing, "row_count")
    return counts.select(
        "feature",
        "row_count",
        missing.alias("missing_count"),
        ratio.alias("missing_ratio"),
        coalesce(ratio < max_ratio, lit(False)).alias("kept"),
    )


def dense_features(
    rows: DataFrame, features: Sequence[str], max_ratio: float = MAX_MISSING_RATIO
) -> list[str]:
    """Return the features whose missing ratio is below ``max_ratio``, in input order."""
    if not features:
        return []
    selected = {
        row.feature
        for row in missing_ratios(rows, features, max_ratio).filter("kept").collect()
    }
    return [name for name in features if name in selected]


def learn_medians(
    rows: DataFrame,
    features: Sequence[str],
    exact: bool = True,
    max_ratio: float | None = None,
) -> Medians:
    """Compute each feature's median, in input order. Features with no values map to ``None``.

    If ``max_ratio`` is set, only ``dense_features`` are included. Tables with many rows and columns are scanned in
    column batches, and sparse features are pruned before computing medians. For other tables, pruning needs no extra
    pass because value counts are computed with the medians.
    """
    if not features:
        return {}
    row_count = rows.count()
    if len(features) > FEATURES_PER_SCAN and row_count > get_max_task_rows(
        rows.sparkSession
    ):
        if max_ratio is not None:
            features = list(
                chain.from_iterable(
                    _map_feature_batches(dense_features, rows, features, max_ratio)
                )
            )
        batch_medians = _map_feature_batches(learn_medians, rows, features, exact)
        return {
            name: median for batch in batch_medians for name, median in batch.items()
        }
    medians = (
        exact_medians(rows, features, group_rows=row_count)
        if exact
        else approx_medians(rows, features)
    )
    return _filter_medians_by_missing_ratio(
        medians.collect(), features, row_count, max_ratio
    )


def learn_medians_by_subset(
    rows: DataFrame,
    features: Sequence[str],
    subsets: Sequence[Column],
    exact: bool = True,
    max_ratio: float | None = None,
) -> list[Medians]:
    """Compute ``learn_medians`` for each filter condition in ``subsets``. Large subsets share scans where possible."""
    spark = rows.sparkSession
    if exact and len(subsets) > 1 and 0 < len(features) <= FEATURES_PER_SCAN:
        counts = rows.agg(*map(count_if, subsets)).first()
        if max(counts) > get_max_task_rows(spark):
            medians = exact_medians_by_subset(
                rows, features, subsets, max(counts)
            ).collect()
            return [
                _filter_medians_by_missing_ratio(
                    [row for row in medians if row.subset_no == i],
                    features,
                    row_count,
                    max_ratio,
                )
                for i, row_count in enumerate(counts)
            ]
    return run_concurrently(
        spark,
        lambda subset: learn_medians(rows.filter(subset), features, exact, max_ratio),
        subsets,
    )


def impute_medians(medians: Medians) -> dict[str, Column]:
    """Build an expression per feature that replaces nulls with its median. Nulls remain if there is no median."""
    return {
        name: coalesce(column(name), lit(median)) for name, median in medians.items()
    }


def impute_group_medians(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Replace nulls with the feature's median within each group. ``rows`` should be materialised or checkpointed."""
    if not features:
        return rows
    group_medians = (
        exact_medians(rows, features, keys)
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("feature", "median"))).alias(
                "_medians"
            )
        )
    )
    imputed = {name: coalesce(column(name), col("_medians")[name]) for name in features}
    return (
        rows.join(broadcast_if_small(group_medians), list(keys))
        .withColumns(imputed)
        .drop("_medians")
    )


def align_features(
    exprs: Mapping[str, Column], features: Sequence[str]
) -> list[Column]:
    """Select ``features`` from ``exprs`` as doubles, in order, using 0 for absent features and ignoring extras."""
    return [
        (exprs[name].cast("double") if name in exprs else lit(0.0)).alias(name)
        for name in features
    ]


def _map_feature_batches(
    func: Callable, rows: DataFrame, features: Sequence[str], *args
) -> list:
    batches = [
        features[start : start + FEATURES_PER_SCAN]
        for start in range(0, len(features), FEATURES_PER_SCAN)
    ]
    return run_concurrently(
        rows.sparkSession, lambda batch: func(rows, batch, *args), batches
    )


def _filter_medians_by_missing_ratio(
    medians: Sequence[Row],
    features: Sequence[str],
    row_count: int,
    max_ratio: float | None,
) -> Medians:
    medians_by_feature = {
        row.feature: row.median
        for row in medians
        if max_ratio is None
        or (row_count and (row_count - row.value_count) / row_count < max_ratio)
    }
    return {
        name: medians_by_feature[name]
        for name in features
        if name in medians_by_feature
    }
