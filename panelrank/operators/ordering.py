"""Row numbers, ranks, running totals and top-N selection for groups of any size.

A plain window sorts each group in a single task, so it is used only after checking that the largest group is small.
Otherwise the rows are range-partitioned by sort order, each partition is summed independently, and the totals of the
preceding partitions are added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from panelrank.operators.cleaning import stack_by_name
from panelrank.session import checkpoint, get_max_task_rows

SortOrder = Sequence[Column | str]


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or the total row count if ``keys`` is empty."""
    if not keys:
        return df.count()
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
    group_rows: int | None = None,
) -> DataFrame:
    """Add a per-group running total column for each entry in ``amounts``, up to and including the current row.

    ``order`` must be unique within each group, so aggregate ties first. ``group_rows`` is an optional upper bound on
    group size; if omitted, the input is checkpointed and the largest group size is computed.
    """
    if group_rows is None:
        df = checkpoint(df)
        group_rows = max_group_size(df, keys)
    amounts_df = df.withColumns(dict(amounts))
    if group_rows > get_max_task_rows(df.sparkSession):
        return _distributed_running_totals(amounts_df, keys, order, list(amounts))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return amounts_df.withColumns({name: F.sum(name).over(window) for name in amounts})


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    group_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_totals(df, keys, order, {name: lit(1)}, group_rows)


def with_average_rank(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Rank each group's rows by ascending ``value``, assigning ties their average rank.

    A group may be heavily skewed towards one value, so each distinct value is ranked once and the rank is joined back.
    The ``keys`` and ``value`` columns must not contain nulls.
    """
    counts = with_running_totals(
        df.groupBy(*keys, value).count(), keys, [value], {name: col("count")}
    )
    return df.join(
        counts.select(*keys, value, (col(name) - (col("count") - 1) / 2).alias(name)),
        [*keys, value],
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so a large group is never sent in full to a single task.
    """
    ranked = df.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(name) <= n)


def _distributed_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, columns: list[str]
) -> DataFrame:
    # Range boundaries come from random sampling. Checkpoint so that both uses below, and any retried tasks, see the
    # same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = totals.withColumns(
        {name: F.sum(name).over(offset_window) for name in columns}
    )

    # Prepend each offset to its partition as an extra row. This avoids a join and handles null group keys correctly.
    unioned = stack_by_name(
        partitioned.withColumn("_is_row", lit(True)),
        offsets.withColumn("_is_row", lit(False)),
    )
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Repartition by ID to give each range its own task; hash partitioning would put several ranges in some tasks.
    repartitioned = unioned.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )
    running_totals = repartitioned.withColumns(
        {name: F.sum(name).over(window) for name in columns}
    )
    return running_totals.filter("_is_row").drop("_slice", "_is_row")
