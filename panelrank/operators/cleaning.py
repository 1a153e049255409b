"""Helpers for filtering rows and symbols and cleaning invalid values."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelrank.defaults import BENCHMARK_SYMBOL
from panelrank.functions.names import column
from panelrank.functions.numbers import finite


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, these predicates are pushed down to the scan."""
    return df.filter(reduce(and_, (col(key).isNotNull() for key in keys)))


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities with null in ``columns`` (by default, all floating-point columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite(column(name)) for name in columns})


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in ``df``. Comparison is case- and whitespace-sensitive."""
    return drop_null_keys(df.select("symbol"), ["symbol"]).distinct()


def filter_by_symbols(df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Keep the rows whose symbol appears in ``symbols_df``.

    This uses an inner join because Spark would push a semi join down towards the scan, adding a shuffle. The inner
    join stays in place and reuses the partitioning by symbol that the neighbouring windows already require.
    """
    return df.join(distinct_symbols(symbols_df), "symbol")


def find_unmatched_symbols(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the symbols in ``df`` that do not appear in ``other_df``."""
    return distinct_symbols(df).join(distinct_symbols(other_df), "symbol", "left_anti")


def exclude_benchmark(df: DataFrame, symbol: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Drop the benchmark's rows, since it cannot outperform itself."""
    return df.filter(col("symbol") != symbol)


def filter_from_date(df: DataFrame, start: date) -> DataFrame:
    """Keep the rows with a trade date on or after ``start``."""
    return df.filter(col("trade_date") >= start)


def filter_until_date(df: DataFrame, cutoff: date) -> DataFrame:
    """Keep the rows with a trade date on or before ``cutoff``. Apply before any window to allow predicate pushdown."""
    return df.filter(col("trade_date") <= cutoff)


def stack_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
