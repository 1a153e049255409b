"""Window expressions over per-symbol time series. Offsets and frames are measured in rows, not calendar days.

Each series has one row per date, so partition size is bounded by the date range regardless of vendor data volume.
All expressions share the same partitioning and ordering, so they need only one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr, lag, last, lead, try_divide

# Rows per partial sum used to compute moving averages (one trading week).
BLOCK_ROWS = 5


def series_window(time_col: str = "trade_date") -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ``time_col``."""
    return Window.partitionBy("symbol").orderBy(time_col)


def forward_fill(value: Column, time_col: str = "trade_date") -> Column:
    """Forward-fill nulls with the last non-null value, regardless of its age. Leading nulls are preserved."""
    return last(value, ignorenulls=True).over(
        series_window(time_col).rowsBetween(Window.unboundedPreceding, 0)
    )


def trailing_return(price: Column, lookback: int) -> Column:
    """Compute the return over the last ``lookback`` rows; null if the lagged price is null or zero."""
    return try_divide(price, lag(price, lookback).over(series_window())) - 1


def forward_return(price: Column, horizon: int) -> Column:
    """Compute the return over the next ``horizon`` rows; null if either price is null or the current price is zero."""
    return try_divide(lead(price, horizon).over(series_window()), price) - 1


def lead_trade_date(offset: int) -> Column:
    """Return the trade date ``offset`` rows ahead, or null if that is past the end of the series."""
    return lead("trade_date", offset).over(series_window())


def block_sum(value_col: str) -> Column:
    """Compute the rolling sum of ``value_col`` over ``BLOCK_ROWS`` rows; null if any value is missing."""
    return expr(" + ".join(_earlier(value_col, offset) for offset in range(BLOCK_ROWS)))


def moving_average(value_col: str, block_sum_col: str, window_size: int) -> Column:
    """Compute the mean of the last ``window_size`` values, including the current row; null if any is missing.

    ``block_sum_col`` must hold the ``block_sum`` of ``value_col``. Spark re-aggregates a sliding frame for every row;
    adding a few lagged block sums is several times faster and avoids the precision loss of a running total.
    """
    covered_rows = window_size - window_size % BLOCK_ROWS
    block_terms = [
        _earlier(block_sum_col, offset) for offset in range(0, covered_rows, BLOCK_ROWS)
    ]
    remainder_terms = [
        _earlier(value_col, offset) for offset in range(covered_rows, window_size)
    ]
    return expr(f"({' + '.join(block_terms + remainder_terms)}) / {window_size}")


def trailing_values(value_col: str, window_size: int) -> Column:
    """Collect the last ``window_size`` values into an array, with nulls for rows before the start of the series."""
    return expr(
        f"array({', '.join(_earlier(value_col, offset) for offset in range(window_size))})"
    )


def sample_stddev(array_col: str, count: int) -> Column:
    """Compute the sample standard deviation of an array column with ``count`` elements; null if any is null.

    Shifting by the first element keeps the sums small, so constant values give exactly 0.
    """
    deltas = [f"({array_col}[{index}] - {array_col}[0])" for index in range(1, count)]
    sum_of_squares = " + ".join(f"{delta} * {delta}" for delta in deltas)
    return expr(
        f"sqrt(({sum_of_squares} - power({' + '.join(deltas)}, 2) / {count}) / {count - 1})"
    )


def _earlier(value_col: str, offset: int) -> str:
    return (
        f"lag({value_col}, {offset}) OVER (PARTITION BY symbol ORDER BY trade_date)"
        if offset
        else value_col
    )
