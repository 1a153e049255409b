"""Labels indicating whether a stock's forward return exceeds the benchmark's."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, col, inline, lit, struct

from panelrank.defaults import HORIZON, HORIZONS
from panelrank.functions.names import quoted
from panelrank.functions.series import forward_fill, forward_return, lead_trade_date

OUTCOME_COLUMNS = ("outcome_date", "future_return", "benchmark_return", "label")


def benchmark_returns(benchmark: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute a ``benchmark_<horizon>`` forward return per ``trade_date``. Horizons are measured in benchmark rows."""
    returns = (
        forward_return(col("close"), horizon).alias(f"benchmark_{horizon}")
        for horizon in horizons
    )
    return benchmark.select("trade_date", *returns)


def with_outcomes(
    prices: DataFrame, benchmark: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Add the ``with_returns`` columns and ``label``.

    Unknown outcomes are labelled 0; use ``outcome_is_known`` to distinguish them from underperformance.
    """
    return with_returns(prices, benchmark, horizon).withColumn("label", outperformed())


def with_returns(
    prices: DataFrame, benchmark: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Add ``outcome_date``, ``future_return`` and ``benchmark_return`` to the price series.

    Benchmark returns are joined on the exact trade date. Missing values are forward-filled from the stock's previous
    row, so benchmark dates on which the stock did not trade are never used.
    """
    outcome_cols = (
        expr.alias(name) for name, expr in _outcome_expressions(horizon).items()
    )
    return with_benchmark_returns(prices, benchmark, [horizon]).select(
        *map(quoted, prices.columns), *outcome_cols
    )


def outcomes_by_horizon(
    prices: DataFrame, benchmark: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per price row and horizon with a known outcome. All horizons are computed in a single pass."""
    outcomes = [
        struct(
            lit(horizon).alias("horizon"),
            *(expr.alias(name) for name, expr in _outcome_expressions(horizon).items()),
        )
        for horizon in horizons
    ]
    joined = with_benchmark_returns(prices, benchmark, horizons)
    exploded = joined.withColumn("outcomes", array(*outcomes)).select(
        "symbol", "trade_date", inline("outcomes")
    )
    return exploded.filter(outcome_is_known()).withColumn("label", outperformed())


def outperformed() -> Column:
    """Return 1 if the stock's return strictly exceeds the benchmark's, otherwise 0 (including when either is null)."""
    return coalesce(col("future_return") > col("benchmark_return"), lit(False)).cast(
        "int"
    )


def outcome_is_known() -> Column:
    """Return whether the stock and benchmark returns are both non-null."""
    return col("future_return").isNotNull() & col("benchmark_return").isNotNull()


def excess_return() -> Column:
    """Compute the stock's return minus the benchmark's, or null if the outcome is unknown."""
    return col("future_return") - col("benchmark_return")


def with_benchmark_returns(
    prices: DataFrame, benchmark: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Left join ``benchmark_returns`` on ``trade_date``, leaving nulls for unmatched dates."""
    # Safe to broadcast: the benchmark is a single series with at most 366 rows per year, regardless of market size.
    return prices.join(
        broadcast(benchmark_returns(benchmark, horizons)), "trade_date", "left"
    )


def _outcome_expressions(horizon: int) -> dict[str, Column]:
    return {
        "outcome_date": lead_trade_date(horizon),
        "future_return": forward_return(col("close"), horizon),
        "benchmark_return": forward_fill(col(f"benchmark_{horizon}")),
    }
