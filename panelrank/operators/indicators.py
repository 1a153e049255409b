"""Price indicators: trailing returns, moving averages, price-to-average ratios and volatility."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from panelrank.defaults import LOOKBACKS, VOLATILITY_ROWS
from panelrank.functions import series
from panelrank.functions.names import quoted
from panelrank.operators.cleaning import nullify_non_finite


@dataclass(frozen=True)
class Indicators:
    """Configuration for the price indicators.

    With ``pad_missing``, missing closes are forward-filled for returns and volatility, but never for moving averages.
    """

    lookbacks: tuple[int, ...] = LOOKBACKS
    volatility_rows: int = VOLATILITY_ROWS
    pad_missing: bool = True

    def __post_init__(self) -> None:
        if min(self.lookbacks, default=1) < 1 or len(set(self.lookbacks)) < len(
            self.lookbacks
        ):
            raise ValueError(
                f"Lookbacks must be positive and distinct, not {self.lookbacks}"
            )
        if self.volatility_rows < 2:
            raise ValueError("Volatility needs at least two returns")

    @property
    def names(self) -> list[str]:
        """The indicator column names, in output order."""
        per_lookback = [
            f"{prefix}_{n}d"
            for n in self.lookbacks
            for prefix in ("return", "ma", "price_ma_ratio")
        ]
        return [*per_lookback, f"volatility_{self.volatility_rows}d"]

    @property
    def reach(self) -> int:
        """The maximum lookback across all indicators, in rows."""
        return max((*self.lookbacks, self.volatility_rows))


def with_indicators(
    prices: DataFrame, indicators: Indicators = Indicators()
) -> DataFrame:
    """Add indicator columns to the price series. Values never depend on later rows."""
    return _compute_indicators(
        prices.withColumns(_intermediate_columns(indicators)),
        prices.columns,
        indicators,
    )


def last_row_with_indicators(
    prices: DataFrame, indicators: Indicators = Indicators()
) -> DataFrame:
    """Return each symbol's latest ``with_indicators`` row, limiting most computation to the lookback window."""
    flags = {
        "_in_reach": series.lead_trade_date(indicators.reach + 1).isNull(),
        "_is_last": series.lead_trade_date(1).isNull(),
    }
    tail = prices.withColumns(_intermediate_columns(indicators) | flags).filter(
        "_in_reach"
    )
    return (
        _compute_indicators(tail, [*prices.columns, "_is_last"], indicators)
        .filter("_is_last")
        .drop("_is_last")
    )


def _intermediate_columns(indicators: Indicators) -> dict[str, Column]:
    """Build the price basis for returns and the block sums for moving averages."""
    basis = (
        series.forward_fill(col("close")) if indicators.pad_missing else col("close")
    )
    return {"_basis": basis, "_sum": series.block_sum("close")}


def _compute_indicators(
    df: DataFrame, passthrough_cols: Sequence[str], indicators: Indicators
) -> DataFrame:
    close, basis = col("close"), col("_basis")
    window_exprs = {"_step": series.trailing_return(basis, 1)}
    derived_exprs = {
        indicators.names[-1]: series.sample_stddev("_steps", indicators.volatility_rows)
    }
    for lookback in indicators.lookbacks:
        window_exprs[f"return_{lookback}d"] = series.trailing_return(basis, lookback)
        window_exprs[f"ma_{lookback}d"] = series.moving_average(
            "close", "_sum", lookback
        )
        derived_exprs[f"price_ma_ratio_{lookback}d"] = try_divide(
            close, f"ma_{lookback}d"
        )
    daily_returns = series.trailing_values("_step", indicators.volatility_rows)
    result = (
        df.withColumns(window_exprs)
        .withColumn("_steps", daily_returns)
        .withColumns(derived_exprs)
    )
    return nullify_non_finite(
        result.selectExpr(*map(quoted, passthrough_cols), *indicators.names),
        indicators.names,
    )
