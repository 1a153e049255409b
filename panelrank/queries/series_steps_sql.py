"""DuckDB SQL equivalents of the ``series_steps`` queries."""

from panelrank.queries.folders_sql import PRICE_LINES, STORED_CELLS
from panelrank.queries.inputs_sql import (
    FEATURE_ROWS,
    METRIC_LIST,
    OUTCOMES,
    REPORTS,
    SERIES,
    WITH_INDICATORS,
    build_query,
)

_SYMBOL_WINDOW = "(PARTITION BY symbol ORDER BY trade_date)"
_SELECT_CLOSES = "SELECT symbol, trade_date, close"
_DAYS_FROM_CUTOFF = "CAST(abs(trade_date - DATE '2025-01-28') AS INT)"
_IS_LATEST = "trade_date = max(trade_date) OVER (PARTITION BY symbol)"


def _build_indicators_query(columns: str) -> str:
    return build_query(
        SERIES,
        WITH_INDICATORS,
        select=f"SELECT symbol, trade_date, {columns} FROM indicators",
    )


def _build_outcomes_query(columns: str, condition: str = "true") -> str:
    subquery = "SELECT *, future_return IS NOT NULL AND benchmark_return IS NOT NULL AS is_known FROM outcomes"
    return build_query(
        SERIES,
        OUTCOMES,
        select=f"SELECT symbol, trade_date, {columns} FROM ({subquery}) WHERE {condition}",
    )


SORT_SERIES = build_query(
    SERIES,
    select=f"{_SELECT_CLOSES}, CAST(row_number() OVER {_SYMBOL_WINDOW} AS INT) AS row_no FROM series",
)

EXCLUDE_BENCHMARK = build_query(
    SERIES, select=f"{_SELECT_CLOSES} FROM series WHERE symbol <> 'SPY'"
)

REQUIRE_FINANCIALS = build_query(
    SERIES,
    select=f"{_SELECT_CLOSES} FROM series SEMI JOIN quarterly_reports USING (symbol)",
)

ASOF_JOIN = build_query(
    SERIES,
    REPORTS,
    select=f"""
    SELECT s.symbol, trade_date, close, report_date, {METRIC_LIST}, sector
    FROM series s ASOF LEFT JOIN reports r ON s.symbol = r.symbol AND s.trade_date >= r.report_date""",
)

ASOF_JOIN_LENIENT = build_query(
    PRICE_LINES,
    STORED_CELLS,
    select="""
    SELECT p.*, report_date, sector
    FROM stored_prices p ASOF LEFT JOIN quarters q ON p.symbol = q.symbol AND p.trade_date >= q.report_date""",
)

FORWARD_FILL = build_query(
    SERIES,
    select=f"{_SELECT_CLOSES}, last_value(close IGNORE NULLS) OVER {_SYMBOL_WINDOW} AS padded_close FROM series",
)

TRAILING_RETURN = _build_indicators_query("return_5d, return_20d, return_50d")

MOVING_AVERAGE = _build_indicators_query("ma_5d, ma_20d, ma_50d")

PRICE_MA_RATIO = _build_indicators_query(
    "price_ma_ratio_5d, price_ma_ratio_20d, price_ma_ratio_50d"
)

ROLLING_VOLATILITY = _build_indicators_query("volatility_20d")

FORWARD_RETURN = build_query(
    SERIES,
    select=f"""
    SELECT symbol, trade_date, lead(close, 126) OVER {_SYMBOL_WINDOW} / nullif(close, 0) - 1 AS future_return FROM series""",
)

BENCHMARK_FORWARD_RETURN = build_query(
    SERIES,
    OUTCOMES,
    select=f"""
    SELECT symbol, trade_date, benchmark_return FROM series LEFT JOIN (
        SELECT trade_date, lead(close, 126) OVER {_SYMBOL_WINDOW} / nullif(close, 0) - 1 AS benchmark_return
        FROM benchmark_series
    ) USING (trade_date) WHERE symbol <> 'SPY'""",
)

ALIGN_BENCHMARK = _build_outcomes_query("benchmark_return")

OUTPERFORM_LABEL = _build_outcomes_query("label, is_known")

DROP_UNLABELED = _build_outcomes_query("label", "is_known")

ROW_COUNTS = build_query(
    FEATURE_ROWS,
    select="""SELECT symbol, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
        FROM feature_rows GROUP BY ROLLUP (symbol) HAVING count(*) > 0""",
)

FILTER_AS_OF = build_query(
    SERIES, select=f"{_SELECT_CLOSES} FROM series WHERE trade_date <= DATE '2025-01-28'"
)

CUTOFF_DATE = build_query(
    SERIES,
    select=f"SELECT symbol, trade_date, trade_date - 365 AS cutoff FROM series QUALIFY {_IS_LATEST}",
)

DAY_DISTANCE = build_query(
    SERIES,
    select=f"SELECT symbol, trade_date, {_DAYS_FROM_CUTOFF} AS day_distance FROM series",
)

LATEST_ROW = build_query(
    SERIES, select=f"{_SELECT_CLOSES} FROM series QUALIFY {_IS_LATEST}"
)

NEAREST_ROW = build_query(
    SERIES,
    select=f"""
    {_SELECT_CLOSES} FROM series QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {_DAYS_FROM_CUTOFF}, trade_date) = 1""",
)

REQUIRE_CLOSE = build_query(
    SERIES,
    select=f"{_SELECT_CLOSES} FROM series QUALIFY {_IS_LATEST} AND close IS NOT NULL",
)
