"""DuckDB reference SQL for the ``dataset`` queries."""

from panelrank.queries.folders_sql import PRICE_LINES, STORED_CELLS
from panelrank.queries.inputs_sql import (
    BENCHMARK,
    INDICATOR_LIST,
    LABELLED_ROWS,
    METRIC_LIST,
    OUTCOMES,
    REPORTS,
    SERIES,
    VERSIONS,
    WITH_INDICATORS,
    outcomes,
    build_query,
)
from panelrank.sources.landed import METRICS

_REPORT_SELECT_LIST = """s.symbol, trade_date, close, report_id, report_date,
    CAST(trade_date - report_date AS INT) AS age_days,
    total_revenue, net_income, diluted_eps, total_assets, free_cash_flow, sector"""

FILE_ROWS = f"""{PRICE_LINES}, {STORED_CELLS}, series AS (FROM stored_prices), {WITH_INDICATORS}, file_rows AS (
    SELECT i.*, report_date, sector
    FROM indicators i ASOF LEFT JOIN quarters q ON i.symbol = q.symbol AND i.trade_date >= q.report_date
    WHERE i.symbol <> 'SPY' AND i.symbol || '.csv' IN (SELECT file_name FROM financial_files)
)"""

_CALENDAR_DAYS = f"""{SERIES}, calendar_days AS (
    SELECT symbol, trade_date
    FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM series GROUP BY symbol)
    JOIN (SELECT DISTINCT trade_date FROM benchmark_bars) ON trade_date BETWEEN first_date AND last_date
)"""

TRAINING_DATASET = build_query(
    LABELLED_ROWS,
    select="SELECT * EXCLUDE (outcome_date, benchmark_return, is_known, row_no, split) FROM labelled_rows",
)

TRAINING_DATASET_FROM_FILES = build_query(
    FILE_ROWS,
    OUTCOMES,
    """headlines AS (
        SELECT symbol, report_date, count(amount) AS filled,
            max(amount) FILTER (metric = 'Total Revenue') AS total_revenue,
            max(amount) FILTER (metric = 'Net Income') AS net_income,
            max(amount) FILTER (metric = 'Free Cash Flow') AS free_cash_flow
        FROM stored_cells GROUP BY symbol, report_date
    )""",
    select=f"""
    SELECT symbol, trade_date, close, volume, report_date, total_revenue, net_income, free_cash_flow,
        CAST(coalesce(filled, 0) AS INT) AS metric_count, sector, {INDICATOR_LIST}, future_return, label
    FROM file_rows JOIN outcomes USING (symbol, trade_date) LEFT JOIN headlines USING (symbol, report_date)""",
)

_EARLIER_TABLES = ", ".join(
    f"{table} AS (FROM main.{table} WHERE fetched_at < TIMESTAMP '2025-10-01')"
    for table in ("daily_bars", "quarterly_reports", "benchmark_bars")
)

INCREMENTAL_DATASET_UPDATE = f"""
    SELECT * FROM ({TRAINING_DATASET}) LEFT JOIN (
        WITH {_EARLIER_TABLES} SELECT symbol, trade_date, label AS previous_label FROM ({TRAINING_DATASET})
    ) USING (symbol, trade_date)"""

ASOF_FINANCIALS = build_query(
    SERIES,
    REPORTS,
    select=f"""
    SELECT {_REPORT_SELECT_LIST}
    FROM series s ASOF LEFT JOIN reports r ON s.symbol = r.symbol AND s.trade_date >= r.report_date""",
)

ASOF_FINANCIALS_AS_KNOWN = build_query(
    SERIES,
    VERSIONS,
    select=f"""
    SELECT {_REPORT_SELECT_LIST}
    FROM series s LEFT JOIN versions v
        ON s.symbol = v.symbol AND report_date <= trade_date AND CAST(fetched_at AS DATE) < trade_date
    QUALIFY row_number() OVER (
        PARTITION BY s.symbol, trade_date ORDER BY report_date DESC, fetched_at DESC, report_id DESC
    ) = 1""",
)

LAST_KNOWN_METRICS = build_query(
    REPORTS,
    f"""carried AS (
        SELECT symbol, report_date, list_count([{METRIC_LIST}]) AS own_count,
            {", ".join(f"last_value({name} IGNORE NULLS) OVER so_far AS {name}" for name in METRICS)}
        FROM reports WINDOW so_far AS (PARTITION BY symbol ORDER BY report_date ROWS UNBOUNDED PRECEDING)
    )""",
    select=f"""
    SELECT * EXCLUDE (own_count), CAST(list_count([{METRIC_LIST}]) - own_count AS INT) AS carried_count,
        16 - own_count >= 13 AS is_stub
    FROM carried""",
)

TECHNICAL_FEATURES = build_query(
    SERIES, WITH_INDICATORS, select="SELECT * EXCLUDE (volume) FROM indicators"
)

OUTPERFORMANCE_LABELS = build_query(
    SERIES, OUTCOMES, select="SELECT * EXCLUDE (outcome_date) FROM outcomes"
)

_HORIZONS = (21, 63, 126, 252)

MULTI_HORIZON_LABELS = build_query(
    SERIES,
    BENCHMARK,
    *(outcomes(f"after_{horizon}", horizon) for horizon in _HORIZONS),
    select=f"""
    SELECT symbol, trade_date, horizon, outcome_date, future_return, benchmark_return, label
    FROM ({" UNION ALL ".join(f"SELECT *, {horizon} AS horizon FROM after_{horizon}" for horizon in _HORIZONS)})
    WHERE future_return IS NOT NULL AND benchmark_return IS NOT NULL""",
)

CALENDAR_FILLED_PRICES = build_query(
    _CALENDAR_DAYS,
    select="""
    SELECT d.symbol, d.trade_date, c.close, c.trade_date AS close_date, s.symbol IS NOT NULL AS has_bar
    FROM calendar_days d
    ASOF LEFT JOIN (FROM series WHERE close IS NOT NULL) c ON d.symbol = c.symbol AND d.trade_date >= c.trade_date
    LEFT JOIN series s ON d.symbol = s.symbol AND d.trade_date = s.trade_date""",
)

CALENDAR_GAPS = build_query(
    _CALENDAR_DAYS,
    select="""
    SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
        count(*) AS missing_days, count(*) - count(bar_id) AS absent_days
    FROM (
        SELECT *, count(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS closes_so_far
        FROM calendar_days LEFT JOIN series USING (symbol, trade_date)
    ) WHERE close IS NULL GROUP BY symbol, closes_so_far""",
)
