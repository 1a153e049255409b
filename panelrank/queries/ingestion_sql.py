"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from panelrank.queries.inputs_sql import BENCHMARK, SERIES, number, build_query

FRESH_PRICES = f"""{SERIES}, fresh_prices AS (
    SELECT symbol, trade_date, close, volume FROM series
    WHERE trade_date >= DATE '2010-01-01' AND symbol IN (SELECT symbol FROM constituents)
)"""

DOWNLOAD_CTES = """latest AS (
    SELECT *, list_position(['income', 'balance', 'cashflow'], kind) AS kind_no FROM vendor_statements
    WHERE symbol IS NOT NULL AND kind IN ('income', 'balance', 'cashflow')
    QUALIFY row_number() OVER (PARTITION BY symbol, kind ORDER BY fetched_at DESC, statement_id DESC) = 1
), failed AS (
    SELECT symbol FROM latest WHERE failure IS NOT NULL
), with_income AS (
    SELECT symbol FROM latest WHERE kind = 'income' AND len(period_ends) > 0 AND len(line_items) > 0
)"""

# Requires a ``chosen`` CTE containing the statements to parse.
STATEMENT_PARSING_CTES = """periods AS (
    SELECT symbol, kind, report_date, min(period_no) AS period_no
    FROM (SELECT *, unnest(period_ends) AS report_date, generate_subscripts(period_ends, 1) AS period_no FROM chosen)
    WHERE report_date IS NOT NULL GROUP BY ALL
), statement_lines AS (
    SELECT symbol, kind, line_no, item.metric AS metric, item.amounts AS amounts
    FROM (SELECT symbol, kind, unnest(line_items) AS item, generate_subscripts(line_items, 1) AS line_no FROM chosen)
    WHERE item.metric IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, kind, item.metric ORDER BY line_no) = 1
), texts AS (
    SELECT symbol, kind, line_no, metric, report_date, amounts[period_no] AS text
    FROM statement_lines JOIN periods USING (symbol, kind)
)"""

SECTORS = """sectors AS (
    SELECT symbol, sector FROM company_profiles
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, profile_id DESC) = 1
)"""

MERGED_CELLS = f"""{DOWNLOAD_CTES}, chosen AS (
    FROM latest WHERE symbol IN (FROM with_income) AND symbol NOT IN (FROM failed)
), {STATEMENT_PARSING_CTES}, suffixed AS (
    SELECT symbol, kind, line_no, metric || CASE
        WHEN kind = 'balance' AND bool_or(kind = 'income') OVER namesakes THEN '_bal'
        WHEN kind = 'cashflow' AND bool_or(kind <> 'cashflow') OVER namesakes THEN '_cf'
        ELSE '' END AS name
    FROM statement_lines WINDOW namesakes AS (PARTITION BY symbol, metric)
), winners AS (
    SELECT symbol, kind, line_no, name FROM suffixed JOIN latest USING (symbol, kind)
    WHERE name NOT IN ('symbol', 'report_date', 'sector')
    QUALIFY row_number() OVER (PARTITION BY symbol, name ORDER BY kind_no, line_no) = 1
), merged_cells AS (
    SELECT symbol, report_date, name AS metric, {number("text")} AS amount
    FROM winners
    ANTI JOIN (FROM texts WHERE text IS NOT NULL AND {number("text")} IS NULL) USING (symbol, kind, line_no)
    JOIN (SELECT DISTINCT symbol, report_date FROM periods) USING (symbol)
    LEFT JOIN texts USING (symbol, kind, line_no, report_date)
)"""

FRESH_CELLS = f"""{MERGED_CELLS}, {SECTORS}, fresh_cells AS (
    FROM merged_cells LEFT JOIN sectors USING (symbol) WHERE symbol IN (SELECT symbol FROM constituents)
)"""


def _metric_value_sql(kind: str, metric: str) -> str:
    return f"max({number('text')}) FILTER (kind = '{kind}' AND metric = '{metric}')"


def _unranked_symbols_sql(job: str, date_predicate: str) -> str:
    return f"""SELECT '{job}', symbol, CASE
            WHEN symbol = 'SPY' THEN 'benchmark'
            WHEN symbol NOT IN (SELECT symbol FROM quarterly_reports WHERE symbol IS NOT NULL) THEN 'no_financials'
            WHEN trade_date IS NULL THEN 'no_prices'
            WHEN close IS NULL THEN 'no_close' END
        FROM (SELECT DISTINCT symbol FROM daily_bars) LEFT JOIN (
            FROM series WHERE {date_predicate} QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
        ) USING (symbol)"""


INGEST_PRICES = build_query(FRESH_PRICES, select="FROM fresh_prices")

INGEST_BENCHMARK = build_query(
    BENCHMARK, select="FROM benchmark_series WHERE trade_date >= DATE '2010-01-01'"
)

INGEST_FINANCIALS = build_query(FRESH_CELLS, select="FROM fresh_cells")

TRANSPOSE_STATEMENTS = build_query(
    """chosen AS (
        FROM vendor_statements
        WHERE symbol IS NOT NULL AND failure IS NULL AND kind IN ('income', 'balance', 'cashflow')
        QUALIFY row_number() OVER (PARTITION BY symbol, kind ORDER BY fetched_at DESC, statement_id DESC) = 1
    )""",
    STATEMENT_PARSING_CTES,
    select=f"""
    SELECT symbol, report_date,
        bool_or(kind = 'income') AS in_income,
        bool_or(kind = 'balance') AS in_balance,
        bool_or(kind = 'cashflow') AS in_cashflow,
        {_metric_value_sql("income", "Total Revenue")} AS total_revenue,
        {_metric_value_sql("income", "Net Income")} AS net_income,
        {_metric_value_sql("balance", "Total Assets")} AS total_assets,
        {_metric_value_sql("balance", "Stockholders Equity")} AS stockholders_equity,
        {_metric_value_sql("cashflow", "Free Cash Flow")} AS free_cash_flow,
        {_metric_value_sql("cashflow", "Net Income")} AS net_income_cf
    FROM periods LEFT JOIN texts USING (symbol, kind, report_date) GROUP BY symbol, report_date""",
)

VALIDATE_BARS = build_query(
    "distinct_bars AS (SELECT *, count(*) AS deliveries FROM daily_bars GROUP BY ALL)",
    select="""
    SELECT bar_id, symbol, trade_date, CASE
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN trade_date IS NULL THEN 'no_date'
        WHEN symbol NOT IN (SELECT symbol FROM constituents WHERE symbol IS NOT NULL) THEN 'unlisted'
        WHEN trade_date < DATE '2010-01-01' THEN 'before_start'
        WHEN rank() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC) > 1 THEN 'superseded'
        WHEN close IS NULL OR NOT isfinite(close) OR close <= 0 THEN 'bad_close'
        WHEN volume IS NULL OR NOT isfinite(volume) OR volume < 0 THEN 'bad_volume'
        END AS reason, deliveries
    FROM distinct_bars QUALIFY reason IS NOT NULL""",
)

SKIPPED_SYMBOLS = build_query(
    FRESH_PRICES,
    DOWNLOAD_CTES,
    select=f"""
    SELECT DISTINCT * FROM (
        SELECT 'ingest_prices' AS job, symbol, 'no_prices' AS reason
        FROM constituents ANTI JOIN fresh_prices USING (symbol)
        UNION ALL
        SELECT 'ingest_financials', symbol, CASE
            WHEN symbol IN (FROM failed) THEN 'fetch_failed' WHEN symbol NOT IN (FROM with_income) THEN 'no_income' END
        FROM constituents
        UNION ALL {_unranked_symbols_sql("rank_latest", "true")}
        UNION ALL {_unranked_symbols_sql("rank_as_of", "trade_date <= DATE '2025-01-28'")}
    ) WHERE symbol IS NOT NULL AND reason IS NOT NULL""",
)

SYMBOL_ROW_COUNTS = """
    SELECT symbol, count(*) AS row_count, count(*) / (SELECT count(*) FROM daily_bars) AS row_share,
        count(DISTINCT bar_id) AS bar_count, count(DISTINCT trade_date) AS day_count,
        count(trade_date) FILTER (newness = 1 AND isfinite(close)) AS priced_days,
        min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC) AS newness
        FROM daily_bars
    ) GROUP BY symbol"""
