"""DuckDB SQL equivalents of the ``rankings`` queries."""

from panelrank.queries.dataset_sql import FILE_ROWS
from panelrank.queries.inputs_sql import (
    BENCHMARK,
    FEATURE_ROWS,
    INDICATOR_LIST,
    MODEL_INPUTS,
    OUTCOMES,
    SCORED,
    offered,
    build_query,
    unpivot_features,
    tree_scoring_ctes,
)


def _snapshot_cte(source: str, date_filter: str = "true") -> str:
    return f"""snapshot AS (
    FROM {source} WHERE {date_filter} QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol) AND close IS NOT NULL
)"""


TODAYS_CANDIDATES = (
    f"{FEATURE_ROWS}, {_snapshot_cte('feature_rows')}, {offered('snapshot')}"
)

_CUTOFF = "DATE '2025-01-28'"
_PAST_CANDIDATES = f"{FEATURE_ROWS}, {_snapshot_cte('feature_rows', f'trade_date <= {_CUTOFF}')}, {offered('snapshot')}"

_MONTH_ENDS = f"""{FEATURE_ROWS}, month_ends AS (
    SELECT CAST(date_trunc('month', trade_date) AS DATE) AS trade_month, * FROM feature_rows
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol, trade_month) AND close IS NOT NULL
), {offered("month_ends", "trade_month")}"""

_FILE_CANDIDATE_FEATURES = f"""offered AS (
    SELECT 0 AS pool, symbol, trade_date, feature, value FROM (
        SELECT symbol, trade_date, feature, value, 0 AS column_no
        FROM {unpivot_features("snapshot", f"close, volume, {INDICATOR_LIST}")}
        UNION ALL
        SELECT symbol, trade_date, replace(lower(metric), ' ', '_'), amount, column_no
        FROM snapshot JOIN named_metrics USING (symbol) LEFT JOIN stored_cells USING (symbol, report_date, metric)
        WHERE symbol IN (SELECT symbol FROM quarters)
    ) QUALIFY column_no = min(column_no) OVER (PARTITION BY symbol, feature)
)"""

_TOP_K_SELECT = (
    "SELECT rank, symbol, trade_date, probability FROM ranked WHERE rank <= 20"
)

_AS_OF_TOP_K_SELECT = f"""
    SELECT rank, symbol, {_CUTOFF} AS as_of, trade_date, CAST({_CUTOFF} - trade_date AS INT) AS days_before, probability
    FROM ranked WHERE rank <= 20"""

LATEST_SNAPSHOT = build_query(
    TODAYS_CANDIDATES,
    select="SELECT *, CAST(DATE '2026-01-28' - trade_date AS INT) AS stale_days FROM snapshot",
)

MONTH_END_SNAPSHOTS = build_query(_MONTH_ENDS, select="FROM month_ends")

RANK_LATEST = build_query(TODAYS_CANDIDATES, SCORED, select=_TOP_K_SELECT)

RANK_LATEST_FROM_FILES = build_query(
    FILE_ROWS,
    _snapshot_cte("file_rows"),
    _FILE_CANDIDATE_FEATURES,
    SCORED,
    select=_TOP_K_SELECT,
)

RANK_AS_OF = build_query(_PAST_CANDIDATES, SCORED, select=_AS_OF_TOP_K_SELECT)

RANK_AS_OF_FROM_FILES = build_query(
    FILE_ROWS,
    _snapshot_cte("file_rows", f"trade_date <= {_CUTOFF}"),
    _FILE_CANDIDATE_FEATURES,
    SCORED,
    select=_AS_OF_TOP_K_SELECT,
)

SECTOR_RANKINGS = build_query(
    TODAYS_CANDIDATES,
    SCORED,
    select="""
    SELECT sector, CAST(row_number() OVER (PARTITION BY sector ORDER BY rank) AS INT) AS sector_rank, symbol,
        rank AS overall_rank, probability, count(*) OVER (PARTITION BY sector) AS sector_size
    FROM ranked JOIN snapshot USING (symbol) QUALIFY sector_rank <= 5""",
)

SCORING_MATRIX = build_query(
    TODAYS_CANDIDATES,
    MODEL_INPUTS,
    select="SELECT symbol, feature, feature_value, origin FROM model_inputs",
)

RANKING_EXPLANATIONS = build_query(
    TODAYS_CANDIDATES,
    SCORED,
    """explained AS (
        SELECT rank, symbol, feature AS replaced, feature_value AS own_value, probability AS own_probability,
            median(feature_value) OVER (PARTITION BY feature) AS typical_value
        FROM model_inputs JOIN ranked USING (symbol) QUALIFY rank <= 20
    ), variants AS (
        SELECT symbol, replaced, feature,
            CASE WHEN feature = replaced THEN typical_value ELSE feature_value END AS feature_value
        FROM explained JOIN model_inputs USING (symbol)
    )""",
    tree_scoring_ctes("rescored", "variants", "symbol, replaced"),
    select="""
    SELECT rank, symbol, replaced AS feature, own_value AS feature_value, typical_value,
        own_probability - probability AS effect
    FROM explained JOIN rescored USING (symbol, replaced)""",
)

RANKING_OUTCOMES = build_query(
    _PAST_CANDIDATES,
    SCORED,
    OUTCOMES,
    select="""
    SELECT rank, symbol, trade_date, probability, future_return, benchmark_return,
        future_return - benchmark_return AS excess_return, future_return > benchmark_return AS beat_benchmark
    FROM ranked JOIN outcomes USING (symbol, trade_date) WHERE rank <= 20""",
)

MONTHLY_RANKINGS = build_query(
    _MONTH_ENDS,
    SCORED,
    select="SELECT pool AS trade_month, rank, symbol, trade_date, probability FROM ranked WHERE rank <= 20",
)

MONTHLY_RANKING_PERFORMANCE = build_query(
    _MONTH_ENDS,
    SCORED,
    OUTCOMES,
    """followed AS (
        SELECT *, rank <= 20 AS is_pick, future_return - benchmark_return AS excess
        FROM ranked JOIN outcomes USING (symbol, trade_date)
    ), held AS (
        SELECT symbol, CAST(pool + INTERVAL 1 MONTH AS DATE) AS pool, true AS was_pick FROM ranked WHERE rank <= 20
    )""",
    select="""
    SELECT pool AS trade_month, count(*) AS candidates, count(*) FILTER (is_pick) AS picks,
        count(*) FILTER (is_pick AND was_pick IS NULL) AS new_picks, count(excess) FILTER (is_pick) AS known_picks,
        avg(label) FILTER (is_pick AND excess IS NOT NULL) AS hit_rate,
        avg(excess) FILTER (is_pick) AS mean_excess_return, avg(label) FILTER (excess IS NOT NULL) AS base_rate
    FROM followed LEFT JOIN held USING (symbol, pool) GROUP BY pool""",
)

PORTFOLIO_BACKTEST = build_query(
    _MONTH_ENDS,
    SCORED,
    BENCHMARK,
    """followed AS (
        SELECT DISTINCT trade_date, CAST(date_trunc('month', trade_date) AS DATE) - 1 AS bought_on FROM feature_rows
        WHERE trade_date > (SELECT last_day(min(pool)) FROM ranked)
    ), held AS (
        SELECT f.*, symbol FROM followed f JOIN ranked ON bought_on = last_day(pool) WHERE rank <= 20
        UNION ALL SELECT *, 'SPY' FROM followed
    ), priced AS (
        SELECT symbol, trade_date, close FROM series WHERE close > 0 AND symbol <> 'SPY'
        UNION ALL SELECT 'SPY', trade_date, close FROM benchmark_series WHERE close > 0
    ), grown AS (
        SELECT h.*, coalesce(today.close / bought.close, 1) AS growth FROM held h
        ASOF LEFT JOIN priced today ON h.symbol = today.symbol AND h.trade_date >= today.trade_date
        ASOF LEFT JOIN priced bought ON h.symbol = bought.symbol AND h.bought_on >= bought.trade_date
    ), daily AS (
        SELECT trade_date, CAST(count(*) - 1 AS INT) AS holdings,
            coalesce(avg(growth) FILTER (symbol <> 'SPY'), 1) AS own, avg(growth) FILTER (symbol = 'SPY') AS market,
            trade_date = max(trade_date) OVER (PARTITION BY bought_on) AS closes_month
        FROM grown GROUP BY trade_date, bought_on
    ), valued AS (
        SELECT trade_date, holdings,
            own * coalesce(product(own) FILTER (closes_month) OVER earlier, 1) AS portfolio_value,
            market * coalesce(product(market) FILTER (closes_month) OVER earlier, 1) AS benchmark_value
        FROM daily WINDOW earlier AS (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )""",
    select="""
    SELECT *, portfolio_value / greatest(1, max(portfolio_value) OVER (ORDER BY trade_date)) AS share_of_peak
    FROM valued""",
)
