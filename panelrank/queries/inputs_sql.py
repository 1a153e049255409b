"""CTEs shared by the DuckDB queries, written from the logical definitions rather than the Spark implementation."""

from panelrank.sources.landed import METRICS

INDICATORS = (
    "return_5d",
    "ma_5d",
    "price_ma_ratio_5d",
    "return_20d",
    "ma_20d",
    "price_ma_ratio_20d",
    "return_50d",
    "ma_50d",
    "price_ma_ratio_50d",
    "volatility_20d",
)
METRIC_LIST = ", ".join(METRICS)
INDICATOR_LIST = ", ".join(INDICATORS)
FEATURE_LIST = f"close, volume, {METRIC_LIST}, {INDICATOR_LIST}"


def build_query(*ctes: str, select: str) -> str:
    """Build a query from the given CTEs and a final SELECT."""
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST(trim({expr}) AS DOUBLE)')} END"


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses the first ten characters of a string as an ISO date, or null if invalid."""
    return f"CASE WHEN regexp_matches({expr}, '^\\d{{4}}-\\d\\d-\\d\\d') THEN TRY_CAST(left({expr}, 10) AS DATE) END"


def outcomes(name: str, horizon: int) -> str:
    """Build a CTE of ``horizon``-row forward returns and labels for the stocks in ``series``. Requires ``BENCHMARK``."""
    return f"""{name} AS (
    SELECT *, CAST(coalesce(future_return > benchmark_return, false) AS INT) AS label
    FROM (
        SELECT symbol, trade_date,
            lead(trade_date, {horizon}) OVER days AS outcome_date,
            lead(close, {horizon}) OVER days / nullif(close, 0) - 1 AS future_return,
            last_value(ahead IGNORE NULLS) OVER (days ROWS UNBOUNDED PRECEDING) AS benchmark_return
        FROM series LEFT JOIN (
            SELECT trade_date, lead(close, {horizon}) OVER (ORDER BY trade_date) / nullif(close, 0) - 1 AS ahead
            FROM benchmark_series
        ) USING (trade_date)
        WHERE symbol <> 'SPY'
        WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
    )
)"""


def unpivot_features(relation: str, features: str = FEATURE_LIST) -> str:
    """Build a subquery that unpivots feature columns into ``feature, value`` rows, including nulls."""
    return (
        f"(FROM {relation} UNPIVOT INCLUDE NULLS (value FOR feature IN ({features})))"
    )


def _lookback_features_sql(window_size: int) -> str:
    frame = f"(days ROWS {window_size - 1} PRECEDING)"
    moving_average = f"CASE WHEN count(close) OVER {frame} = {window_size} THEN avg(close) OVER {frame} END"
    return f"""padded / nullif(lag(padded, {window_size}) OVER days, 0) - 1 AS return_{window_size}d,
        {moving_average} AS ma_{window_size}d,
        close / nullif({moving_average}, 0) AS price_ma_ratio_{window_size}d"""


SERIES = f"""series AS (
    SELECT symbol, trade_date, bar_id, {finite_or_null("close")} AS close, {finite_or_null("volume")} AS volume
    FROM daily_bars
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
)"""

BENCHMARK = f"""benchmark_series AS (
    SELECT 'SPY' AS symbol, trade_date, {finite_or_null("close")} AS close, {finite_or_null("volume")} AS volume
    FROM benchmark_bars
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
)"""

VERSIONS = f"""versions AS (
    SELECT report_id, symbol, report_date, {", ".join(f"{finite_or_null(name)} AS {name}" for name in METRICS)},
        sector, fetched_at
    FROM quarterly_reports
    WHERE symbol IS NOT NULL AND report_date IS NOT NULL
)"""

REPORTS = f"""{VERSIONS}, reports AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY symbol, report_date ORDER BY fetched_at DESC, report_id DESC) = 1
)"""

WITH_INDICATORS = f"""padded_series AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (days ROWS UNBOUNDED PRECEDING) AS padded
    FROM series WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
), stepped_series AS (
    SELECT *, padded / nullif(lag(padded) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS step
    FROM padded_series
), indicators AS (
    SELECT symbol, trade_date, close, volume, {_lookback_features_sql(5)}, {_lookback_features_sql(20)}, {_lookback_features_sql(50)},
        CASE WHEN count(step) OVER (days ROWS 19 PRECEDING) = 20
            THEN stddev_samp(step) OVER (days ROWS 19 PRECEDING) END AS volatility_20d
    FROM stepped_series WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
)"""

OUTCOMES = f"{BENCHMARK}, {outcomes('outcomes', 126)}"

FEATURE_ROWS = f"""{SERIES}, {REPORTS}, {WITH_INDICATORS}, feature_rows AS (
    SELECT i.symbol, trade_date, close, volume, report_date, {METRIC_LIST}, sector, {INDICATOR_LIST}
    FROM indicators i ASOF LEFT JOIN reports r ON i.symbol = r.symbol AND i.trade_date >= r.report_date
    WHERE i.symbol <> 'SPY' AND i.symbol IN (SELECT symbol FROM quarterly_reports)
), feature_names AS (
    SELECT unnest(string_split('{FEATURE_LIST}', ', ')) AS feature
)"""

LABELLED_ROWS = f"""{FEATURE_ROWS}, {OUTCOMES}, labelled_rows AS (
    SELECT *,
        future_return IS NOT NULL AND benchmark_return IS NOT NULL AS is_known,
        row_number() OVER (ORDER BY symbol, trade_date) AS row_no,
        CASE WHEN 5 * row_number() OVER (ORDER BY symbol, trade_date) <= 4 * count(*) OVER ()
            THEN 'train' ELSE 'test' END AS split
    FROM feature_rows JOIN outcomes USING (symbol, trade_date)
)"""

# Requires ``offered(pool, symbol, trade_date, feature, value)``. Missing values are imputed with per-pool medians.
MODEL_INPUTS = """nodes AS (
    SELECT tree_id, node.* FROM (SELECT tree_id, unnest(nodes) AS node FROM model_trees)
), model_inputs AS (
    SELECT pool, symbol, trade_date, feature,
        CASE WHEN is_offered THEN coalesce(value, middle) ELSE 0 END AS feature_value,
        CASE WHEN is_offered IS NULL THEN 'absent' WHEN value IS NOT NULL THEN 'own'
            WHEN middle IS NOT NULL THEN 'median' ELSE 'missing' END AS origin
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT feature) FROM nodes WHERE feature IS NOT NULL)) AS feature
        FROM (SELECT DISTINCT pool, symbol, trade_date FROM offered)
    )
    LEFT JOIN offered USING (pool, symbol, trade_date, feature)
    LEFT JOIN (
        SELECT pool, feature, true AS is_offered, median(value) AS middle FROM offered GROUP BY pool, feature
    ) USING (pool, feature)
)"""


def tree_scoring_ctes(name: str, inputs: str, key: str) -> str:
    """Build CTEs that score the ``feature, feature_value`` rows in ``inputs``, giving one ``probability`` per ``key``."""
    return f"""{name}_cases AS MATERIALIZED (
    SELECT *, row_number() OVER () AS case_no FROM (SELECT DISTINCT {key} FROM {inputs})
), {name}_values AS MATERIALIZED (
    SELECT case_no, feature, feature_value FROM {inputs} JOIN {name}_cases USING ({key})
), {name}_walk(case_no, tree_id, node_no) AS (
    SELECT case_no, unnest((SELECT list(tree_id) FROM model_trees)), CAST(1 AS BIGINT) FROM {name}_cases
    UNION ALL
    SELECT case_no, tree_id,
        2 * node_no + CASE WHEN feature_value < threshold OR (feature_value IS NULL AND missing_left) THEN 0 ELSE 1 END
    FROM {name}_walk JOIN nodes USING (tree_id, node_no) JOIN {name}_values USING (case_no, feature)
), {name} AS MATERIALIZED (
    SELECT {key}, 1 / (1 + exp(-coalesce(total, 0))) AS probability
    FROM {name}_cases LEFT JOIN (
        SELECT case_no, sum(leaf_value) AS total
        FROM {name}_walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL GROUP BY case_no
    ) USING (case_no)
)"""


def offered(relation: str, pool_expr: str = "0") -> str:
    """Unpivot the relation's features into the ``offered`` CTE required by ``MODEL_INPUTS``."""
    return f"offered AS (SELECT {pool_expr} AS pool, symbol, trade_date, feature, value FROM {unpivot_features(relation)})"


SCORED = f"""{MODEL_INPUTS}, {tree_scoring_ctes("scored", "model_inputs", "pool, symbol, trade_date")}, ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY pool ORDER BY probability DESC, symbol) AS INT) AS rank FROM scored
)"""
