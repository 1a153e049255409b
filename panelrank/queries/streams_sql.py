"""DuckDB SQL equivalents of the ``streams`` queries. Once all input is processed, a stream matches its batch job."""

from panelrank.queries.dataset_sql import ASOF_FINANCIALS, TECHNICAL_FEATURES
from panelrank.queries.folders_sql import STORED_CELLS
from panelrank.queries.inputs_sql import OUTCOMES, SERIES, build_query
from panelrank.queries.rankings_sql import RANK_LATEST

STREAM_PRICE_UPSERTS = build_query(SERIES, select="FROM series")

STREAM_TECHNICAL_FEATURES = TECHNICAL_FEATURES

STREAM_ASOF_FINANCIALS = ASOF_FINANCIALS

STREAM_MATURED_LABELS = build_query(
    SERIES,
    OUTCOMES,
    select="FROM outcomes WHERE future_return IS NOT NULL AND benchmark_return IS NOT NULL",
)

STREAM_TOP_RANKING = RANK_LATEST

STREAM_FEED_COUNTS = """
    SELECT fetch_day, count(*) AS deliveries, count(DISTINCT bar_id) AS bar_count,
        count(DISTINCT bar_id) FILTER (trade_date < fetch_day) AS late_bars,
        count(DISTINCT bar_id) FILTER (symbol IS NULL OR trade_date IS NULL) AS keyless_bars,
        count(DISTINCT bar_id) FILTER (close IS NULL OR NOT isfinite(close)) AS closeless_bars,
        CAST(max(fetch_day - trade_date) AS INT) AS max_delay_days
    FROM (SELECT *, CAST(fetched_at AS DATE) AS fetch_day FROM daily_bars) GROUP BY fetch_day"""

STREAM_FINANCIAL_FILES = build_query(
    STORED_CELLS, select="FROM stored_cells WHERE amount IS NOT NULL"
)
