"""DuckDB SQL equivalents of the ``source_steps`` queries whose schema does not depend on the data."""

from panelrank.queries.dataset_sql import TRAINING_DATASET
from panelrank.queries.folders_sql import PRICE_LINES, PRICE_NUMERIC_EXPRS, field
from panelrank.queries.ingestion_sql import (
    FRESH_CELLS,
    FRESH_PRICES,
    MERGED_CELLS,
    SECTORS,
)
from panelrank.queries.inputs_sql import (
    BENCHMARK,
    REPORTS,
    SERIES,
    finite_or_null,
    parse_iso_date,
    build_query,
)

_DATA_LINES = (
    "FROM price_lines JOIN price_headers USING (symbol) WHERE price_lines.line_no > 1"
)

SCAN_UNIVERSE = "SELECT DISTINCT symbol FROM constituents WHERE symbol IS NOT NULL"

SCAN_BENCHMARK = build_query(BENCHMARK, select="FROM benchmark_series")

NORMALIZE_PRICES = build_query(
    SERIES, select="SELECT symbol, trade_date AS date, close, volume FROM series"
)

DROP_NULL_KEYS = "SELECT bar_id, symbol, trade_date FROM daily_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL"

INF_TO_NULL = f"""
    SELECT bar_id, symbol, trade_date,
        {", ".join(f"{finite_or_null(name)} AS {name}" for name in ("open", "high", "low", "close", "volume"))}
    FROM daily_bars"""

UNION_BY_NAME = build_query(
    SERIES,
    BENCHMARK,
    select="SELECT symbol, trade_date, close FROM series UNION ALL BY NAME FROM benchmark_series",
)

REQUIRE_INCOME = build_query(
    MERGED_CELLS,
    select="SELECT symbol, kind, CAST(len(line_items) AS INT) AS line_count FROM chosen",
)

JOIN_STATEMENTS = build_query(MERGED_CELLS, select="FROM merged_cells")

JOIN_SECTOR = build_query(
    REPORTS,
    SECTORS,
    select="SELECT symbol, report_date, report_id, sectors.sector FROM reports LEFT JOIN sectors USING (symbol)",
)

SYMBOL_FROM_PATH = "SELECT file_name[:-5] AS symbol FROM price_files WHERE ends_with(file_name, '.csv')"

PARSE_DATE = build_query(
    PRICE_LINES,
    select=f"""
    SELECT symbol, CAST(line_no - 1 AS INT) AS line_no, {field("date")} AS date_text,
        {parse_iso_date("date_text")} AS trade_date
    {_DATA_LINES}""",
)

COERCE_NUMERIC = build_query(
    PRICE_LINES,
    select=f"SELECT symbol, CAST(line_no - 1 AS INT) AS line_no, {PRICE_NUMERIC_EXPRS} {_DATA_LINES}",
)

SINK_PRICES = build_query(
    FRESH_PRICES,
    select="SELECT symbol, count(*) AS rows_saved FROM fresh_prices GROUP BY symbol",
)

SINK_FINANCIALS = build_query(
    FRESH_CELLS,
    select="""SELECT symbol, count(DISTINCT report_date) AS rows_saved
        FROM fresh_cells WHERE strlen(symbol || '.csv') <= 250 GROUP BY symbol""",
)

SINK_DATASET = TRAINING_DATASET

SCAN_DATASET = TRAINING_DATASET
