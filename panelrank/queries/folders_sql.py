"""DuckDB SQL equivalents of the queries in ``folders``."""

from panelrank.queries.ingestion_sql import FRESH_CELLS, FRESH_PRICES
from panelrank.queries.inputs_sql import parse_iso_date, number, build_query


def _csv_line_ctes(name: str, archive: str) -> str:
    """Build CTEs that parse the archive's CSV files into ``<name>_lines`` (headers included) and ``<name>_headers``."""
    return f"""{name}_lines AS (
    SELECT symbol, line_no, [
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"?|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT symbol, rtrim(unnest(lines), chr(13)) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_name[:-5] AS symbol, string_split(body, chr(10)) AS lines
            FROM {archive} WHERE ends_with(file_name, '.csv')
        )
    ) WHERE line <> ''
), {name}_headers AS (
    SELECT symbol, fields AS header FROM {name}_lines WHERE line_no = 1
)"""


def field(name: str) -> str:
    """Return SQL that looks up a CSV field by column name, using the first match in the header."""
    return f"fields[list_position(header, '{name}')]"


NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume")
PRICE_NUMERIC_EXPRS = ", ".join(
    f"{number(field(name))} AS {name}" for name in NUMERIC_COLUMNS
)

PRICE_LINES = f"""{_csv_line_ctes("price", "price_files")}, dated_lines AS (
    SELECT symbol, line_no, {parse_iso_date(field("date"))} AS trade_date,
        {PRICE_NUMERIC_EXPRS}
    FROM price_lines JOIN price_headers USING (symbol)
    WHERE line_no > 1 AND trade_date IS NOT NULL
), stored_prices AS (
    SELECT symbol, trade_date, close, volume FROM dated_lines
    QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, trade_date)
)"""

STORED_CELLS = f"""{_csv_line_ctes("financial", "financial_files")}, named_metrics AS (
    SELECT symbol, metric, min(column_no) AS column_no
    FROM (SELECT symbol, unnest(header) AS metric, generate_subscripts(header, 1) AS column_no FROM financial_headers)
    WHERE metric NOT IN ('symbol', 'report_date', 'sector', '') GROUP BY ALL
), quarters AS (
    SELECT symbol, {parse_iso_date(field("report_date"))} AS report_date, fields, nullif({field("sector")}, '') AS sector
    FROM financial_lines JOIN financial_headers USING (symbol)
    WHERE line_no > 1 AND report_date IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, report_date)
), stored_cells AS (
    SELECT symbol, report_date, metric, {number("fields[column_no]")} AS amount, sector
    FROM quarters JOIN named_metrics USING (symbol)
)"""


def _refresh_sql(fresh_table: str, stored_table: str) -> str:
    return f"""(
        SELECT *, 'fresh' AS origin FROM {fresh_table}
        UNION ALL SELECT *, 'stored' FROM {stored_table} ANTI JOIN {fresh_table} USING (symbol)
    )"""


READ_PRICE_FILES = build_query(
    PRICE_LINES, select="SELECT * EXCLUDE (line_no) FROM dated_lines"
)

SCAN_PRICES = build_query(PRICE_LINES, select="FROM stored_prices")

READ_FINANCIAL_FILES = build_query(STORED_CELLS, select="FROM stored_cells")

FINANCIAL_SCHEMA_DRIFT = build_query(
    STORED_CELLS,
    select="""
    SELECT metric, count(DISTINCT symbol) AS file_count,
        count(DISTINCT symbol) / (SELECT count_if(ends_with(file_name, '.csv')) FROM financial_files) AS file_share,
        count(report_date) AS cell_count, count(amount) AS filled_count,
        min(report_date) FILTER (amount IS NOT NULL) AS first_report_date,
        max(report_date) FILTER (amount IS NOT NULL) AS last_report_date
    FROM named_metrics LEFT JOIN stored_cells USING (symbol, metric) GROUP BY metric""",
)

REFRESH_PRICE_STORE = build_query(
    FRESH_PRICES,
    PRICE_LINES,
    select=f"FROM {_refresh_sql('fresh_prices', 'stored_prices')}",
)

REFRESH_FINANCIAL_STORE = build_query(
    FRESH_CELLS,
    "written_cells AS (FROM fresh_cells WHERE strlen(symbol || '.csv') <= 250)",
    STORED_CELLS,
    select=f"FROM {_refresh_sql('written_cells', 'stored_cells')} WHERE amount IS NOT NULL",
)

PRICE_STORE_CHANGES = build_query(
    FRESH_PRICES,
    PRICE_LINES,
    """compared AS (
        SELECT symbol, trade_date, CASE
            WHEN s.symbol IS NULL THEN 'added'
            WHEN f.symbol IS NULL THEN 'removed'
            WHEN (s.close IS NULL) <> (f.close IS NULL) OR abs(s.close - f.close) > 0.0001
                OR (s.volume IS NULL) <> (f.volume IS NULL) OR abs(s.volume - f.volume) > 0.0001 THEN 'changed'
            ELSE 'unchanged' END AS status
        FROM stored_prices s FULL JOIN fresh_prices f USING (symbol, trade_date)
    )""",
    select="""
    SELECT symbol, count(*) FILTER (status = 'added') AS added, count(*) FILTER (status = 'removed') AS removed,
        count(*) FILTER (status = 'changed') AS changed, count(*) FILTER (status = 'unchanged') AS unchanged,
        min(trade_date) FILTER (status <> 'unchanged') AS first_difference
    FROM compared SEMI JOIN fresh_prices USING (symbol) GROUP BY symbol""",
)

UPSERT_FINANCIAL_HISTORY = build_query(
    FRESH_CELLS,
    STORED_CELLS,
    select="""
    SELECT symbol, report_date, metric, coalesce(f.amount, s.amount) AS amount, s.amount AS previous_amount,
        CASE WHEN s.amount IS NULL THEN 'inserted' WHEN f.amount IS NULL THEN 'kept'
            WHEN s.amount = f.amount THEN 'unchanged' ELSE 'updated' END AS action
    FROM (FROM stored_cells WHERE amount IS NOT NULL) s
    FULL JOIN (FROM fresh_cells WHERE amount IS NOT NULL) f USING (symbol, report_date, metric)""",
)

AUDIT_FOLDERS = build_query(
    PRICE_LINES,
    STORED_CELLS,
    f"""records AS (
        SELECT 'prices' AS folder, symbol, line_no, {parse_iso_date(field("date"))} AS day,
            [{", ".join(map(field, NUMERIC_COLUMNS))}] AS texts
        FROM price_lines LEFT JOIN price_headers USING (symbol)
        UNION ALL
        SELECT 'financials', symbol, line_no, {parse_iso_date(field("report_date"))}, [fields[n] FOR n IN places]
        FROM financial_lines LEFT JOIN financial_headers USING (symbol)
        LEFT JOIN (SELECT symbol, list(column_no) AS places FROM named_metrics GROUP BY symbol) USING (symbol)
    ), judged AS (
        SELECT folder, symbol || '.csv' AS file_name, line_no, day,
            day IS NOT NULL AND line_no = max(line_no) OVER (PARTITION BY folder, symbol, day) AS kept,
            len([text FOR text IN texts IF text <> '' AND {number("text")} IS NULL]) AS junk
        FROM records WHERE line_no > 1
    ), counted AS (
        SELECT folder, file_name, count(DISTINCT day) AS kept_lines, count(line_no) - count(day) AS undated_lines,
            count(day) - count(DISTINCT day) AS superseded_lines,
            CAST(coalesce(sum(junk) FILTER (kept), 0) AS BIGINT) AS junk_cells, max(day) AS last_date
        FROM (
            SELECT 'prices' AS folder, file_name FROM price_files
            UNION ALL SELECT 'financials', file_name FROM financial_files
        ) LEFT JOIN judged USING (folder, file_name) GROUP BY folder, file_name
    )""",
    select="""
    SELECT folder, file_name, CASE
            WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN kept_lines + undated_lines = 0 THEN 'empty'
            WHEN kept_lines = 0 THEN 'unusable'
            WHEN undated_lines + superseded_lines + junk_cells > 0 THEN 'damaged'
            ELSE 'ok' END AS status,
        * EXCLUDE (folder, file_name)
    FROM counted""",
)

REFRESH_COUNTS = build_query(
    FRESH_PRICES,
    FRESH_CELLS,
    PRICE_LINES,
    f"""listed AS (
        SELECT symbol FROM constituents WHERE symbol <> ''
    ), new_prices AS (
        FROM fresh_prices SEMI JOIN listed USING (symbol)
    ), new_quarters AS (
        SELECT DISTINCT symbol, report_date FROM fresh_cells SEMI JOIN listed USING (symbol)
        WHERE strlen(symbol || '.csv') <= 250
    ), folder_rows AS (
        FROM {_refresh_sql("new_prices", "stored_prices")}
    ), dataset_rows AS (
        FROM folder_rows WHERE symbol <> 'SPY' AND symbol || '.csv' IN (
            SELECT file_name FROM financial_files UNION SELECT symbol || '.csv' FROM new_quarters
        )
    ), staged AS (
        SELECT 'listed' AS stage, symbol FROM listed
        UNION ALL SELECT 'prices_saved', symbol FROM new_prices
        UNION ALL SELECT 'financials_saved', symbol FROM new_quarters
        UNION ALL SELECT 'price_folder', symbol FROM folder_rows
        UNION ALL SELECT 'dataset', symbol FROM dataset_rows
        UNION ALL SELECT 'candidates', symbol FROM dataset_rows
        QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol) AND close IS NOT NULL
    ), stages AS (
        SELECT unnest(['listed', 'prices_saved', 'financials_saved', 'price_folder', 'dataset', 'candidates']) AS stage
    )""",
    select="""
    SELECT stage, count(symbol) AS row_count, count(DISTINCT symbol) AS symbol_count,
        count(DISTINCT symbol) FILTER (symbol NOT IN (FROM listed)) AS unlisted_symbols
    FROM stages LEFT JOIN staged USING (stage) GROUP BY stage""",
)
