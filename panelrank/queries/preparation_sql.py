"""DuckDB SQL equivalents of the queries in ``preparation``."""

from panelrank.queries.inputs_sql import (
    FEATURE_LIST,
    FEATURE_ROWS,
    LABELLED_ROWS,
    METRIC_LIST,
    build_query,
    unpivot_features,
)

_PERIODS = f"""{LABELLED_ROWS}, known_rows AS (
    SELECT * EXCLUDE (split) FROM labelled_rows WHERE is_known
), boundary AS (
    SELECT trade_date FROM known_rows QUALIFY row_number() OVER (ORDER BY trade_date) = 4 * count(*) OVER () // 5 + 1
), period_rows AS (
    SELECT *, CASE WHEN trade_date >= (FROM boundary) THEN 'test'
        WHEN outcome_date < (FROM boundary) THEN 'train' ELSE 'gap' END AS split
    FROM known_rows
)"""


def _prune_and_impute_sql(name: str) -> str:
    is_dense = f"5 * count({name}) OVER () > count(*) OVER ()"
    return f"CASE WHEN {is_dense} THEN coalesce({name}, median({name}) OVER ()) END AS {name}"


def _average_rank_sql(expr: str) -> str:
    partition_clause = "PARTITION BY feature, trade_date"
    return f"rank() OVER ({partition_clause} ORDER BY {expr}) + (count(*) OVER ({partition_clause}, {expr}) - 1) / 2"


def _cumulative_share_sql(split: str) -> str:
    row_count = f"count(*) FILTER (split = '{split}')"
    cumulative_count = (
        f"{row_count} OVER (PARTITION BY feature ORDER BY round(value, 8))"
    )
    return f"{cumulative_count} / nullif({row_count} OVER (PARTITION BY feature), 0)"


FEATURE_MISSING_RATIOS = build_query(
    FEATURE_ROWS,
    select=f"""
    SELECT feature, count(symbol) AS row_count, count(symbol) - count(value) AS missing_count,
        missing_count / nullif(row_count, 0) AS missing_ratio, 5 * missing_count < 4 * row_count AS kept
    FROM feature_names LEFT JOIN {unpivot_features("feature_rows")} USING (feature) GROUP BY feature""",
)

FEATURE_MEDIANS = build_query(
    FEATURE_ROWS,
    select=f"""
    SELECT feature, count(value) AS value_count, median(value) AS median
    FROM feature_names LEFT JOIN {unpivot_features("feature_rows")} USING (feature) GROUP BY feature""",
)

TRAINING_MATRIX = build_query(
    LABELLED_ROWS,
    select=f"""
    SELECT symbol, trade_date, row_no, split, label, {", ".join(map(_prune_and_impute_sql, FEATURE_LIST.split(", ")))}
    FROM labelled_rows""",
)

CHRONOLOGICAL_SPLIT = build_query(
    _PERIODS,
    select="SELECT symbol, trade_date, outcome_date, label, split FROM period_rows",
)

LABEL_BALANCE = build_query(
    LABELLED_ROWS,
    select="""
    SELECT CAST(year(trade_date) AS INT) AS trade_year, sector, count(*) AS row_count,
        count(DISTINCT symbol) AS symbol_count, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (NOT is_known) AS unknown_count,
        avg(label) AS positive_rate, avg(label) FILTER (is_known) AS known_positive_rate
    FROM labelled_rows GROUP BY 1, 2""",
)

REPORT_COVERAGE = build_query(
    FEATURE_ROWS,
    "published AS (SELECT symbol, report_date, min(fetched_at) AS first_fetch FROM versions GROUP BY ALL)",
    select=f"""
    SELECT CAST(date_trunc('month', trade_date) AS DATE) AS trade_month, count(*) AS row_count,
        count(report_date) AS with_report,
        count(report_date) FILTER (16 - list_count([{METRIC_LIST}]) >= 13) AS stub_rows,
        count(*) FILTER (trade_date <= CAST(first_fetch AS DATE)) AS early_rows,
        avg(trade_date - report_date) AS mean_age_days, CAST(max(trade_date - report_date) AS INT) AS max_age_days
    FROM feature_rows LEFT JOIN published USING (symbol, report_date) GROUP BY 1""",
)

FEATURE_OUTCOME_CORRELATION = build_query(
    LABELLED_ROWS,
    f"""ranks AS (
        SELECT feature, trade_date,
            {_average_rank_sql("round(value, 8)")} AS x, {_average_rank_sql("round(future_return, 8)")} AS y
        FROM {unpivot_features("labelled_rows")} WHERE value IS NOT NULL AND future_return IS NOT NULL
    ), daily AS (
        SELECT feature, trade_date, count(*) AS pairs, corr(x, y) AS coefficient FROM ranks
        GROUP BY ALL HAVING count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
    )""",
    select="""
    SELECT feature, CAST(year(trade_date) AS INT) AS trade_year, count(*) AS date_count,
        CAST(sum(pairs) AS BIGINT) AS pair_count, avg(coefficient) AS mean_correlation
    FROM daily GROUP BY 1, 2""",
)

FEATURE_DRIFT = build_query(
    _PERIODS,
    f"""shares AS (
        SELECT feature, split, value, abs({_cumulative_share_sql("train")} - {_cumulative_share_sql("test")}) AS difference
        FROM {unpivot_features("period_rows")} WHERE value IS NOT NULL AND split <> 'gap'
    )""",
    select="""
    SELECT feature, count(*) FILTER (split = 'train') AS train_count, count(*) FILTER (split = 'test') AS test_count,
        avg(value) FILTER (split = 'train') AS train_mean, avg(value) FILTER (split = 'test') AS test_mean,
        max(difference) AS distance
    FROM feature_names LEFT JOIN shares USING (feature) GROUP BY feature""",
)
