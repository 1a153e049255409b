"""DuckDB reference SQL for the ``evaluation`` queries."""

from panelrank.queries.inputs_sql import LABELLED_ROWS, SCORED, offered, build_query

_HISTORY = f"""{LABELLED_ROWS}, {offered("feature_rows")}, {SCORED}, history AS (
    SELECT *, CAST(probability > 0.5 AS INT) AS prediction, CAST(year(trade_date) AS INT) AS trade_year
    FROM labelled_rows JOIN scored USING (symbol, trade_date)
)"""

_COUNTS = "count(*) AS row_count, count(*) FILTER (label = 1) AS positives"

# ROC AUC computed with the rank-sum (Mann-Whitney U) formula.
_AUC = """(sum(label * average_rank) - positives * (positives + 1) / 2)
    / nullif(positives * (row_count - positives), 0) AS auc"""


def _with_average_rank(partition_by: str, condition: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {partition_by}, probability) - 1) / 2 AS average_rank
        FROM history WHERE {condition}
    )"""


def _class_metrics_sql(label: int) -> str:
    return f"""SELECT '{label}' AS line,
            coalesce(avg(CAST(label = {label} AS INT)) FILTER (prediction = {label}), 0) AS precision_score,
            coalesce(avg(CAST(prediction = {label} AS INT)) FILTER (label = {label}), 0) AS recall_score,
            coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
            count(*) FILTER (label = {label}) AS support
        FROM held_out"""


def _weighted_average_sql(metric_col: str) -> str:
    return f"coalesce(sum({metric_col} * support) / nullif(sum(support), 0), 0)"


SCORE_HISTORY = build_query(
    _HISTORY,
    select="SELECT symbol, trade_date, split, label, probability, prediction FROM history",
)

CLASSIFICATION_REPORT = build_query(
    _HISTORY,
    "held_out AS (FROM history WHERE split = 'test')",
    f"classes AS ({_class_metrics_sql(0)} UNION ALL {_class_metrics_sql(1)})",
    select=f"""
    FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg(CAST(label = prediction AS INT)), 0), count(*) FROM held_out
    UNION ALL SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
        CAST(sum(support) AS BIGINT) FROM classes
    UNION ALL SELECT 'weighted avg', {_weighted_average_sql("precision_score")}, {_weighted_average_sql("recall_score")},
        {_weighted_average_sql("f1_score")}, CAST(sum(support) AS BIGINT) FROM classes""",
)

ROC_AUC = build_query(
    _HISTORY,
    select=f"""
    SELECT split, {_COUNTS}, {_AUC},
        avg(-ln(greatest(CASE WHEN label = 1 THEN probability ELSE 1 - probability END, 1e-15))) AS log_loss
    FROM {_with_average_rank("split", "true")} GROUP BY split""",
)

AUC_BY_YEAR_SECTOR = build_query(
    _HISTORY,
    select=f"""
    SELECT trade_year, sector, {_COUNTS}, avg(CAST(label = prediction AS INT)) AS accuracy, {_AUC}
    FROM {_with_average_rank("trade_year, sector", "is_known")} GROUP BY trade_year, sector""",
)

PROBABILITY_CALIBRATION = build_query(
    _HISTORY,
    select="""
    SELECT band, count(*) AS row_count, avg(probability) AS mean_probability, avg(label) AS positive_rate,
        sum(sum(label)) OVER from_top / sum(count(*)) OVER from_top AS precision_from_band,
        sum(sum(label)) OVER from_top / nullif(sum(sum(label)) OVER (), 0) AS recall_from_band
    FROM (SELECT *, CAST(least(floor(10 * probability), 9) AS INT) AS band FROM history WHERE is_known)
    GROUP BY band WINDOW from_top AS (ORDER BY band DESC)""",
)

DECILE_RETURNS = build_query(
    _HISTORY,
    select="""
    SELECT trade_year, CAST(10 * (place - 1) // day_size + 1 AS INT) AS decile, count(*) AS row_count,
        avg(label) AS hit_rate, avg(future_return) AS mean_return,
        avg(future_return - benchmark_return) AS mean_excess_return
    FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY probability DESC, symbol) AS place,
            count(*) OVER (PARTITION BY trade_date) AS day_size
        FROM history WHERE is_known
    ) GROUP BY 1, 2""",
)
