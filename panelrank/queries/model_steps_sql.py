"""DuckDB SQL equivalents of the queries in ``model_steps`` whose output schema does not depend on the data."""

from panelrank.queries.inputs_sql import (
    FEATURE_LIST,
    FEATURE_ROWS,
    LABELLED_ROWS,
    METRIC_LIST,
    REPORTS,
    SCORED,
    build_query,
    unpivot_features,
)
from panelrank.queries.rankings_sql import TODAYS_CANDIDATES

_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) AS {name}"
    for name in FEATURE_LIST.split(", ")
)

SELECT_FEATURES = build_query(
    FEATURE_ROWS, select=f"SELECT symbol, trade_date, {FEATURE_LIST} FROM feature_rows"
)

MISSING_RATIO = build_query(
    REPORTS,
    select=f"""
    SELECT feature, 1 - count(value) / nullif(count(symbol), 0) AS missing_ratio
    FROM (SELECT unnest(string_split('{METRIC_LIST}', ', ')) AS feature)
    LEFT JOIN {unpivot_features("reports", METRIC_LIST)} USING (feature) GROUP BY feature""",
)

COLUMN_MEDIANS = build_query(
    TODAYS_CANDIDATES,
    select="""
    SELECT feature, count(value) AS value_count, median(value) AS median
    FROM feature_names LEFT JOIN offered USING (feature) GROUP BY feature""",
)

IMPUTE_MEDIAN = build_query(
    FEATURE_ROWS,
    select=f"SELECT symbol, trade_date, {_IMPUTED_FEATURES} FROM feature_rows",
)

TRAIN_TEST_SPLIT = build_query(
    LABELLED_ROWS, select="SELECT symbol, trade_date, split FROM labelled_rows"
)

IMPUTE_SNAPSHOT = build_query(
    TODAYS_CANDIDATES,
    select=f"SELECT symbol, trade_date, {_IMPUTED_FEATURES} FROM snapshot",
)

PREDICT_PROBABILITY = build_query(
    TODAYS_CANDIDATES, SCORED, select="SELECT symbol, probability FROM scored"
)

PREDICT_CLASS = build_query(
    TODAYS_CANDIDATES,
    SCORED,
    select="SELECT symbol, CAST(probability > 0.5 AS INT) AS prediction FROM scored",
)

MODEL_ROUNDTRIP = PREDICT_PROBABILITY

TOP_K_SYMBOLS = build_query(
    TODAYS_CANDIDATES,
    SCORED,
    select="SELECT symbol, probability, rank FROM ranked WHERE rank <= 20",
)

FORMAT_RESULTS = build_query(
    TODAYS_CANDIDATES,
    SCORED,
    select="""
    SELECT rank, symbol, strftime(trade_date, '%Y-%m-%d') AS trade_date, printf('%.4f', probability) AS probability
    FROM ranked""",
)
