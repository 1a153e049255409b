"""Reshape the vendor's metric-by-quarter financial statements into figures per company and quarter.

Each statement is one row: ``period_ends`` lists its quarters, and each entry in ``line_items`` has a metric and an
array of amounts aligned with those periods by index. If a statement contains duplicate periods or metrics, the first
occurrence is used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from panelrank.functions.evaluation import evaluate_once
from panelrank.functions.numbers import parse_number
from panelrank.operators.cleaning import drop_null_keys
from panelrank.operators.versions import newest

# Statement kinds in order of precedence, mapped to the suffix added to metrics that also appear in an earlier kind.
KIND_SUFFIXES = {"income": "", "balance": "_bal", "cashflow": "_cf"}

# Metrics with these names would collide with the columns present in every financials file.
RESERVED_NAMES = ("symbol", "report_date", "sector")

# Sentinel that distinguishes a non-numeric amount from a missing one.
NOT_A_NUMBER = float("nan")

# Maps each headline figure's output column to its source (statement kind, metric).
HEADLINE_FIGURES = {
    "total_revenue": ("income", "Total Revenue"),
    "net_income": ("income", "Net Income"),
    "total_assets": ("balance", "Total Assets"),
    "stockholders_equity": ("balance", "Stockholders Equity"),
    "free_cash_flow": ("cashflow", "Free Cash Flow"),
    "net_income_cf": ("cashflow", "Net Income"),
}


def get_latest_statements(
    statements: DataFrame, value_cols: tuple[str, ...]
) -> DataFrame:
    """Return ``value_cols`` from the latest download per company and kind, at most three rows per symbol."""
    valid_statements = drop_null_keys(statements, ["symbol"]).filter(
        col("kind").isin(*KIND_SUFFIXES)
    )
    return newest(
        valid_statements, ["symbol", "kind"], ["fetched_at", "statement_id"], value_cols
    )


def get_download_status(statements: DataFrame) -> DataFrame:
    """Flag per symbol whether any latest download ``failed`` and the income statement is non-empty (``has_income``)."""
    latest = get_latest_statements(
        statements.withColumns(_status_flags()), tuple(_status_flags())
    )
    return latest.groupBy("symbol").agg(
        *(bool_or(flag).alias(flag) for flag in _status_flags())
    )


def get_usable_statements(statements: DataFrame) -> DataFrame:
    """Return the latest statements for companies that have an income statement and no failed download.

    ``quarters`` lists every period covered by any of the company's statements, in ascending order.
    """
    symbol_window = Window.partitionBy("symbol")
    latest = get_latest_statements(statements, ("period_ends", "line_items", "failure"))
    periods = collect_list(array_compact("period_ends")).over(symbol_window)
    flagged = latest.withColumns(
        {
            name: bool_or(flag).over(symbol_window)
            for name, flag in _status_flags().items()
        }
        | {"quarters": sort_array(array_distinct(flatten(periods)))}
    )
    return flagged.filter(col("has_income") & ~col("failed")).drop(
        "failure", *_status_flags()
    )


def merge_statements(statements: DataFrame) -> DataFrame:
    """Return one row per company and metric, with ``amounts`` aligned to the company's ``quarters``.

    ``statements`` comes from ``get_usable_statements``; any extra columns are passed through. A metric that also
    appears in an earlier kind gets its own kind's suffix. If names still collide, the first line item is kept. Line
    items are dropped if they contain a non-numeric amount or have a reserved name after suffixing. ``position``
    preserves the vendor's metric order within each company.
    """
    passthrough_cols = [
        name
        for name in statements.columns
        if name not in ("kind", "period_ends", "line_items")
    ]
    kind_no = (
        array_position(lit(list(KIND_SUFFIXES)), col("kind"))
        .cast("int")
        .alias("kind_no")
    )
    line_items = statements.select(
        *passthrough_cols,
        "period_ends",
        kind_no,
        posexplode("line_items").alias("line_no", "line"),
    )
    deduplicated = _with_distinct_metrics(
        drop_null_keys(line_items.withColumn("metric", col("line.metric")), ["metric"])
    )

    def parse_amount(text: Column) -> Column:
        return when(text.isNotNull(), coalesce(parse_number(text), lit(NOT_A_NUMBER)))

    raw_amounts = transform(
        "quarters",
        lambda quarter: _amount_text_for_quarter(col("line.amounts"), quarter),
    )
    parsed = deduplicated.select(
        *passthrough_cols,
        "metric",
        "position",
        evaluate_once(transform(raw_amounts, parse_amount)).alias("amounts"),
    )
    return parsed.filter(array_position("amounts", NOT_A_NUMBER) == 0)


def explode_statements(metric_rows: DataFrame) -> DataFrame:
    """Explode ``merge_statements`` output into ``symbol, report_date, metric, amount`` plus passthrough columns."""
    exploded = metric_rows.select(
        "*", explode(arrays_zip("quarters", "amounts")).alias("cell")
    )
    passthrough_cols = metric_rows.drop(
        "symbol", "quarters", "metric", "position", "amounts"
    ).columns
    quarter = col("cell.quarters").alias("report_date")
    amount = col("cell.amounts").alias("amount")
    return exploded.select("symbol", quarter, "metric", amount, *passthrough_cols)


def pivot_statements(
    statements: DataFrame, figures: Mapping[str, tuple[str, str]] = HEADLINE_FIGURES
) -> DataFrame:
    """Pivot to one row per company and quarter, with the given figures and an ``in_<kind>`` flag per statement.

    Uses the latest successful download of each kind. Non-numeric figures become null.
    """
    latest = get_latest_statements(
        statements.filter(col("failure").isNull()), ("period_ends", "line_items")
    )
    figure_amounts = latest.select(
        "symbol",
        "kind",
        "period_ends",
        *(
            when(col("kind") == kind, _metric_amounts(metric)).alias(name)
            for name, (kind, metric) in figures.items()
        ),
    )
    exploded = figure_amounts.withColumn(
        "report_date", explode(array_distinct("period_ends"))
    )
    return (
        drop_null_keys(exploded, ["report_date"])
        .groupBy("symbol", "report_date")
        .agg(
            *(
                bool_or(col("kind") == kind).alias(f"in_{kind}")
                for kind in KIND_SUFFIXES
            ),
            *(
                F.max(
                    parse_number(
                        _amount_text_for_quarter(col(name), col("report_date"))
                    )
                ).alias(name)
                for name in figures
            ),
        )
    )


def _status_flags() -> dict[str, Column]:
    has_content = (array_size("period_ends") > 0) & (array_size("line_items") > 0)
    return {
        "failed": col("failure").isNotNull(),
        "has_income": coalesce((col("kind") == "income") & has_content, lit(False)),
    }


def _with_distinct_metrics(line_items: DataFrame) -> DataFrame:
    metric_window = Window.partitionBy("symbol", "metric")
    in_earlier_kind = col("kind_no") > F.min("kind_no").over(metric_window)
    suffix = when(
        in_earlier_kind, element_at(lit(list(KIND_SUFFIXES.values())), col("kind_no"))
    ).otherwise("")
    suffixed = line_items.withColumns(
        {"metric": concat("metric", suffix), "position": struct("kind_no", "line_no")}
    )
    numbered = suffixed.withColumn(
        "occurrence", row_number().over(metric_window.orderBy("kind_no", "line_no"))
    )
    return numbered.filter(
        (col("occurrence") == 1) & ~col("metric").isin(*RESERVED_NAMES)
    )


def _metric_amounts(metric: str) -> Column:
    first_match_index = array_position(col("line_items.metric"), metric) - 1
    return get("line_items", first_match_index.cast("int"))["amounts"]


def _amount_text_for_quarter(amounts: Column, quarter: Column) -> Column:
    return get(amounts, (array_position("period_ends", quarter) - 1).cast("int"))
