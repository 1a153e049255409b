"""As-of joins that attach the latest applicable report to each trading day."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    greatest,
    lag,
    lit,
    struct,
    to_date,
)

from panelrank.functions.names import column
from panelrank.functions.series import series_window, forward_fill
from panelrank.operators.cleaning import (
    drop_null_keys,
    nullify_non_finite,
    stack_by_name,
)
from panelrank.operators.versions import REPORT_KEY

# A transform that adds columns to a time series while preserving all input rows and columns.
Derivation = Callable[[DataFrame], DataFrame]


def asof_join(
    prices: DataFrame,
    reports: DataFrame,
    effective_date: Column,
    transform: Derivation | None = None,
) -> DataFrame:
    """Join each price row to its symbol's latest report as of ``trade_date``.

    All report columns come from the same report: nulls are not filled from older ones. Rows before the first report
    get nulls, and no price row is dropped or duplicated. Reports must be unique per symbol and ``effective_date``.

    Both inputs are unioned into one timeline per symbol and the report is forward-filled. This costs one shuffle and
    one sort, and no price row is compared with more than one report. The result stays sorted by symbol and date, so
    the time series windows can reuse that ordering.

    Every window copies its rows, so put windows that need no report columns in ``transform``. It runs before the
    forward fill, when each report is attached only to the first trading day it applies to.
    """
    payload = struct(*(column(name) for name in reports.columns if name != "symbol"))
    dated_reports = reports.select(
        "symbol", effective_date.alias("trade_date"), payload.alias("_report")
    )
    timeline = stack_by_name(
        prices.withColumn("_is_price", lit(True)),
        drop_null_keys(dated_reports, ["symbol", "trade_date"]).withColumn(
            "_is_price", lit(False)
        ),
    )
    previous_report = lag("_report").over(
        Window.partitionBy("symbol").orderBy("trade_date", "_is_price")
    )
    df = (
        timeline.withColumn("_report", previous_report)
        .filter("_is_price")
        .drop("_is_price")
    )
    if transform:
        df = transform(df)
    filled = df.withColumn("_report", forward_fill(col("_report")))
    return filled.select(
        *(column(name) for name in df.columns if name != "_report"), "_report.*"
    )


def with_latest_report(
    prices: DataFrame,
    reports: DataFrame,
    lag_days: int = 0,
    transform: Derivation | None = None,
) -> DataFrame:
    """Attach the latest report whose quarter ended at least ``lag_days`` before the trading day.

    Reports are published weeks after quarter end, so joining without a lag introduces look-ahead bias.
    """
    return asof_join(prices, reports, date_add("report_date", lag_days), transform)


def with_known_report(
    prices: DataFrame, versions: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Attach ``report_date``, ``report_id`` and ``value_cols`` from the point-in-time report for each trading day.

    ``versions`` holds all ingested report versions. Each takes effect the day after it was fetched, but never before
    its quarter ends. Versions are ranked by quarter, then by fetch time, so a late restatement never replaces a newer
    quarter.
    """
    known_from = greatest("report_date", date_add(to_date("fetched_at"), 1)).alias(
        "known_from"
    )
    report = struct("report_date", "fetched_at", "report_id", *value_cols)
    daily_reports = (
        nullify_non_finite(drop_null_keys(versions, REPORT_KEY))
        .groupBy("symbol", known_from)
        .agg(F.max(report).alias("report"))
    )
    window = series_window("known_from").rowsBetween(Window.unboundedPreceding, 0)
    latest = daily_reports.withColumn("report", F.max("report").over(window)).select(
        "symbol", "known_from", "report.*"
    )
    return asof_join(prices, latest.drop("fetched_at"), col("known_from")).drop(
        "known_from"
    )


def select_report_columns(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Select the display columns: symbol, trade date, close, the report's ID, date and age, and ``value_cols``."""
    return df.select(
        "symbol",
        "trade_date",
        "close",
        "report_id",
        "report_date",
        report_age_days(),
        *value_cols
    )


def report_age_days() -> Column:
    """Return the number of days from the attached report's quarter end to the trade date."""
    return datediff("trade_date", "report_date").alias("age_days")
