"""Deduplicate raw data to the latest version of each bar, report and profile.

This step removes data skew. One symbol may account for a third of the raw rows, so versions are deduplicated by symbol
*and* date, with partial aggregation before the shuffle. Each symbol then has at most one row per calendar day, so
downstream steps can safely partition by symbol.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from panelrank.defaults import BENCHMARK_SYMBOL
from panelrank.functions.names import column
from panelrank.operators.cleaning import drop_null_keys, nullify_non_finite

BAR_KEY = ("symbol", "trade_date")
BAR_VERSION = ("fetched_at", "bar_id")
REPORT_KEY = ("symbol", "report_date")
REPORT_VERSION = ("fetched_at", "report_id")


def newest(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``. All values come from that row, including nulls.

    ``value_cols`` lists the non-key columns to keep and defaults to all of them.
    """
    if value_cols is None:
        value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*map(column, value_cols)), struct(*order_cols)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*")


def deduplicate_bars(
    bars: DataFrame, value_cols: Sequence[str] = ("close", "volume")
) -> DataFrame:
    """Keep the most recently fetched bar per symbol and date, replacing NaN and infinities with null."""
    # Bars arrive roughly in date order, so grouping by date first reduces the sort cost.
    latest = newest(
        drop_null_keys(bars, BAR_KEY), ["trade_date", "symbol"], BAR_VERSION, value_cols
    )
    return nullify_non_finite(latest.select(*BAR_KEY, *value_cols))


def deduplicate_benchmark(bars: DataFrame, symbol: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Add the ``symbol`` column that raw benchmark bars lack, then deduplicate them."""
    return deduplicate_bars(bars.withColumn("symbol", lit(symbol)))


def deduplicate_reports(reports: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Keep the most recently fetched report per symbol and quarter, replacing NaN and infinities with null."""
    # Unlike ``newest``, one aggregate per column lets Spark prune unused metrics from the scan.
    agg_exprs = (
        expr(f"max_by({name}, struct({', '.join(REPORT_VERSION)})) AS {name}")
        for name in value_cols
    )
    return nullify_non_finite(
        drop_null_keys(reports, REPORT_KEY).groupBy(*REPORT_KEY).agg(*agg_exprs)
    )


def get_latest_sectors(profiles: DataFrame) -> DataFrame:
    """Return ``(symbol, sector)`` from each company's latest profile, even if its sector is null."""
    return newest(
        drop_null_keys(profiles, ["symbol"]),
        ["symbol"],
        ["fetched_at", "profile_id"],
        ["sector"],
    )


def filter_new_or_updated(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return incoming rows with a new key or a newer version than ``existing``. Both inputs must be unique by key."""
    existing_versions = existing.select(*keys, struct(*order_cols).alias("_stored"))
    joined = incoming.join(existing_versions, list(keys), "left")
    return joined.filter(
        col("_stored").isNull() | (struct(*order_cols) > col("_stored"))
    ).drop("_stored")
