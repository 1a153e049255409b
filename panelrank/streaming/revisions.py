"""Upsert versioned records into stored tables and find the date ranges that need recomputing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_from_unix_date, lit, unix_date

from panelrank.operators.stretches import Stretch
from panelrank.operators.versions import (
    BAR_KEY,
    BAR_VERSION,
    deduplicate_bars,
    filter_new_or_updated,
)
from panelrank.session import checkpoint
from panelrank.sources.stored_table import KeyFilter, StoredTable


def make_batch_date_filter(batch_df: DataFrame, date_col: str) -> KeyFilter:
    """Build a filter for the dates in a checkpointed batch. The minimum date is pushed down to the scan as a literal."""
    min_date = date_from_unix_date(
        lit(batch_df.agg(F.min(unix_date(date_col))).first()[0])
    )
    # Safe to broadcast: calendar dates have low cardinality regardless of batch size.
    dates_df = broadcast(batch_df.select(date_col).distinct())
    return lambda df: df.filter(col(date_col) >= min_date).join(
        dates_df, date_col, "left_semi"
    )


def upsert_versions(
    table: StoredTable,
    updates_df: DataFrame,
    date_col: str,
    version_cols: Sequence[str],
) -> None:
    """Upsert rows that are unique by symbol and ``date_col``, skipping any stored at the same or a newer version."""
    keys = ["symbol", date_col]
    if table.exists():
        updates_df = checkpoint(updates_df)
        updates_df = filter_new_or_updated(
            updates_df,
            table.read(only=make_batch_date_filter(updates_df, date_col)),
            keys,
            version_cols,
        )
    table.upsert(updates_df, keys)


def upsert_bars(prices: StoredTable, bars: DataFrame) -> StoredTable:
    """Deduplicate a batch of bars, upsert it into ``prices`` and return that table."""
    upsert_versions(
        prices,
        deduplicate_bars(bars, (*BAR_VERSION, "close", "volume")),
        "trade_date",
        BAR_VERSION,
    )
    return prices


def get_outdated_range(
    batch_df: DataFrame, derived_table: StoredTable, date_col: str = "trade_date"
) -> Stretch:
    """Return the range of ``derived_table`` that a batch invalidates, or the full range if the table does not exist."""
    return (
        Stretch.touched_by(batch_df, date_col) if derived_table.exists() else Stretch()
    )


def stored_series(prices: StoredTable, stretch: Stretch) -> DataFrame:
    """Read the stored prices within the given range."""
    return prices.read(only=stretch.of).select(*BAR_KEY, "close", "volume")
