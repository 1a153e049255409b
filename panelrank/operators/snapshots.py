"""Select the snapshot rows of each series that are used for ranking."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    floor,
    last_day,
    lit,
    pmod,
    unix_date,
    when,
    zeroifnull,
)

from panelrank.functions.dates import day_distance, days_before, trade_month
from panelrank.functions.numbers import finite
from panelrank.functions.series import lead_trade_date
from panelrank.operators.cleaning import drop_null_keys
from panelrank.operators.versions import BAR_KEY, newest
from panelrank.session import get_max_task_rows

# Calendar days per block. Each symbol's dates in a block are encoded as a bitmask with one bit per day.
BLOCK_DAYS = 32


def get_recent_bars(bars: DataFrame, min_valid_days: int) -> DataFrame:
    """Return enough recent raw bars per symbol to cover ``min_valid_days`` days with a close, or all if it has fewer.

    Ranking only uses the end of each series, so this avoids sorting and shuffling years of history. One narrow scan
    finds the days on which every version has a close, so the result does not depend on which version is current.

    Symbols are hashed into buckets to keep the broadcast table within its row limit. Symbols in the same bucket use
    the earliest of their start dates, so a collision can only retain extra rows.
    """
    valid_bars = drop_null_keys(bars, BAR_KEY)
    epoch_day = unix_date("trade_date")
    block = floor(epoch_day / BLOCK_DAYS)
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(epoch_day, BLOCK_DAYS)
    )
    bucket = pmod(F.hash("symbol"), get_max_task_rows(bars.sparkSession))

    missing_close_mask = bit_or(
        when(finite(col("close")).isNull(), day_bit).otherwise(0)
    )
    valid_day_count = (
        bit_count(bit_or(day_bit)) - bit_count(missing_close_mask)
    ).alias("priced")
    later_blocks_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_blocks = (
        valid_bars.groupBy("symbol", block.alias("block"))
        .agg(valid_day_count)
        .withColumn(
            "priced_later", zeroifnull(F.sum("priced").over(later_blocks_window))
        )
        .filter(col("priced_later") < min_valid_days)
        .groupBy(bucket.alias("_bucket"))
        .agg(F.min("block").alias("_start"))
    )
    return valid_bars.join(
        broadcast(start_blocks),
        (bucket == col("_bucket")) & (block >= col("_start")),
        "left_semi",
    )


def get_latest_rows(
    df: DataFrame, value_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row for each symbol, regardless of its age."""
    return newest(df, ["symbol"], ["trade_date"], value_cols)


def get_nearest_rows(df: DataFrame, target_date: date) -> DataFrame:
    """Return the row nearest to ``target_date`` for each symbol, preferring the earlier row on a tie."""
    value_cols = [name for name in df.columns if name != "symbol"]
    trade_date = col("trade_date")
    with_sort_keys = df.withColumns(
        {
            "_closeness": -day_distance(trade_date, target_date),
            "_earliness": days_before(trade_date, target_date),
        }
    )
    return newest(with_sort_keys, ["symbol"], ["_closeness", "_earliness"], value_cols)


def get_month_end_rows(df: DataFrame) -> DataFrame:
    """Return the last row per symbol and traded month, with ``trade_month`` as the first column."""
    is_month_end = coalesce(lead_trade_date(1) > last_day("trade_date"), lit(True))
    return (
        df.select(trade_month(), "*", is_month_end.alias("_ends_month"))
        .filter("_ends_month")
        .drop("_ends_month")
    )


def drop_missing_close(snapshot: DataFrame) -> DataFrame:
    """Drop rows with a null close. Apply after selecting the snapshot to avoid falling back to an older row."""
    return snapshot.filter(col("close").isNotNull())
