"""Align price series to the trading calendar and detect gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from panelrank.functions.series import series_window, forward_fill, lead_trade_date


def fill_to_calendar(prices: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per symbol and benchmark date within the symbol's date range, forward-filling the close.

    ``close_date`` is the date of that close, ``has_bar`` indicates whether the stock has a row on the date itself, and
    ``day_no`` is the date's position in the calendar. Each row is exploded into the days up to the next row, so the
    cost scales with the output size and no cross join of symbols with the calendar is needed.
    """
    close = col("close")
    trade_date = col("trade_date")
    intervals = prices.select(
        "symbol",
        trade_date.alias("bar_date"),
        coalesce(date_sub(lead_trade_date(1), 1), trade_date).alias("last_day"),
        forward_fill(close).alias("close"),
        forward_fill(when(close.isNotNull(), trade_date)).alias("close_date"),
    )
    offsets = sequence(lit(0), datediff("last_day", "bar_date"))
    daily_prices = intervals.withColumn("offset", explode(offsets)).withColumn(
        "trade_date", date_add("bar_date", "offset")
    )

    # Safe to broadcast: the benchmark is a single series with at most 366 rows per year, regardless of market size.
    calendar = broadcast(
        benchmark.select(
            "trade_date", row_number().over(series_window()).alias("day_no")
        )
    )
    return daily_prices.join(calendar, "trade_date").select(
        "symbol",
        "trade_date",
        "close",
        "close_date",
        (col("offset") == 0).alias("has_bar"),
        "day_no",
    )


def find_gaps(prices: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find each run of consecutive benchmark dates on which a stock has no valid close.

    ``missing_days`` counts all dates in the gap, and ``absent_days`` counts those with no row at all.
    """
    filled = fill_to_calendar(prices, benchmark)
    missing = filled.filter(~col("close_date").eqNullSafe(col("trade_date")))
    runs = missing.withColumn("run", col("day_no") - row_number().over(series_window()))
    gaps = runs.groupBy("symbol", "run").agg(
        F.min("trade_date").alias("gap_start"),
        F.max("trade_date").alias("gap_end"),
        count("*").alias("missing_days"),
        count_if(~col("has_bar")).alias("absent_days"),
    )
    return gaps.drop("run")
