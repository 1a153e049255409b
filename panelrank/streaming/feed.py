"""Data quality metrics for the price feed, aggregated by fetch day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    expr,
    lit,
    shiftright,
    to_date,
    when,
)

from panelrank.functions.numbers import finite
from panelrank.session import checkpoint
from panelrank.streaming.job import StreamingJob, TableFactory
from panelrank.streaming.revisions import make_batch_date_filter

BLOCK_KEY = ("fetch_day", "block")


def feed_counts(bars: DataFrame, home: str) -> StreamingJob:
    """Build a job that maintains ``counts``: deliveries, distinct bars, and late or invalid bars per fetch day.

    Duplicates can arrive at any time, so the state must track every bar id. It uses bitmaps with one bit per bar, where
    each state row covers a block of 64 consecutive ids. This also spreads a high-volume day across many tasks and
    lets partial aggregation deduplicate bars before the shuffle.
    """
    bit_mask = expr("shiftleft(1L, CAST(bar_id & 63 AS INT))")
    fetch_day = to_date("fetched_at")
    blocks_df = bars.groupBy(
        fetch_day.alias("fetch_day"), shiftright("bar_id", 6).alias("block")
    ).agg(
        count("*").alias("deliveries"),
        *(
            bit_or(when(condition, bit_mask).otherwise(0)).alias(name)
            for name, condition in _bar_count_conditions(fetch_day).items()
        ),
        F.max(datediff(fetch_day, "trade_date")).alias("max_delay_days"),
    )

    def process_batch(batch_df: DataFrame, get_table: TableFactory) -> None:
        batch_df = checkpoint(batch_df)
        blocks_table = get_table("blocks")
        blocks_table.upsert(batch_df, BLOCK_KEY)
        affected_days_df = blocks_table.read(
            only=make_batch_date_filter(batch_df, "fetch_day")
        )
        counts_df = affected_days_df.groupBy("fetch_day").agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                F.sum(bit_count(name)).alias(name)
                for name in _bar_count_conditions(fetch_day)
            ),
            F.max("max_delay_days").alias("max_delay_days"),
        )
        get_table("counts").upsert(counts_df, ["fetch_day"])

    return StreamingJob(blocks_df, home, process_batch, "update")


def _bar_count_conditions(fetch_day: Column) -> dict[str, Column]:
    return {
        "bar_count": lit(True),
        "late_bars": col("trade_date") < fetch_day,
        "keyless_bars": col("symbol").isNull() | col("trade_date").isNull(),
        "closeless_bars": finite(col("close")).isNull(),
    }
