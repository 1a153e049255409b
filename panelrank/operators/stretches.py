"""Per-symbol date ranges affected by new data, and the lookback needed to recompute them incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    date_sub,
    get,
    lit,
    sort_array,
    struct,
    unix_date,
)

from panelrank.operators.cleaning import drop_null_keys, stack_by_name
from panelrank.session import broadcast_if_small

# Calendar days initially searched per lookback row. Weekends and holidays alone require about 1.5.
CALENDAR_DAYS_PER_ROW = 4

# Maximum number of symbols in an IN filter. Predicate pushdown lets Parquet skip row groups that contain none of them.
MAX_FILTER_SYMBOLS = 1000


@dataclass(frozen=True)
class Stretch:
    """An open-ended date range per symbol. ``starts`` holds ``(symbol, since)``; a null date means the full history.

    If ``starts`` is None, all rows are included. The other fields are literals that, unlike the join with ``starts``,
    can be pushed down to the scan: ``floor``, if known, is a lower bound on the start date of every symbol except the
    full-history symbols listed in ``whole``.
    """

    starts: DataFrame | None = None
    floor: Column | None = None
    whole: Sequence[str] = ()

    @classmethod
    def starting(cls, starts: DataFrame) -> "Stretch":
        """Create a range from one ``(symbol, since)`` row per symbol."""
        start_dates = broadcast_if_small(starts)
        since = col("since")
        min_epoch_day, full_history_count = start_dates.agg(
            F.min(unix_date(since)), count_if(since.isNull())
        ).first()
        if full_history_count > MAX_FILTER_SYMBOLS:
            return cls(start_dates)
        full_history_symbols = (
            sorted(row.symbol for row in start_dates.filter(since.isNull()).collect())
            if full_history_count
            else ()
        )
        return cls(
            start_dates, date_from_unix_date(lit(min_epoch_day)), full_history_symbols
        )

    @classmethod
    def touched_by(cls, df: DataFrame, date_col: str = "trade_date") -> "Stretch":
        """Create a range that starts at each symbol's earliest ``date_col`` in ``df``."""
        return cls.starting(
            drop_null_keys(df, ["symbol", date_col])
            .groupBy("symbol")
            .agg(F.min(date_col).alias("since"))
        )

    def of(self, df: DataFrame, date_col: str = "trade_date") -> DataFrame:
        """Filter to rows whose ``date_col`` falls within their symbol's range."""
        if self.starts is None:
            return df
        if self.floor is not None:
            df = df.filter(
                (col(date_col) >= self.floor) | col("symbol").isin(*self.whole)
            )
        in_range = (col("symbol") == col("_symbol")) & (
            col("since").isNull() | (col(date_col) >= col("since"))
        )
        return df.join(
            self.starts.select(col("symbol").alias("_symbol"), "since"),
            in_range,
            "left_semi",
        )

    def of_its_symbols(self, df: DataFrame) -> DataFrame:
        """Filter to the symbols in this range, regardless of date."""
        return (
            df
            if self.starts is None
            else df.join(self.starts.select("symbol"), "symbol", "left_semi")
        )

    def with_lookback(
        self,
        load_series: Callable[["Stretch"], DataFrame],
        is_anchor: Column,
        anchor_count: int,
        beyond_rows: int = 0,
    ) -> "Stretch":
        """Extend each symbol's range back by ``beyond_rows`` rows, then by ``anchor_count`` anchor rows.

        Anchor rows have their own values, so they need no forward fill from earlier rows. Only the months before each
        start date are searched, and a symbol with too few anchors there falls back to its full history. This lets the
        daily batch, which updates every symbol, recompute only the end of each series and still get exact results.
        """
        if self.starts is None:
            return self
        lookback_days = CALENDAR_DAYS_PER_ROW * (beyond_rows + anchor_count)
        since = col("since")
        start_dates = self.starts.filter(since.isNotNull()).select("symbol", "since")
        min_date = None if self.floor is None else date_sub(self.floor, lookback_days)
        recent_rows = load_series(
            Stretch(
                start_dates.withColumn("since", date_sub(since, lookback_days)),
                min_date,
            )
        )
        lookback_rows = recent_rows.join(start_dates, "symbol").filter(
            col("trade_date") < since
        )
        flagged = lookback_rows.select(
            "symbol", struct("trade_date", is_anchor.alias("is_anchor")).alias("row")
        )

        # A series has at most one row per date, so ``lookback_days`` bounds the size of each collected list.
        rows_desc = F.slice(
            sort_array(collect_list("row"), asc=False), beyond_rows + 1, lookback_days
        )
        lookback_start = get(
            F.filter(rows_desc, lambda row: row["is_anchor"]), anchor_count - 1
        )["trade_date"]
        by_symbol = stack_by_name(self.starts.select("symbol"), flagged).groupBy(
            "symbol"
        )
        return self.starting(by_symbol.agg(lookback_start.alias("since")))
