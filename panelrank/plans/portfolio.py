"""Simulate the daily value of a portfolio of the monthly picks against the benchmark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last_day,
    lead,
    lit,
    max_by,
    product,
    unix_date,
    when,
    zeroifnull,
)

from panelrank.defaults import BENCHMARK_SYMBOL, LIST_LENGTH
from panelrank.functions.dates import trade_month
from panelrank.functions.series import forward_fill
from panelrank.operators.cleaning import filter_by_symbols
from panelrank.operators.trees import TreeModel
from panelrank.operators.versions import BAR_KEY
from panelrank.plans.backtest import compute_monthly_rankings
from panelrank.plans.panel import Panel
from panelrank.reporting import get_report_table, store_report
from panelrank.session import at_once, checkpoint
from panelrank.sources.stored_table import StoredTable


def run_portfolio_backtest(
    panel: Panel,
    benchmark: DataFrame,
    model: TreeModel,
    output: StoredTable,
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Run ``simulate_portfolio`` on the monthly picks over the dataset's trading days; write and return the result.

    Total returns and the portfolio's maximum drawdown are stored alongside it in the ``totals`` report.
    """
    picks, trading_days = at_once(
        output.spark,
        lambda: checkpoint(
            compute_monthly_rankings(panel, model, top_k).select(
                "trade_month", "symbol"
            )
        ),
        lambda: checkpoint(
            filter_by_symbols(panel.prices, panel.covered)
            .select("trade_date")
            .distinct()
        ),
    )
    output.replace(simulate_portfolio(picks, panel.prices, benchmark, trading_days))
    daily_values = output.read()
    totals = daily_values.agg(
        (max_by("portfolio_value", "trade_date") - 1).alias("portfolio_return"),
        (max_by("benchmark_value", "trade_date") - 1).alias("benchmark_return"),
        (1 - F.min("share_of_peak")).alias("deepest_fall"),
    )
    store_report(
        "Total returns and deepest fall",
        totals,
        get_report_table(output.spark, output.folder, "totals"),
    )
    return daily_values


def simulate_portfolio(
    picks: DataFrame, prices: DataFrame, benchmark: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Return daily ``holdings``, portfolio and benchmark values and ``share_of_peak`` after the first month with picks.

    Each ``trade_month``'s picks are bought in equal weights at month end and held through the next month, with no
    transaction costs. Prices are forward-filled from the last positive close, however old. Capital stays in cash for
    months without picks and picks without a purchase price. Both values start at 1, which is also the initial peak.
    """
    has_started = col("trade_month") >= picks.agg(F.min("trade_month")).scalar()
    backtest_days = trading_days.withColumn(
        "trade_month", add_months(trade_month(), -1)
    ).filter(has_started)
    # Small enough to broadcast: only the top k picks per month.
    stock_growth = _compute_mean_growth(
        backtest_days.join(broadcast(picks), "trade_month"), prices
    )
    index_growth = _compute_mean_growth(
        *(
            df.withColumn("symbol", lit(BENCHMARK_SYMBOL))
            for df in (backtest_days, benchmark)
        )
    )
    growth_factors = index_growth.select(
        "trade_date", col("growth").alias("index_growth")
    ).join(stock_growth, "trade_date", "left")

    # Unpartitioned windows are safe here because there is only one row per day.
    date_window = Window.orderBy("trade_date")
    flagged = growth_factors.withColumn(
        "closes_month", lead("trade_date").over(date_window) > last_day("trade_date")
    )

    def compound_growth(growth: Column) -> Column:
        month_end_product = product(when(col("closes_month"), growth))
        return growth * coalesce(
            month_end_product.over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(1.0),
        )

    daily_values = flagged.select(
        "trade_date",
        zeroifnull("holdings").cast("int").alias("holdings"),
        compound_growth(coalesce("growth", lit(1.0))).alias("portfolio_value"),
        compound_growth(col("index_growth")).alias("benchmark_value"),
    )
    running_peak = greatest(F.max("portfolio_value").over(date_window), lit(1.0))
    return daily_values.withColumn(
        "share_of_peak", col("portfolio_value") / running_peak
    )


def _compute_mean_growth(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the daily count of ``holdings`` and their mean growth factor since the previous month end."""
    held_prices = prices.join(
        broadcast(holdings.select("symbol").distinct()), "symbol", "left_semi"
    )
    closes = held_prices.filter(col("close") > 0).select(*BAR_KEY, "close")
    timeline = closes.join(
        holdings.select(*BAR_KEY, lit(True).alias("is_held")), list(BAR_KEY), "full"
    )
    month_window = Window.partitionBy("symbol").orderBy(unix_date(trade_month()))
    last_close = max_by("close", when(col("close").isNotNull(), col("trade_date")))
    purchase_price = last_close.over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    growth_factors = timeline.withColumn(
        "growth", coalesce(forward_fill(col("close")) / purchase_price, lit(1.0))
    )
    grouped_by_date = growth_factors.filter("is_held").groupBy("trade_date")
    return grouped_by_date.agg(
        count("*").alias("holdings"), avg("growth").alias("growth")
    )
