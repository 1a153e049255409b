"""Individual dataset-building steps, exposed as queries to inspect their effect on the price series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub

from panelrank.defaults import BACKTEST_DAYS, HORIZON
from panelrank.functions import dates, series
from panelrank.operators import cleaning, labels, snapshots
from panelrank.operators.asof import with_latest_report
from panelrank.operators.indicators import Indicators, with_indicators
from panelrank.operators.splits import with_series_row_number
from panelrank.operators.versions import BAR_KEY
from panelrank.queries import folders, inputs
from panelrank.sources import financial_folder, symbol_files

BACKTEST_DATE = dates.cutoff_date(inputs.TODAY)


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each symbol's series. Lookbacks and horizons are measured in these rows."""
    return with_series_row_number(inputs.load_closes(spark, data_dir))


def exclude_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series of all symbols except the benchmark."""
    return cleaning.exclude_benchmark(inputs.load_closes(spark, data_dir))


def require_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series of symbols with at least one quarterly report."""
    return cleaning.filter_by_symbols(
        inputs.load_closes(spark, data_dir),
        inputs.landed(spark, data_dir, "quarterly_reports"),
    )


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trading day to all columns of the company's latest report."""
    return with_latest_report(
        inputs.load_closes(spark, data_dir), inputs.panel(spark, data_dir).reports
    )


def asof_join_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each day in the price folder to the latest report date and sector in the financials folder.

    Files are matched by name, so the symbol column is optional. Prices with no matching dated report are kept.
    """
    files = symbol_files.read_files(
        spark, inputs.extract_archive(spark, data_dir, "financial_files")
    )
    reports = financial_folder.parse_metrics(files, columns={}).drop("metric_count")
    return with_latest_report(folders.scan_prices(spark, data_dir), reports)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the forward-filled close, which is used to compute returns."""
    return inputs.load_closes(spark, data_dir).withColumn(
        "padded_close", series.forward_fill(col("close"))
    )


def trailing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing return over each lookback window."""
    return _select_indicators(spark, data_dir, "return_")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of the close over each lookback window."""
    return _select_indicators(spark, data_dir, "ma_")


def price_ma_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the close to each moving average."""
    return _select_indicators(spark, data_dir, "price_ma_ratio_")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of daily returns."""
    return _select_indicators(spark, data_dir, "volatility_")


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward return over the horizon for each symbol and trading day."""
    future_return = series.forward_return(col("close"), HORIZON).alias("future_return")
    return inputs.load_closes(spark, data_dir).select(*BAR_KEY, future_return)


def benchmark_forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the benchmark's forward return, computed over its own series, to each stock row by exact date."""
    stocks = exclude_benchmark(spark, data_dir)
    joined = labels.with_benchmark_returns(
        stocks, inputs.benchmark(spark, data_dir), [HORIZON]
    )
    return joined.select(
        *BAR_KEY, col(f"benchmark_{HORIZON}").alias("benchmark_return")
    )


def align_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``benchmark_forward_return`` with missing values filled within each stock's series."""
    return _load_outcomes(spark, data_dir).select(*BAR_KEY, "benchmark_return")


def outperform_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's daily label and whether its outcome is known."""
    return _load_outcomes(spark, data_dir).select(
        *BAR_KEY, "label", labels.outcome_is_known().alias("is_known")
    )


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the labels with a known outcome."""
    return (
        _load_outcomes(spark, data_dir)
        .filter(labels.outcome_is_known())
        .select(*BAR_KEY, "label")
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dataset rows per symbol, adding a null-symbol rollup row with the total row and symbol counts."""
    counts = inputs.panel(spark, data_dir).feature_rows().groupBy("symbol").count()
    return counts.rollup("symbol").agg(
        F.sum("count").alias("row_count"), count("*").alias("symbol_count")
    )


def filter_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price series to rows on or before the backtest date."""
    return cleaning.filter_until_date(
        inputs.load_closes(spark, data_dir), BACKTEST_DATE
    )


def cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last trading day and the cutoff date for a backtest run on that day."""
    return latest_row(spark, data_dir).select(
        *BAR_KEY, date_sub("trade_date", BACKTEST_DAYS).alias("cutoff")
    )


def day_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute number of days between each trade date and the backtest date."""
    distance = dates.day_distance(col("trade_date"), BACKTEST_DATE).alias(
        "day_distance"
    )
    return inputs.load_closes(spark, data_dir).select(*BAR_KEY, distance)


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each symbol."""
    return snapshots.get_latest_rows(inputs.load_closes(spark, data_dir))


def nearest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row nearest to the backtest date for each symbol."""
    return snapshots.get_nearest_rows(
        inputs.load_closes(spark, data_dir), BACKTEST_DATE
    )


def require_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each symbol, dropping it if the close is missing."""
    return snapshots.drop_missing_close(latest_row(spark, data_dir))


def _select_indicators(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    names = [name for name in Indicators().names if name.startswith(prefix)]
    return with_indicators(inputs.load_closes(spark, data_dir)).select(*BAR_KEY, *names)


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.with_outcomes(
        exclude_benchmark(spark, data_dir), inputs.benchmark(spark, data_dir)
    )
