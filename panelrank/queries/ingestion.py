"""Queries that ingest vendor downloads and report on rejected or skipped data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelrank.functions.dates import cutoff_date
from panelrank.operators import statements
from panelrank.operators.cleaning import stack_by_name
from panelrank.plans import ingest, quality, skips
from panelrank.queries import inputs
from panelrank.session import new_scratch_path
from panelrank.sources.landed import LandedTables
from panelrank.sources.price_folder import read_price_lines


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prices for all listed symbols to a scratch folder and read them back."""
    folder = new_scratch_path(spark)
    ingest.ingest_prices(*inputs.load_price_inputs(spark, data_dir), folder)
    return read_price_lines(spark, folder).select(
        "symbol", "trade_date", "close", "volume"
    )


def ingest_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write benchmark prices to a scratch folder and read them back."""
    return ingest.ingest_benchmark(
        inputs.landed(spark, data_dir, "benchmark_bars"), new_scratch_path(spark)
    )


def ingest_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write financials for all listed companies to a scratch folder and return them in long format."""
    return ingest.ingest_financials(
        *inputs.load_statement_inputs(spark, data_dir), new_scratch_path(spark)
    ).rows


def transpose_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot statements to one row per company and quarter, with headline metrics and statement coverage flags."""
    return statements.pivot_statements(
        inputs.landed(spark, data_dir, "vendor_statements")
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed bars into accepted and quarantined tables, and return the quarantined rows with their reasons."""
    landed = LandedTables(spark, data_dir)
    bars = landed.read_checked("daily_bars")
    universe = landed.read("constituents")
    quarantined = quality.validate_bars(
        bars,
        universe,
        inputs.create_scratch_table(spark),
        inputs.create_scratch_table(spark),
    )
    return quarantined.select("bar_id", "symbol", "trade_date", "reason", "deliveries")


def skipped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols skipped by each ingestion and ranking job, with the reason."""
    bars, universe = inputs.load_price_inputs(spark, data_dir)
    reports = inputs.landed(spark, data_dir, "quarterly_reports")
    skipped_by_job = {
        "ingest_prices": skips.skipped_prices(bars, universe),
        "ingest_financials": skips.skipped_downloads(
            inputs.landed(spark, data_dir, "vendor_statements"), universe
        ),
        "rank_latest": skips.skipped_candidates(bars, reports),
        "rank_as_of": skips.skipped_candidates(
            bars, reports, cutoff_date(inputs.TODAY)
        ),
    }
    return stack_by_name(
        *(
            skipped.select(lit(job).alias("job"), "*")
            for job, skipped in skipped_by_job.items()
        )
    )


def symbol_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows and days of usable price history per symbol."""
    return quality.count_rows_by_symbol(inputs.landed(spark, data_dir, "daily_bars"))


def approx_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct symbols and symbol-days per year, for sizing a build."""
    return quality.estimate_feed_size(inputs.landed(spark, data_dir, "daily_bars"))
