"""Queries that run each streaming job over all available landed data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.queries import inputs
from panelrank.session import new_scratch_path
from panelrank.sources.landed import LandedTables
from panelrank.streaming import feed, financials, prices


def stream_price_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price table, built by upserting provisional, corrected, late and duplicate bars."""
    job = prices.current_prices(
        _read_bar_stream(spark, data_dir), new_scratch_path(spark)
    )
    return job.catch_up().table("prices").read().drop("fetched_at")


def stream_technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technical indicators, updated as bars arrive."""
    job = prices.current_indicators(
        _read_bar_stream(spark, data_dir), new_scratch_path(spark)
    )
    return job.catch_up().table("indicators").read()


def stream_asof_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trading day to its latest report, updating the result as bars and reports arrive."""
    reports = LandedTables(spark, data_dir).stream("quarterly_reports")
    job = prices.build_asof_financials_job(
        _read_bar_stream(spark, data_dir),
        reports,
        new_scratch_path(spark),
        inputs.HEADLINE_METRICS,
    )
    return job.catch_up().table("days").read()


def stream_matured_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, each emitted as soon as its horizon has elapsed."""
    job = prices.build_matured_labels_job(
        _read_bar_stream(spark, data_dir),
        inputs.benchmark(spark, data_dir),
        new_scratch_path(spark),
    )
    return job.catch_up().table("labels").read()


def stream_top_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked stocks, updated as bars arrive."""
    reports = inputs.landed(spark, data_dir, "quarterly_reports")
    model = inputs.load_saved_model(spark, data_dir)
    job = prices.build_top_ranking_job(
        _read_bar_stream(spark, data_dir), reports, model, new_scratch_path(spark)
    )
    return job.catch_up().table("picks").read()


def stream_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's total, distinct, late and invalid bars per fetch date."""
    return (
        feed.feed_counts(_read_bar_stream(spark, data_dir), new_scratch_path(spark))
        .catch_up()
        .table("counts")
        .read()
    )


def stream_financial_files(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest financial files from a watched directory in micro-batches and return the non-null metric values."""
    source_dir = inputs.extract_archive(spark, data_dir, "financial_files")
    files_per_batch = (
        inputs.landed(spark, data_dir, "financial_files").count() // num_batches + 1
    )
    job = financials.build_financial_cells_job(
        spark, source_dir, new_scratch_path(spark), files_per_batch
    )
    return job.catch_up().table("cells").read()


def _read_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return LandedTables(spark, data_dir).stream("daily_bars")
