"""Ranking queries that use the saved model: current, as of a year ago and at each month end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrank.functions.dates import cutoff_date, days_before
from panelrank.plans import backtest, portfolio, ranking
from panelrank.plans.ranking import Candidates
from panelrank.queries import inputs


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest feature row and its staleness in days."""
    snapshot = inputs.panel(spark, data_dir).snapshot()
    return snapshot.withColumn(
        "stale_days", days_before(col("trade_date"), inputs.TODAY)
    )


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's feature row at every month end."""
    return backtest.get_month_end_snapshots(
        inputs.panel(spark, data_dir).feature_rows()
    )


def rank_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top-ranked stocks."""
    return ranking.rank_latest(
        inputs.panel(spark, data_dir), inputs.load_saved_model(spark, data_dir)
    )


def rank_latest_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top-ranked stocks, computed directly from the CSV folders."""
    folders = inputs.extract_both_archives(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return ranking.listed(Candidates.in_folders(spark, *folders, model))


def rank_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top-ranked stocks as of a year ago."""
    panel = inputs.panel(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return ranking.rank_as_of(
        panel, model, cutoff_date(inputs.TODAY), inputs.create_scratch_table(spark)
    )


def rank_as_of_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked stocks as of a year ago, computed directly from the CSV folders."""
    folders = inputs.extract_both_archives(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    cutoff = cutoff_date(inputs.TODAY)
    dates_table = inputs.create_scratch_table(spark)
    return ranking.select_picks_as_of(
        Candidates.in_folders(spark, *folders, model, cutoff=cutoff),
        cutoff,
        dates_table,
    )


def sector_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top-ranked stocks in each sector."""
    return ranking.rank_sectors(
        inputs.panel(spark, data_dir), inputs.load_saved_model(spark, data_dir)
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's current model inputs and the origin of each value."""
    return inputs.candidates(spark, data_dir).model_inputs()


def ranking_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to each current pick's score, relative to a typical stock."""
    return inputs.candidates(spark, data_dir).explain_picks()


def ranking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the realized returns of the picks from a year ago with the benchmark."""
    panel = inputs.panel(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return backtest.compute_pick_outcomes(
        panel, inputs.benchmark(spark, data_dir), model, cutoff_date(inputs.TODAY)
    )


def monthly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked stocks at every historical month end."""
    return backtest.compute_monthly_rankings(
        inputs.panel(spark, data_dir), inputs.load_saved_model(spark, data_dir)
    )


def monthly_ranking_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate, excess return and turnover for each month."""
    panel = inputs.panel(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return backtest.compute_monthly_performance(
        panel, inputs.benchmark(spark, data_dir), model
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily value of a portfolio rebalanced into each month's picks with the benchmark."""
    panel = inputs.panel(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return portfolio.run_portfolio_backtest(
        panel,
        inputs.benchmark(spark, data_dir),
        model,
        inputs.create_scratch_table(spark),
    )
