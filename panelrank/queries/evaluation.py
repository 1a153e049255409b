"""Evaluate the saved model on the full history."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.dates import trade_year
from panelrank.operators import metrics
from panelrank.operators.splits import TEST, in_split
from panelrank.plans import evaluation
from panelrank.queries import inputs


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every symbol and trade date in the dataset."""
    scored_df = evaluation.score_history(*_load_scoring_inputs(spark, data_dir))
    return scored_df.select(
        "symbol", "trade_date", "split", "label", "probability", "prediction"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy on the test split."""
    return metrics.classification_report(
        score_history(spark, data_dir).filter(in_split(TEST))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and log loss for the train and test splits."""
    return metrics.evaluate(score_history(spark, data_dir), ["split"]).drop("accuracy")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC from a histogram to avoid sorting the rows."""
    return metrics.approx_auc(score_history(spark, data_dir), ["split"])


def auc_by_year_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and accuracy by year and sector."""
    scored_df = _load_known_scores(spark, data_dir).select(
        trade_year(), "sector", "label", "probability"
    )
    return metrics.evaluate(scored_df, ["trade_year", "sector"]).drop("log_loss")


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed rate of benchmark outperformance."""
    return metrics.calibration(_load_known_scores(spark, data_dir))


def decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns by daily probability decile."""
    return evaluation.compute_decile_returns(_load_known_scores(spark, data_dir))


def _load_known_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_known_outcomes(*_load_scoring_inputs(spark, data_dir))


def _load_scoring_inputs(spark: SparkSession, data_dir: str) -> tuple:
    return (
        inputs.panel(spark, data_dir),
        inputs.benchmark(spark, data_dir),
        inputs.load_saved_model(spark, data_dir),
    )
