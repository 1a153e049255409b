"""Queries that profile the dataset and prepare it for training."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.dates import trade_year
from panelrank.operators import quantiles
from panelrank.operators.features import missing_ratios
from panelrank.operators.splits import (
    with_global_row_number_and_split,
    with_series_row_number,
)
from panelrank.plans import profiling
from panelrank.plans.training import (
    TrainingMatrix,
    TrainingSettings,
    split_known_outcomes,
    compute_imputation_values,
)
from panelrank.queries import inputs
from panelrank.session import at_once, materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def feature_missing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's missing ratio and flag whether it is dense enough for training."""
    panel = inputs.panel(spark, data_dir)
    return missing_ratios(panel.feature_rows(), panel.features)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median over the whole dataset."""
    panel = inputs.panel(spark, data_dir)
    return quantiles.exact_medians(
        materialize(panel.feature_rows().select(*panel.features)), panel.features
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature medians in a single pass, without materializing the dataset."""
    panel = inputs.panel(spark, data_dir)
    return quantiles.approx_medians(panel.feature_rows(), panel.features)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles by year."""
    panel = inputs.panel(spark, data_dir)
    df = panel.feature_rows().select(trade_year(), *panel.features)
    return quantiles.approx_percentiles(df, panel.features, PERCENTILES, ["trade_year"])


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: prune sparse features, impute missing values, and assign row numbers and splits."""
    panel = inputs.panel(spark, data_dir)
    dataset = panel.dataset(inputs.benchmark(spark, data_dir)).select(
        "symbol", "trade_date", "label", *panel.features
    )
    materialized = materialize(with_series_row_number(dataset))
    split_df, medians = at_once(
        spark,
        lambda: with_global_row_number_and_split(materialized),
        lambda: compute_imputation_values(
            materialized, panel.features, TrainingSettings()
        ),
    )
    matrix = TrainingMatrix(split_df, panel.features, medians).all_rows()
    return matrix.select(
        "symbol", "trade_date", "row_no", "split", "label", *panel.features
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows with a known outcome chronologically into train, gap and test periods."""
    return split_known_outcomes(
        inputs.panel(spark, data_dir), inputs.benchmark(spark, data_dir), columns=()
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class balance by year and sector."""
    return profiling.compute_label_balance(
        inputs.panel(spark, data_dir), inputs.benchmark(spark, data_dir)
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset's financial report coverage and report quality metrics by month."""
    return profiling.compute_report_coverage(
        inputs.panel(spark, data_dir),
        inputs.landed(spark, data_dir, "quarterly_reports"),
    )


def feature_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean daily rank correlation with forward returns, by year."""
    return profiling.compute_outcome_correlations(inputs.panel(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the train and test periods."""
    return profiling.compute_feature_drift(
        inputs.panel(spark, data_dir), inputs.benchmark(spark, data_dir)
    )
