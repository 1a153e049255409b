"""Individual steps from the dataset to the published ranking, exposed for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrank.operators.features import (
    dense_features,
    feature_columns,
    impute_medians,
    learn_medians,
    missing_ratios,
)
from panelrank.operators.quantiles import exact_medians
from panelrank.operators.splits import with_positional_split
from panelrank.operators.trees import predict_label
from panelrank.operators.versions import BAR_KEY
from panelrank.plans.ranking import Candidates, rank_all, format_picks, select_top_k
from panelrank.queries import inputs
from panelrank.session import checkpoint, new_scratch_path, materialize
from panelrank.sources.model_store import load_model, save_model


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dataset's key and feature columns."""
    dataset = inputs.panel(spark, data_dir).dataset(inputs.benchmark(spark, data_dir))
    return dataset.select(*BAR_KEY, *feature_columns(dataset))


def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's missing ratio in the reports, before the as-of join to trading days."""
    panel = inputs.panel(spark, data_dir)
    return missing_ratios(panel.reports, panel.metrics).select(
        "feature", "missing_ratio"
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median over the latest candidates."""
    panel = inputs.panel(spark, data_dir)
    return exact_medians(checkpoint(panel.snapshot()), panel.features)


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features with too many missing values from the ``select_features`` output."""
    df = materialize(select_features(spark, data_dir))
    return df.select(*BAR_KEY, *dense_features(df, feature_columns(df)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the ``select_features`` output with dataset-wide medians."""
    return _impute_with_medians(select_features(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dataset row to the train or test split by position."""
    return with_positional_split(
        checkpoint(inputs.panel(spark, data_dir).feature_rows().select(*BAR_KEY))
    )


def impute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the latest candidate snapshot with that snapshot's medians."""
    panel = inputs.panel(spark, data_dir)
    return _impute_with_medians(panel.snapshot().select(*BAR_KEY, *panel.features))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the latest candidates to the saved model's feature columns and order, filling absent columns with 0."""
    candidates = inputs.candidates(spark, data_dir)
    return candidates.rows.select("symbol", *candidates.values())


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate's probability of outperforming the benchmark."""
    return inputs.candidates(spark, data_dir).scored().select("symbol", "probability")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each candidate will outperform the benchmark."""
    prediction = predict_label(col("probability")).alias("prediction")
    return predict_probability(spark, data_dir).select("symbol", prediction)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then score the candidates as in ``predict_probability``."""
    path = new_scratch_path(spark)
    save_model(spark, inputs.load_saved_model(spark, data_dir), path)
    candidates = Candidates.newest_of(
        inputs.panel(spark, data_dir), load_model(spark, path)
    )
    return candidates.scored().select("symbol", "probability")


def top_k_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k symbols by predicted probability."""
    return select_top_k(predict_probability(spark, data_dir))


def format_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidates and format them for display."""
    return format_picks(
        rank_all(
            inputs.candidates(spark, data_dir).scored().select(*BAR_KEY, "probability")
        )
    )


def _impute_with_medians(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    return materialized.withColumns(
        impute_medians(learn_medians(materialized, feature_columns(materialized)))
    )
