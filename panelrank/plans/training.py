"""Train the classifier, evaluate it on held-out rows and save it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelrank.defaults import LIST_LENGTH, MAX_MISSING_RATIO, TRAIN_SHARE
from panelrank.functions.names import column
from panelrank.operators.boosting import Boosting, Fit, fit_classifier
from panelrank.operators.features import (
    Medians,
    feature_columns,
    impute_medians,
    learn_medians,
)
from panelrank.operators.labels import outcome_is_known
from panelrank.operators.metrics import classification_report, evaluate
from panelrank.operators.splits import (
    TEST,
    TRAIN,
    in_split,
    with_chronological_split,
    with_positional_split,
)
from panelrank.operators.trees import TreeModel, predict_label
from panelrank.plans.panel import Panel
from panelrank.plans.ranking import rank_all, format_picks
from panelrank.reporting import log, report, get_report_table, store_report
from panelrank.session import at_once, create_small_dataframe, materialize
from panelrank.sources.model_store import load_model, save_model
from panelrank.sources.stored_table import StoredTable

# Number of top features flagged in the importance ranking.
NUM_TOP_FEATURES = 20


@dataclass(frozen=True)
class TrainingSettings:
    """Preprocessing and boosting settings. If ``exact_medians`` is false, medians are approximated in one pass."""

    boosting: Boosting = Boosting()
    train_share: float = TRAIN_SHARE
    max_missing_ratio: float = MAX_MISSING_RATIO
    exact_medians: bool = True


@dataclass(frozen=True)
class TrainingMatrix:
    """A positionally split dataset, with full-dataset medians for the features within the missing-ratio limit."""

    rows: DataFrame
    features: Sequence[str]
    medians: Medians

    @classmethod
    def of(
        cls, dataset_df: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> "TrainingMatrix":
        """Build a training matrix from a stored or checkpointed dataset."""
        features = feature_columns(dataset_df)
        split_df, medians = at_once(
            dataset_df.sparkSession,
            lambda: with_positional_split(dataset_df, settings.train_share),
            lambda: compute_imputation_values(dataset_df, features, settings),
        )
        log.info(
            "Kept %d of %d features: %s",
            len(medians),
            len(features),
            ", ".join(medians),
        )
        return cls(split_df, features, medians)

    @property
    def kept_features(self) -> list[str]:
        """The features retained after pruning, in order."""
        return list(self.medians)

    def all_rows(self) -> DataFrame:
        """Return all rows and columns, with retained features imputed and pruned features set to null."""
        return self.rows.withColumns(
            dict.fromkeys(self.features, lit(None).cast("double"))
            | impute_medians(self.medians)
        )

    def part(self, split: str) -> DataFrame:
        """Return the 'train' or 'test' split with only the retained features."""
        split_df = self.all_rows().filter(in_split(split))
        return split_df.select(
            "symbol", "trade_date", "label", *map(column, self.kept_features)
        )

    def fit(self, boosting: Boosting = Boosting()) -> Fit:
        """Fit the classifier on the 'train' split without scoring any rows."""
        return fit_classifier(self.part(TRAIN), self.medians, boosting)


@dataclass(frozen=True)
class TrainingRun:
    """The model reloaded from storage, its predictions for all rows and its ranked feature importances.

    The test metrics and feature importances are also saved as reports alongside the model.
    """

    model: TreeModel
    predictions: DataFrame
    importances: DataFrame


def compute_imputation_values(
    df: DataFrame, features: Sequence[str], settings: TrainingSettings
) -> Medians:
    """Compute medians for the features whose missing ratio in ``df`` is within the configured limit."""
    return learn_medians(
        df, features, settings.exact_medians, settings.max_missing_ratio
    )


def fit_pipeline(
    train_df: DataFrame, features: Sequence[str], settings: TrainingSettings
) -> Fit:
    """Prune sparse features, impute nulls and fit the classifier, using only ``train_df``."""
    return fit_classifier(
        train_df,
        compute_imputation_values(train_df, features, settings),
        settings.boosting,
    )


def materialize_known_outcomes(
    panel: Panel, benchmark_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Materialize the rows with a known outcome, with their label and ``columns`` (default: sector and features)."""
    columns = ["sector", *panel.features] if columns is None else columns
    known_outcomes_df = (
        panel.with_metrics_among(columns)
        .labelled_rows(benchmark_df)
        .filter(outcome_is_known())
    )
    return materialize(
        known_outcomes_df.select(
            "symbol", "trade_date", "outcome_date", "label", *map(column, columns)
        )
    )


def split_known_outcomes(
    panel: Panel,
    benchmark_df: DataFrame,
    train_share: float = TRAIN_SHARE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Split the output of ``materialize_known_outcomes`` chronologically into train, gap and test periods."""
    return with_chronological_split(
        materialize_known_outcomes(panel, benchmark_df, columns), train_share
    )


def train_evaluate(
    dataset_df: DataFrame,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Train on the first rows of a stored dataset, ordered by symbol and date, and evaluate on the rest.

    The held-out rows cover other symbols in the same years and leak into feature pruning and the imputation medians.
    Use ``train_chronological`` for a stricter evaluation.
    """
    matrix = TrainingMatrix.of(dataset_df, settings)
    return _evaluate_fit(matrix.fit(settings.boosting), matrix.rows, model_path)


def train_chronological(
    panel: Panel,
    benchmark_df: DataFrame,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Train and evaluate on a chronological split of the known outcomes, with no leakage from test rows."""
    split_df = split_known_outcomes(panel, benchmark_df, settings.train_share)
    fit = fit_pipeline(split_df.filter(in_split(TRAIN)), panel.features, settings)
    return _evaluate_fit(
        fit, split_df.filter(in_split(TRAIN) | in_split(TEST)), model_path
    )


def retrain_rank_as_of(
    panel: Panel,
    benchmark_df: DataFrame,
    cutoff: date,
    model_path: str,
    picks_table: StoredTable,
    settings: TrainingSettings = TrainingSettings(),
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Retrain on data dated up to ``cutoff``, rank every stock as of that date and publish the top picks."""
    spark = benchmark_df.sparkSession
    as_of_panel = panel.until(cutoff)
    train_df = materialize_known_outcomes(
        as_of_panel, benchmark_df.filter(col("trade_date") <= cutoff), panel.features
    )
    model = fit_pipeline(train_df, panel.features, settings).model.noting(
        cutoff=cutoff.isoformat()
    )
    save_model(spark, model, model_path)

    train_row_count = lit(model.notes["train_rows"]).cast("long").alias("train_rows")
    scored_df = (
        as_of_panel.with_metrics_among(model.features)
        .snapshot()
        .withColumn("probability", model.probability())
    )
    ranked_df = rank_all(
        scored_df.select("symbol", "trade_date", train_row_count, "probability"), top_k
    )
    publish_picks(ranked_df, picks_table, f"Top {top_k} as of {cutoff}", top_k)
    return ranked_df


def publish_picks(
    ranked_df: DataFrame, picks_table: StoredTable, title: str, top_k: int
) -> None:
    """Overwrite ``picks_table`` with the ``top_k`` picked rows of a full ranking and report them all."""
    picks_table.replace(
        ranked_df.filter("picked").select("rank", "symbol", "trade_date", "probability")
    )
    report(title, format_picks(picks_table.read()), top_k)


def rank_feature_importances(fit: Fit, train_df: DataFrame) -> DataFrame:
    """Rank the features of a model fitted on ``train_df`` by descending importance, breaking ties by name."""
    return _build_importance_df(train_df.sparkSession, fit.importances(train_df))


def _build_importance_df(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    sorted_importances = sorted(
        importances.items(), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (name, importance, rank, rank <= NUM_TOP_FEATURES)
        for rank, (name, importance) in enumerate(sorted_importances, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"feature string, importance double, rank int, in_top_{NUM_TOP_FEATURES} boolean",
    )


def _evaluate_fit(fit: Fit, split_df: DataFrame, model_path: str) -> TrainingRun:
    spark = split_df.sparkSession
    save_model(spark, fit.model, model_path)
    model = load_model(spark, model_path)
    if model != fit.model:
        raise RuntimeError(
            f"The model saved to {model_path} does not load as the one that was fitted"
        )
    log.info("Model with %d features saved to %s", len(model.features), model_path)

    scored_df, losses = model.scores_and_losses(
        split_df, ["symbol", "trade_date", "split", "label"], in_split(TRAIN)
    )
    importances_df = _build_importance_df(spark, fit.importances_from(losses))
    reports = {
        "splits": ("Rows and ROC AUC", evaluate(scored_df, ["split"])),
        "classification": (
            "Classification of the test rows",
            classification_report(scored_df.filter(in_split(TEST))),
        ),
        "importances": (
            "Most important features",
            importances_df.select("rank", "feature", "importance"),
        ),
    }
    for name, (title, report_df) in reports.items():
        store_report(title, report_df, get_report_table(spark, model_path, name))
    return TrainingRun(
        model,
        scored_df.withColumn("prediction", predict_label(col("probability"))),
        importances_df,
    )
