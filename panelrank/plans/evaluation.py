"""Evaluate a saved model on the full history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, expr

from panelrank.functions.dates import trade_year
from panelrank.functions.names import column
from panelrank.operators.features import impute_medians, learn_medians
from panelrank.operators.labels import excess_return, outcome_is_known
from panelrank.operators.ordering import max_group_size, with_row_number
from panelrank.operators.splits import with_positional_split
from panelrank.operators.trees import TreeModel, predict_label
from panelrank.plans.panel import Panel
from panelrank.plans.ranking import ranking_order
from panelrank.session import at_once, materialize

PASSTHROUGH_COLUMNS = (
    "symbol",
    "trade_date",
    "sector",
    "future_return",
    "benchmark_return",
    "label",
)


def score_history(
    panel: Panel, benchmark: DataFrame, model: TreeModel, with_split: bool = True
) -> DataFrame:
    """Return each dataset row's outcome, ``probability``, ``prediction`` and, optionally, positional ``split``.

    Missing values are imputed with exact medians over the whole dataset. Scoring stays lazy, so rows filtered out of
    the result are never scored.
    """
    features = [name for name in panel.features if name in model.features]
    labelled = panel.with_metrics_among(features).labelled_rows(benchmark)
    df = materialize(labelled.select(*PASSTHROUGH_COLUMNS, *map(column, features)))
    split_df, medians = at_once(
        df.sparkSession,
        lambda: with_positional_split(df) if with_split else df,
        lambda: learn_medians(df, features),
    )
    scored = split_df.withColumn(
        "probability", model.probability(impute_medians(medians))
    )
    return scored.drop(*features).withColumn(
        "prediction", predict_label(col("probability"))
    )


def score_known_outcomes(
    panel: Panel, benchmark: DataFrame, model: TreeModel
) -> DataFrame:
    """Return the ``score_history`` rows with a known outcome, so unknown outcomes are not counted as negatives."""
    return score_history(panel, benchmark, model, with_split=False).filter(
        outcome_is_known()
    )


def compute_decile_returns(scored: DataFrame) -> DataFrame:
    """Rank each day's stocks into deciles, highest probability first, and average the outcomes by year and decile."""
    df = materialize(scored.select(*PASSTHROUGH_COLUMNS, "probability").drop("sector"))
    ranked = with_row_number(
        df,
        ["trade_date"],
        ranking_order(),
        "position",
        max_group_size(df, ["trade_date"]),
    )
    # Small enough to broadcast: one row per trading date.
    daily_counts = broadcast(df.groupBy("trade_date").agg(count("*").alias("day_size")))
    decile = (expr("10 * (position - 1) div day_size") + 1).cast("int").alias("decile")
    return (
        ranked.join(daily_counts, "trade_date")
        .groupBy(trade_year(), decile)
        .agg(
            count("*").alias("row_count"),
            avg("label").alias("hit_rate"),
            avg("future_return").alias("mean_return"),
            avg(excess_return()).alias("mean_excess_return"),
        )
    )
