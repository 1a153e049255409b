"""What the picks went on to return: a year ago, and at the end of every month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lag,
    when,
)

from panelrank.defaults import LIST_LENGTH
from panelrank.functions.names import column
from panelrank.functions.series import along_series
from panelrank.operators.features import fill_within_groups
from panelrank.operators.labels import excess_return, outcome_is_known, with_outcomes
from panelrank.operators.snapshots import month_end_rows, require_close
from panelrank.operators.trees import TreeModel
from panelrank.plans.panel import Panel
from panelrank.plans.ranking import Candidates, listed, top_list
from panelrank.session import checkpoint


def month_end_snapshots(rows: DataFrame) -> DataFrame:
    """Each stock's last row of every month, unless that row has no close."""
    return require_close(month_end_rows(rows))


def pick_outcomes(
    panel: Panel,
    benchmark: DataFrame,
    model: TreeModel,
    cutoff: date,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """The list as of ``cutoff``, with what each pick and the benchmark returned over the horizon, where known."""
    picks = checkpoint(
        listed(
            Candidates.newest_of(panel.until(cutoff), model),
            length,
            f"Top picks as of {cutoff}",
        )
    )
    # The list holds at most ``length`` rows, and only their series need outcomes.
    picked_prices = panel.prices.join(broadcast(picks), "symbol", "left_semi")
    outcomes = with_outcomes(picked_prices, benchmark, panel.settings.horizon)
    return outcomes.join(broadcast(picks), ["symbol", "trade_date"]).select(
        "rank",
        "symbol",
        "trade_date",
        "probability",
        "future_return",
        "benchmark_return",
        excess_return().alias("excess_return"),
        (col("future_return") > col("benchmark_return")).alias("beat_benchmark"),
    )


def monthly_rankings(
    panel: Panel, model: TreeModel, length: int = LIST_LENGTH
) -> DataFrame:
    """The list at the end of every month, with gaps filled from that month's candidates only."""
    panel = panel.with_metrics_among(model.features)
    picks = _monthly_picks(
        checkpoint(month_end_snapshots(panel.feature_rows())), panel, model, length
    )
    return picks.select("trade_month", "rank", "symbol", "trade_date", "probability")


def monthly_performance(
    panel: Panel, benchmark: DataFrame, model: TreeModel, length: int = LIST_LENGTH
) -> DataFrame:
    """Per month the list's turnover, hit rate and excess return, beside the hit rate of all candidates.

    Rates and returns are over the rows whose outcome is known. A pick is new unless it was picked the month before.
    """
    panel = panel.with_metrics_among(model.features)
    snapshots = checkpoint(month_end_snapshots(panel.labelled_rows(benchmark)))
    known_label = when(outcome_is_known(), col("label"))
    field = snapshots.groupBy("trade_month").agg(
        count("*").alias("candidates"), avg(known_label).alias("base_rate")
    )

    held_over = (
        lag("trade_month")
        .over(along_series("trade_month"))
        .eqNullSafe(add_months("trade_month", -1))
    )
    lists = (
        _monthly_picks(snapshots, panel, model, length)
        .withColumn("held_over", held_over)
        .groupBy("trade_month")
        .agg(
            count("*").alias("picks"),
            count_if(~col("held_over")).alias("new_picks"),
            count(known_label).alias("known_picks"),
            avg(known_label).alias("hit_rate"),
            avg(excess_return()).alias("mean_excess_return"),
        )
    )
    return lists.join(field, "trade_month").select(
        "trade_month", "candidates", *lists.columns[1:], "base_rate"
    )


def _monthly_picks(
    snapshots: DataFrame, panel: Panel, model: TreeModel, length: int
) -> DataFrame:
    used = [name for name in panel.features if name in model.features]
    probability = model.probability({name: column(name) for name in used})
    scored = fill_within_groups(snapshots, used, ["trade_month"]).withColumn(
        "probability", probability
    )
    return top_list(scored, length, ["trade_month"])
