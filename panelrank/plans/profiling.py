"""Profile the dataset before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    to_date,
    try_divide,
)

from panelrank.functions.dates import trade_month, trade_year
from panelrank.functions.names import column
from panelrank.operators.asof import report_age_days, with_latest_report
from panelrank.operators.cleaning import filter_by_symbols
from panelrank.operators.distributions import (
    daily_rank_correlations,
    distribution_drift,
)
from panelrank.operators.labels import outcome_is_known
from panelrank.operators.reports import is_stub
from panelrank.operators.versions import REPORT_KEY
from panelrank.plans.panel import Panel
from panelrank.plans.training import split_known_outcomes
from panelrank.session import checkpoint


def compute_label_balance(panel: Panel, benchmark: DataFrame) -> DataFrame:
    """Compute class balance by year and sector, including how many negatives are actually unknown outcomes."""
    counts = (
        panel.with_metrics_among(())
        .labelled_rows(benchmark)
        .groupBy(trade_year(), "sector")
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.sum("label").alias("positives"),
            count_if(~outcome_is_known()).alias("unknown_count"),
        )
    )
    return counts.withColumns(
        {
            "positive_rate": col("positives") / col("row_count"),
            "known_positive_rate": try_divide(
                "positives", col("row_count") - col("unknown_count")
            ),
        }
    )


def compute_report_coverage(panel: Panel, landed_reports: DataFrame) -> DataFrame:
    """Count the dataset rows with a report per month, and how many of them use a stub or not-yet-published report.

    A report's publication date is the date its first version was fetched.
    """
    publication_dates = landed_reports.groupBy(*REPORT_KEY).agg(
        to_date(F.min("fetched_at")).alias("published_on")
    )
    reports = panel.reports.select(*REPORT_KEY, is_stub(panel.metrics).alias("is_stub"))
    joined = with_latest_report(
        panel.prices.select("symbol", "trade_date"),
        reports.join(publication_dates, list(REPORT_KEY)),
    )
    return (
        filter_by_symbols(joined, panel.covered)
        .groupBy(trade_month())
        .agg(
            count("*").alias("row_count"),
            count("report_date").alias("with_report"),
            count_if("is_stub").alias("stub_rows"),
            count_if(col("trade_date") <= col("published_on")).alias("early_rows"),
            avg(report_age_days()).alias("mean_age_days"),
            F.max(report_age_days()).alias("max_age_days"),
        )
    )


def compute_outcome_correlations(panel: Panel) -> DataFrame:
    """Compute each feature's mean daily rank correlation with the forward return, by year."""
    df = checkpoint(
        panel.rows_with_returns().select(
            "trade_date", "future_return", *map(column, panel.features)
        )
    )
    return (
        daily_rank_correlations(df, panel.features, "future_return")
        .groupBy("feature", trade_year())
        .agg(
            count("*").alias("date_count"),
            F.sum("pair_count").alias("pair_count"),
            avg("correlation").alias("mean_correlation"),
        )
    )


def compute_feature_drift(panel: Panel, benchmark: DataFrame) -> DataFrame:
    """Measure each feature's distribution drift between the training and test periods."""
    return distribution_drift(split_known_outcomes(panel, benchmark), panel.features)
