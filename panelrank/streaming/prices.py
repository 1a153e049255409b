"""Streaming jobs that maintain tables derived from incoming price bars.

Each job maintains its own ``prices`` table under ``home``. A micro-batch recomputes only the affected date range of
each series, using the same operators as the batch jobs, and writes only the rows that may have changed.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from panelrank.defaults import HORIZON, LIST_LENGTH
from panelrank.operators.asof import select_report_columns, with_latest_report
from panelrank.operators.cleaning import (
    distinct_symbols,
    exclude_benchmark,
    stack_by_name,
)
from panelrank.operators.indicators import (
    Indicators,
    last_row_with_indicators,
    with_indicators,
)
from panelrank.operators.labels import (
    OUTCOME_COLUMNS,
    outcome_is_known,
    with_benchmark_returns,
    with_outcomes,
)
from panelrank.operators.stretches import Stretch
from panelrank.operators.trees import TreeModel
from panelrank.operators.versions import (
    BAR_KEY,
    REPORT_KEY,
    REPORT_VERSION,
    deduplicate_reports,
)
from panelrank.plans.panel import DatasetSettings, Panel
from panelrank.plans.ranking import Candidates, listed
from panelrank.session import materialize
from panelrank.sources.stored_table import StoredTable
from panelrank.streaming.job import StreamingJob, TableFactory
from panelrank.streaming.revisions import (
    get_outdated_range,
    stored_series,
    upsert_bars,
    upsert_versions,
)


def current_prices(bars: DataFrame, home: str) -> StreamingJob:
    """Maintain the latest version of each bar in ``prices``. Quarantine bars with no symbol or date in ``set_aside``."""

    def process_batch(batch_df: DataFrame, get_table: TableFactory) -> None:
        upsert_bars(get_table("prices"), batch_df)
        null_key_df = batch_df.filter(
            col("symbol").isNull() | col("trade_date").isNull()
        )
        get_table("set_aside").upsert(null_key_df.distinct(), ["bar_id"])

    return StreamingJob(bars, home, process_batch)


def current_indicators(
    bars: DataFrame, home: str, indicators: Indicators = Indicators()
) -> StreamingJob:
    """Maintain ``indicators``. A late or corrected bar also updates later rows whose lookback window includes it."""

    def process_batch(batch_df: DataFrame, get_table: TableFactory) -> None:
        prices = upsert_bars(get_table("prices"), batch_df)
        indicators_table = get_table("indicators")
        outdated_range = get_outdated_range(batch_df, indicators_table)
        indicators_df = with_indicators(
            _read_prices_with_lookback(prices, outdated_range, indicators).drop(
                "volume"
            ),
            indicators,
        )
        indicators_table.upsert(outdated_range.of(indicators_df), BAR_KEY)

    return StreamingJob(bars, home, process_batch)


def build_matured_labels_job(
    bars: DataFrame, benchmark: DataFrame, home: str, horizon: int = HORIZON
) -> StreamingJob:
    """Upsert a row into ``labels`` once its outcome is known, and delete it if a correction makes the outcome unknown."""
    has_benchmark_return = col(f"benchmark_{horizon}").isNotNull()

    def read_with_benchmark(prices: StoredTable, date_range: Stretch) -> DataFrame:
        return with_benchmark_returns(
            stored_series(prices, date_range), benchmark, [horizon]
        )

    def process_batch(batch_df: DataFrame, get_table: TableFactory) -> None:
        prices = upsert_bars(get_table("prices"), batch_df)
        labels_table = get_table("labels")
        outdated_range = get_outdated_range(batch_df, labels_table)
        input_range = outdated_range.with_lookback(
            partial(read_with_benchmark, prices),
            has_benchmark_return,
            1,
            beyond_rows=horizon,
        )
        outcomes_df = with_outcomes(
            stored_series(prices, input_range), benchmark, horizon
        ).select(*BAR_KEY, *OUTCOME_COLUMNS)
        labels_table.upsert(
            outdated_range.of(outcomes_df, "outcome_date"),
            BAR_KEY,
            withdraw=~outcome_is_known(),
        )

    return StreamingJob(exclude_benchmark(bars), home, process_batch)


def build_asof_financials_job(
    bars: DataFrame, reports: DataFrame, home: str, metrics: Sequence[str]
) -> StreamingJob:
    """Maintain ``days``, an as-of join of each trading day to its latest report, from streams of bars and reports.

    The two streams are unioned, so a single checkpoint covers both and their micro-batches cannot race.
    """
    value_cols = (*metrics, "sector")
    is_bar = col("bar_id").isNotNull()

    def process_batch(batch_df: DataFrame, get_table: TableFactory) -> None:
        prices = upsert_bars(get_table("prices"), batch_df.filter(is_bar))
        reports_table = get_table("reports")
        report_updates_df = deduplicate_reports(
            batch_df.filter(~is_bar), (*REPORT_VERSION, *value_cols)
        )
        upsert_versions(reports_table, report_updates_df, "report_date", REPORT_VERSION)

        days_table = get_table("days")
        outdated_range = get_outdated_range(
            batch_df.withColumn("day", coalesce("trade_date", "report_date")),
            days_table,
            "day",
        )
        joined_df = with_latest_report(
            stored_series(prices, outdated_range),
            reports_table.read(only=outdated_range.of_its_symbols),
        )
        days_table.upsert(select_report_columns(joined_df, value_cols), BAR_KEY)

    return StreamingJob(
        stack_by_name(bars, reports.select(*REPORT_KEY, *REPORT_VERSION, *value_cols)),
        home,
        process_batch,
    )


def build_top_ranking_job(
    bars: DataFrame,
    reports: DataFrame,
    model: TreeModel,
    home: str,
    top_n: int = LIST_LENGTH,
    settings: DatasetSettings = DatasetSettings(),
) -> StreamingJob:
    """Overwrite ``picks`` with the top-ranked stocks after every micro-batch.

    The ``newest`` table holds each symbol's latest row, so the ranking covers all stocks without rereading their
    histories. Reports are deduplicated to their latest versions only once, when the job is built.
    """
    base_panel = Panel.from_series(bars, reports, settings).with_metrics_among(
        model.features
    )
    panel = replace(
        base_panel,
        reports=materialize(base_panel.reports),
        covered=materialize(distinct_symbols(base_panel.covered)),
    )

    def process_batch(batch_df: DataFrame, get_table: TableFactory) -> None:
        prices = upsert_bars(get_table("prices"), batch_df)
        latest_table = get_table("newest")
        history_df = _read_prices_with_lookback(
            prices, get_outdated_range(batch_df, latest_table), settings.indicators
        )
        latest_table.upsert(
            last_row_with_indicators(history_df, settings.indicators), ["symbol"]
        )
        candidates = Candidates.among(
            panel.snapshot_of(latest_table.read()), panel.features, model
        )
        get_table("picks").replace(listed(candidates, top_n))

    return StreamingJob(exclude_benchmark(bars), home, process_batch)


def _read_prices_with_lookback(
    prices: StoredTable, outdated_range: Stretch, indicators: Indicators
) -> DataFrame:
    read_range = partial(stored_series, prices)
    return read_range(
        outdated_range.with_lookback(
            read_range, col("close").isNotNull(), indicators.reach
        )
    )
