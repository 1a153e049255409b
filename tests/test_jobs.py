"""Tests for the stored output of the ingestion and dataset jobs, including reruns."""

import logging
from datetime import datetime, time

import pytest
from pyspark.sql.functions import col, lit, next_day
from panelrank.operators.indicators import Indicators
from panelrank.plans import quality
from panelrank.plans.incremental import DatasetInputs, update_dataset
from panelrank.plans.panel import DatasetSettings, Panel
from panelrank.queries import inputs
from panelrank.queries.folders import read_financial_files
from panelrank.reporting import log
from panelrank.sources.landed import LandedTables
from tests.comparing import assert_same_rows, collect_tuples
from tests.market import DAYS, QUARTERS, write_market


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def write_gap_free_market(folder, market, symbols, report_symbols, days):
    """Write landed tables with one bar per day for every symbol and the benchmark, fetched the same evening."""

    def make_bars(bar_symbols):
        keys = enumerate((day, symbol) for day in days for symbol in bar_symbols)
        fetch_times = {day: datetime.combine(day, time(23)) for day in days}
        return [
            {
                "bar_id": i,
                "symbol": symbol,
                "trade_date": day,
                "close": 5.0 + i % 11,
                "fetched_at": fetch_times[day],
            }
            for i, (day, symbol) in keys
        ]

    report = market["quarterly_reports"][0] | {
        "report_date": QUARTERS[0],
        "fetched_at": datetime(2024, 1, 1),
    }
    tables = {"daily_bars": make_bars(symbols), "benchmark_bars": make_bars([None])}
    return write_market(
        folder,
        tables
        | {
            "quarterly_reports": [
                report | {"symbol": symbol} for symbol in report_symbols
            ]
        },
    )


def test_every_bar_is_either_accepted_or_quarantined(spark, market, market_dir):
    accepted = inputs.create_scratch_table(spark)
    quarantine = inputs.create_scratch_table(spark)
    quality.validate_bars(
        *inputs.load_price_inputs(spark, market_dir), accepted, quarantine
    )
    written_ids = collect_tuples(
        accepted.read().select("bar_id").union(quarantine.read().select("bar_id"))
    )
    assert written_ids == sorted({(bar["bar_id"],) for bar in market["daily_bars"]})


@pytest.mark.parametrize("drop_unknown", [False, True])
def test_incremental_updates_match_full_build(spark, market_dir, drop_unknown):
    landed = DatasetInputs.read(LandedTables(spark, market_dir))
    table = inputs.create_scratch_table(spark)
    settings = DatasetSettings(
        horizon=10, report_lag_days=30, drop_unknown=drop_unknown
    )
    for cutoff in (datetime(2025, 6, 1), datetime(2026, 1, 29)):
        update_dataset(landed.fetched_before(cutoff), table, settings)
    expected_df = Panel.from_landed(landed.bars, landed.reports, settings).dataset(
        inputs.benchmark(spark, market_dir)
    )
    assert_same_rows(update_dataset(landed, table, settings), expected_df)
    update_dataset(landed, table, settings)
    assert table.version() == 3


def test_late_arriving_bar_rewrites_only_affected_rows(spark, market_dir):
    landed = DatasetInputs.read(LandedTables(spark, market_dir))
    table = inputs.create_scratch_table(spark)
    update_dataset(landed, table)
    template_bar = landed.bars.filter(
        (col("symbol") == "AA") & (col("trade_date") == DAYS[-8])
    ).limit(1)
    late_bar = template_bar.withColumns(
        {"bar_id": lit(10**12), "trade_date": next_day("trade_date", "Sun")}
    )
    bars = landed.bars.union(late_bar)

    updated_df = update_dataset(
        DatasetInputs(bars, landed.reports, landed.benchmark_bars), table
    )
    assert_same_rows(
        updated_df,
        Panel.from_landed(bars, landed.reports).dataset(
            inputs.benchmark(spark, market_dir)
        ),
    )
    assert 126 < spark.read.parquet(table.data_folders()[-1]).count() < 126 + 10


def test_daily_update_recomputes_only_horizon_and_lookback(
    spark, market, tmp_path, monkeypatch
):
    folder = write_gap_free_market(tmp_path, market, ["AA", "BB"], ["AA", "BB"], DAYS)
    table = inputs.create_scratch_table(spark)
    landed = DatasetInputs.read(LandedTables(spark, folder))
    settings = DatasetSettings(Indicators((5,), 5), horizon=20)
    update_dataset(
        landed.fetched_before(datetime.combine(DAYS[-1], time())), table, settings
    )
    expected_df = Panel.from_landed(landed.bars, landed.reports, settings).dataset(
        inputs.benchmark(spark, folder)
    )

    recomputed_counts = []
    original_labelled_rows = Panel.labelled_rows

    def labelled_rows_spy(panel, benchmark):
        recomputed_counts.extend(collect_tuples(panel.prices.groupBy("symbol").count()))
        return original_labelled_rows(panel, benchmark)

    monkeypatch.setattr(Panel, "labelled_rows", labelled_rows_spy)
    assert_same_rows(update_dataset(landed, table, settings), expected_df)
    assert recomputed_counts == [(symbol, 1 + 20 + 5) for symbol in ("AA", "BB")]
