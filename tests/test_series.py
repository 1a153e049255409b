"""Tests for the as-of join, indicators, labels and snapshots, checked against hand-computed values and pandas."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from panelrank.operators import snapshots
from panelrank.operators.asof import with_known_report, with_latest_report
from panelrank.operators.indicators import (
    Indicators,
    last_row_with_indicators,
    with_indicators,
)
from panelrank.operators.labels import with_outcomes
from panelrank.operators.snapshots import (
    get_latest_rows,
    get_nearest_rows,
    get_recent_bars,
)
from panelrank.operators.versions import deduplicate_bars
from panelrank.plans.panel import DatasetSettings, Panel
from panelrank.queries import inputs
from panelrank.session import create_small_dataframe, get_max_task_rows
from tests.comparing import assert_same_rows, collect_tuples

PRICE_SCHEMA = "symbol string, trade_date date, close double"


def day(offset):
    return date(2023, 12, 31) + timedelta(offset)


def series(spark, closes, symbol="AA"):
    indexed_closes = (
        closes.items() if isinstance(closes, dict) else enumerate(closes, start=1)
    )
    return create_small_dataframe(
        spark,
        [(symbol, day(offset), close) for offset, close in indexed_closes],
        PRICE_SCHEMA,
    )


def collect_by_date(df, column):
    return [row[column] for row in df.orderBy("trade_date").collect()]


def test_asof_join_uses_entire_report_starting_on_report_date(spark):
    reports = create_small_dataframe(
        spark,
        [
            ("AA", day(2), 10.0, 1.0),
            ("AA", day(4), None, 2.0),
            ("AA", None, 7.0, 7.0),
            ("BB", day(1), 8.0, 8.0),
        ],
        "symbol string, report_date date, `Rev. (Net)` double, income double",
    )
    joined_df = with_latest_report(series(spark, [1.0] * 5), reports)
    assert collect_by_date(joined_df, "Rev. (Net)") == [None, 10, 10, None, None]
    assert collect_by_date(joined_df, "income") == [None, 1, 1, 2, 2]
    assert collect_by_date(
        with_latest_report(series(spark, [1.0] * 5), reports, lag_days=1), "income"
    ) == [None, None, 1, 1, 2]


def test_report_version_applies_from_day_after_fetch_and_never_overrides_newer_quarter(
    spark,
):
    def make_version(report_id, report_day, fetch_day):
        return "AA", report_id, day(report_day), datetime(2024, 1, fetch_day, 23, 59)

    versions = create_small_dataframe(
        spark,
        [
            make_version(1, 1, 1),
            make_version(2, 1, 2),
            make_version(3, 4, 1),
            make_version(4, 1, 4),
        ],
        "symbol string, report_id bigint, report_date date, fetched_at timestamp_ntz",
    )
    assert collect_by_date(
        with_known_report(series(spark, [1.0] * 5), versions, []), "report_id"
    ) == [None, 1, 2, 3, 3]


def test_missing_close_is_forward_filled_for_returns_but_not_moving_averages(spark):
    df = with_indicators(
        series(spark, [10.0, 11.0, None, 12.0, 15.0]), Indicators((2,), 2)
    )
    assert collect_by_date(df, "return_2d") == pytest.approx(
        [None, None, 0.1, 1 / 11, 4 / 11]
    )
    assert collect_by_date(df, "ma_2d") == [None, 10.5, None, None, 13.5]
    assert collect_by_date(df, "price_ma_ratio_2d") == pytest.approx(
        [None, 11 / 10.5, None, None, 15 / 13.5]
    )
    assert collect_by_date(df, "volatility_2d") == pytest.approx(
        [None, None, 0.070711, 0.064282, 0.112494], abs=1e-6
    )


@pytest.mark.parametrize("pad_missing", [True, False])
def test_indicators_match_pandas_across_window_sizes(spark, pad_missing):
    rng = random.Random(3)
    closes = [None if i in (0, 40, 41, 150) else rng.uniform(1, 9) for i in range(260)]
    indicators = Indicators((1, 3, 5, 13, 64), 7, pad_missing)
    actual = (
        with_indicators(series(spark, closes), indicators)
        .orderBy("trade_date")
        .toPandas()
    )

    close = pd.Series(closes)
    prices = close.ffill() if pad_missing else close
    np.testing.assert_allclose(
        actual.volatility_7d, (prices / prices.shift() - 1).rolling(7).std()
    )
    for lookback in indicators.lookbacks:
        np.testing.assert_allclose(
            actual[f"return_{lookback}d"], prices / prices.shift(lookback) - 1
        )
        np.testing.assert_allclose(
            actual[f"ma_{lookback}d"], close.rolling(lookback).mean()
        )


def test_outlier_close_does_not_affect_indicators_outside_window(spark):
    last_row = (
        with_indicators(series(spark, [1e300, 1e-300, *[10.1] * 60]))
        .orderBy(desc("trade_date"))
        .first()
    )
    assert (last_row.volatility_20d, last_row.return_50d, last_row.ma_50d) == (
        0,
        0,
        pytest.approx(10.1, rel=1e-14),
    )


def test_last_row_indicators_forward_fill_from_beyond_lookback(spark):
    prices = series(spark, [4.0, *[None] * 80, 5.0])
    assert_same_rows(
        last_row_with_indicators(prices), get_latest_rows(with_indicators(prices))
    )
    assert last_row_with_indicators(prices).first().return_50d == 0.25


def test_last_row_from_recent_bars_matches_full_history(spark, any_group_size):
    def make_bars(symbol, offsets, hour, close=None):
        fetched_at = datetime(2025, 1, 1, hour)
        return [
            (symbol, day(offset), close or 2.0 + offset % 7, 1.0, fetched_at, offset)
            for offset in offsets
        ]

    rows = [
        *make_bars("LONG", range(-21_000, 300, 2), hour=1),
        *make_bars("OLD", range(-20_100, -19_700), hour=1),
        *make_bars("HALTED", [*range(60), *range(280, 300)], hour=1),
        *make_bars("SHORT", range(30), hour=1),
        *make_bars("VOIDED", range(300), hour=1),
        *make_bars("VOIDED", range(100, 295), hour=2, close=float("nan")),
    ]
    bars = create_small_dataframe(
        spark,
        rows,
        f"{PRICE_SCHEMA}, volume double, fetched_at timestamp_ntz, bar_id bigint",
    )
    recent_bars = get_recent_bars(bars, Indicators().reach + 1)
    assert_same_rows(
        last_row_with_indicators(deduplicate_bars(recent_bars)),
        get_latest_rows(with_indicators(deduplicate_bars(bars))),
    )
    assert (
        get_max_task_rows(spark) == 2
        or recent_bars.where("symbol = 'LONG'").count() < 51 + snapshots.BLOCK_DAYS
    )


def test_invalid_indicator_settings_are_rejected():
    for invalid_kwargs in (
        {"lookbacks": (0,)},
        {"lookbacks": (5, 5)},
        {"volatility_rows": 1},
    ):
        with pytest.raises(ValueError):
            Indicators(**invalid_kwargs)


def test_benchmark_is_joined_on_exact_date_and_forward_filled_over_stock_rows(spark):
    stock = series(spark, {1: 10.0, 2: 12.0, 4: 15.0, 6: 15.75, 7: 16.38})
    benchmark = series(spark, {2: 100.0, 3: 110.0, 5: 99.0, 6: 99.0}, "SPY")
    df = with_outcomes(stock, benchmark, horizon=1)
    assert collect_by_date(df, "future_return") == pytest.approx(
        [0.2, 0.25, 0.05, 0.04, None]
    )
    assert collect_by_date(df, "benchmark_return") == pytest.approx(
        [None, 0.1, 0.1, 0.1, 0.1]
    )
    assert collect_by_date(df, "label") == [0, 1, 0, 0, 0]


def test_label_is_zero_for_benchmark_tie_or_zero_close(spark):
    df = with_outcomes(
        series(spark, [0.0, 2.0, 4.0]), series(spark, [1.0, 1.0, 2.0], "SPY"), horizon=1
    )
    assert (collect_by_date(df, "future_return"), collect_by_date(df, "label")) == (
        [None, 1, None],
        [0, 0, 0],
    )


def test_nearest_row_prefers_earlier_date_on_tie(spark):
    prices = series(spark, {1: 1.0, 5: 5.0}).union(
        series(spark, {1: 1.0, 4: 4.0}, "BB")
    )
    assert collect_tuples(get_nearest_rows(prices, day(3)), "symbol", "close") == [
        ("AA", 1),
        ("BB", 4),
    ]


def test_future_prices_do_not_leak_into_features(spark, market_dir):
    panel = inputs.panel(spark, market_dir)
    cutoff = date(2025, 2, 14)
    assert_same_rows(
        panel.until(cutoff).feature_rows(),
        panel.feature_rows().where(col("trade_date") <= cutoff),
    )


def test_drop_unknown_excludes_rows_with_null_outcomes(spark, market_dir):
    bars, reports = (
        inputs.landed(spark, market_dir, name)
        for name in ("daily_bars", "quarterly_reports")
    )
    benchmark = inputs.benchmark(spark, market_dir)
    dataset = Panel.from_landed(
        bars, reports, DatasetSettings(drop_unknown=True)
    ).dataset(benchmark)
    labelled_df = Panel.from_landed(bars, reports).labelled_rows(benchmark)
    expected_df = labelled_df.dropna(subset=["future_return", "benchmark_return"])
    assert_same_rows(dataset, expected_df.select(*dataset.columns))


def test_indicator_window_input_includes_each_report_only_on_first_effective_day(
    spark, monkeypatch
):
    input_dfs = []
    monkeypatch.setattr(
        "panelrank.plans.panel.with_indicators",
        lambda df, indicators: input_dfs.append(df) or with_indicators(df, indicators),
    )
    report_rows = [
        ("AA", day(offset), income)
        for offset, income in {2: 1.0, 5: 2.0, 6: 3.0, 9: None, 30: 5.0}.items()
    ]
    reports = create_small_dataframe(
        spark, report_rows, "symbol string, report_date date, income double"
    )
    prices = series(spark, dict.fromkeys([1, 2, 3, 4, 7, 8, 9, 10], 1.0)).withColumn(
        "volume", lit(1.0)
    )
    labelled_df = Panel(prices, reports, reports, ["income"], ()).labelled_rows(
        series(spark, [1.0] * 10, "SPY")
    )
    assert collect_by_date(labelled_df, "income") == [None, 1, 1, 1, 3, 3, None, None]
    report_dates = [
        report and report.report_date
        for report in collect_by_date(input_dfs[0], "_report")
    ]
    assert report_dates == [None, day(2), None, None, day(6), None, day(9), None]
