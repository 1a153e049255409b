"""Check that streaming output matches batch output despite out-of-order micro-batches and mid-batch failures."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from panelrank.operators.indicators import Indicators
from panelrank.operators.stretches import Stretch
from panelrank.queries import inputs
from panelrank.session import create_small_dataframe
from panelrank.sources.landed import LandedTables
from panelrank.sources.stored_table import StoredTable
from panelrank.streaming import feed, financials, prices
from tests.comparing import collect_tuples
from tests.market import DAYS, append_landed_rows

OUTPUT_TABLES = {
    "stream_price_upserts": "prices",
    "stream_technical_features": "indicators",
    "stream_asof_financials": "days",
    "stream_matured_labels": "labels",
    "stream_top_ranking": "picks",
    "stream_feed_counts": "counts",
}


def build_job(name, landed_tables, market_dir, job_dir):
    spark = landed_tables.spark
    bars = landed_tables.stream("daily_bars", files_per_batch=1)
    if name == "stream_asof_financials":
        return prices.build_asof_financials_job(
            bars,
            landed_tables.stream("quarterly_reports"),
            job_dir,
            inputs.HEADLINE_METRICS,
        )
    if name == "stream_matured_labels":
        return prices.build_matured_labels_job(
            bars, inputs.benchmark(spark, market_dir), job_dir
        )
    if name == "stream_top_ranking":
        reports = inputs.landed(spark, market_dir, "quarterly_reports")
        return prices.build_top_ranking_job(
            bars, reports, inputs.load_saved_model(spark, market_dir), job_dir
        )
    job_builders = {
        "prices": prices.current_prices,
        "indicators": prices.current_indicators,
        "counts": feed.feed_counts,
    }
    return job_builders[OUTPUT_TABLES[name]](bars, job_dir)


def fail_after_first_upsert(monkeypatch):
    original_upsert = StoredTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(StoredTable, "upsert", upsert_then_fail)


def test_bars_with_missing_keys_are_quarantined_once(
    spark, market, market_dir, tmp_path
):
    job = prices.current_prices(
        LandedTables(spark, market_dir).stream("daily_bars"), str(tmp_path)
    ).catch_up()
    missing_key_ids = {
        (bar["bar_id"],)
        for bar in market["daily_bars"]
        if bar["symbol"] is None or "trade_date" not in bar
    }
    assert collect_tuples(job.table("set_aside").read(), "bar_id") == sorted(
        missing_key_ids
    )


def test_correction_retracts_labels_and_rewrites_only_affected_rows(
    spark, market, tmp_path
):
    def make_bar(bar_id, day, close):
        return market["daily_bars"][0] | {
            "bar_id": bar_id,
            "symbol": "AA",
            "trade_date": day,
            "close": close,
        }

    benchmark = create_small_dataframe(
        spark,
        [("SPY", day, 1.0) for day in DAYS],
        "symbol string, trade_date date, close double",
    )
    append_landed_rows(
        tmp_path,
        "daily_bars",
        [make_bar(bar_id, day, 1.0 + bar_id) for bar_id, day in enumerate(DAYS[:40])],
    )
    bars = LandedTables(spark, str(tmp_path)).stream("daily_bars")
    labels_job = prices.build_matured_labels_job(
        bars, benchmark, str(tmp_path / "labels"), horizon=2
    ).catch_up()
    indicators_job = prices.current_indicators(
        bars, str(tmp_path / "indicators"), Indicators((2,), 2)
    ).catch_up()

    append_landed_rows(tmp_path, "daily_bars", [make_bar(99, DAYS[36], None)])
    labeled_dates = collect_tuples(
        labels_job.catch_up().table("labels").read(), "trade_date"
    )
    assert labeled_dates == [
        (day,) for day in DAYS[:38] if day not in (DAYS[34], DAYS[36])
    ]
    assert (
        spark.read.parquet(
            indicators_job.catch_up().table("indicators").data_folders()[-1]
        ).count()
        == 4
    )


def test_symbol_with_too_few_recent_rows_is_fully_recomputed(spark):
    rows = [("DAILY", day) for day in DAYS[:100]] + [
        ("HALTED", day) for day in DAYS[:50] + DAYS[96:100]
    ]
    start_dates = [(symbol, DAYS[100]) for symbol in ("DAILY", "HALTED", "NEW")]
    stale_range = Stretch(
        create_small_dataframe(spark, start_dates, "symbol string, since date")
    )
    history_df = create_small_dataframe(spark, rows, "symbol string, trade_date date")
    extended_range = stale_range.with_lookback(
        lambda date_range: date_range.of(history_df), lit(True), 5
    )
    assert collect_tuples(extended_range.starts) == [
        ("DAILY", DAYS[95]),
        ("HALTED", None),
        ("NEW", None),
    ]
    assert collect_tuples(extended_range.of(history_df).groupBy("symbol").count()) == [
        ("DAILY", 5),
        ("HALTED", 54),
    ]


def test_running_stream_removes_expired_table_versions(spark, market, tmp_path):
    for bar in market["daily_bars"][:4]:
        append_landed_rows(tmp_path, "daily_bars", [bar])
    bars = LandedTables(spark, str(tmp_path)).stream("daily_bars", files_per_batch=1)
    job = prices.current_prices(bars, str(tmp_path / "home"))
    replace(
        job,
        apply=lambda batch_df, get_table: get_table("latest").replace(batch_df),
        retained_versions=2,
    ).catch_up()
    assert (
        job.table("latest").version() == 4
        and len(list(tmp_path.glob("home/latest/v*"))) == 2
    )


def test_late_files_add_new_metrics_and_corrupt_file_is_ignored(spark, tmp_path):
    # All file contents, including the corrupt bytes, are synthetic test data.
    input_dir = tmp_path / "financials"
    input_dir.mkdir()
    (input_dir / "AA.csv").write_text("report_date,Old\n2024-03-31,1\n")
    job = financials.build_financial_cells_job(
        spark, str(input_dir), str(tmp_path / "home")
    ).catch_up()
    (input_dir / "BB.csv").write_text("New,report_date\n2,2024-03-31\n")
    (input_dir / "CC.csv").write_bytes(b'\xff\xfe\x00"report_date,\n\x80"')
    cells_df = job.catch_up().table("cells").read()
    assert collect_tuples(cells_df, "symbol", "metric", "amount") == [
        ("AA", "Old", 1),
        ("BB", "New", 2),
    ]
