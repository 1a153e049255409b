"""Tests for the structure of physical plans with automatic broadcast joins disabled."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from panelrank.functions.dates import cutoff_date
from panelrank.operators.ordering import top_n_per_group
from panelrank.queries import inputs
from panelrank.sources.landed import LandedTables
from panelrank.sources.stored_table import StoredTable
from panelrank.streaming import feed
from panelrank.streaming.prices import current_indicators, build_asof_financials_job
from panelrank.streaming.revisions import get_outdated_range, stored_series, upsert_bars
from tests.market import DAYS, append_landed_rows


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield capture_plan
    for name in settings:
        spark.conf.unset(name)


def get_operators_above_scans(source, plan):
    """Yield the operator path from each scan of ``source`` up to the root of the plan."""
    lines = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    for scan_index in (
        index for index, (_, text) in enumerate(lines) if source in text
    ):
        path = [lines[scan_index]]
        for depth, text in reversed(lines[:scan_index]):
            if depth < path[-1][0]:
                path.append((depth, text))
        yield "\n".join(text for _, text in path)


def get_operators_above_bars_scan(plan):
    return next(get_operators_above_scans("daily_bars.parquet", plan))


def test_dataset_deduplicates_then_shuffles_and_sorts_by_symbol_once(
    spark, market_dir, plan_of
):
    path = get_operators_above_bars_scan(
        plan_of(
            inputs.panel(spark, market_dir).dataset(inputs.benchmark(spark, market_dir))
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", path) == [
        "trade_date, symbol",
        "symbol",
    ]
    assert path.index("partial_max") < path.index("Exchange")
    assert path.rsplit("Exchange", 1)[1].count("\nSort ") == 1


def test_cutoff_is_pushed_down_and_unused_columns_are_pruned(
    spark, market_dir, plan_of
):
    panel = (
        inputs.panel(spark, market_dir)
        .until(cutoff_date(inputs.TODAY))
        .with_metrics_among(["net_income"])
    )
    plan = plan_of(panel.snapshot())
    assert "LessThanOrEqual(trade_date,2025-01-28)" in plan
    assert "open:double" not in plan and "gross_profit:double" not in plan


def test_snapshot_drops_old_bars_before_first_shuffle(spark, market_dir, plan_of):
    path = get_operators_above_bars_scan(
        plan_of(inputs.panel(spark, market_dir).snapshot())
    )
    assert path.index("BroadcastHashJoin") < path.index("Exchange")


def test_late_batch_pushes_start_date_down_to_stored_price_scans(
    spark, market_dir, plan_of
):
    bars = inputs.landed(spark, market_dir, "daily_bars")
    early_bars = bars.filter("trade_date < '2026-01-05'")
    late_bars = bars.filter("trade_date >= '2026-01-05'")
    prices = upsert_bars(
        upsert_bars(inputs.create_scratch_table(spark), early_bars), late_bars
    )
    scans = re.findall(
        r"FileScan.*",
        plan_of(stored_series(prices, get_outdated_range(late_bars, prices))),
    )
    assert scans and all(
        "GreaterThanOrEqual(trade_date,2026-01-05)" in scan for scan in scans
    )


@pytest.mark.parametrize(
    ("written", "read", "pruned_by"),
    [
        (
            "indicators",
            "prices",
            r"PushedFilters: .*Or\(GreaterThanOrEqual\(trade_date,2025-1.*symbol,NEW",
        ),
        ("days", "reports", r"BroadcastHashJoin \[symbol\].*LeftSemi"),
        ("counts", "blocks", r"GreaterThanOrEqual\(fetch_day,2027-01-01"),
    ],
)
def test_batch_with_new_symbol_reads_only_affected_rows(
    spark, market, tmp_path, plan_of, monkeypatch, written, read, pruned_by
):
    for table in ("daily_bars", "quarterly_reports"):
        append_landed_rows(tmp_path, table, market[table])
    bars, reports = map(
        LandedTables(spark, str(tmp_path)).stream, ("daily_bars", "quarterly_reports")
    )
    job_dir = str(tmp_path / "home")
    plans = {}
    original_upsert = StoredTable.upsert
    job = {
        "indicators": current_indicators(bars, job_dir),
        "days": build_asof_financials_job(bars, reports, job_dir, ["net_income"]),
        "counts": feed.feed_counts(bars, job_dir),
    }[written].catch_up()

    def upsert_spy(table, df, *args):
        plans[table.folder] = plan_of(df)
        original_upsert(table, df, *args)

    bar = {"trade_date": DAYS[-1], "close": 1.0, "fetched_at": datetime(2027, 1, 1, 12)}
    append_landed_rows(
        tmp_path,
        "daily_bars",
        [
            bar | {"bar_id": 10**6, "symbol": "AA"},
            bar | {"bar_id": 10**7, "symbol": "NEW"},
        ],
    )
    monkeypatch.setattr(StoredTable, "upsert", upsert_spy)
    job.catch_up()
    paths = list(
        get_operators_above_scans(f"home/{read}/", plans[f"{job_dir}/{written}"])
    )
    assert paths and all(
        re.search(pruned_by, path.split("Exchange hashpartitioning")[0])
        for path in paths
    )


def test_top_n_applies_group_limit_before_shuffle(spark, market_dir, plan_of):
    bars = inputs.landed(spark, market_dir, "daily_bars")
    path = get_operators_above_bars_scan(
        plan_of(top_n_per_group(bars, ["trade_date"], ["close", "bar_id"], 20))
    )
    assert path.index("WindowGroupLimit") < path.index("Exchange")


def test_pre_upsert_rows_get_previous_value_without_shuffle(spark, plan_of):
    def make_df(start, end, value_expr):
        return spark.range(start, end).selectExpr(
            "'AA' AS symbol", "DATE '2020-01-01' + int(id) AS day", value_expr
        )

    def collect_current_and_previous(version):
        return [
            row[2:]
            for row in table.read_with_earlier(version, keys, "value", "was")
            .sort("day")
            .collect()
        ]

    table = inputs.create_scratch_table(spark)
    keys = ["symbol", "day"]
    table.replace(make_df(0, 4, "1 AS value"))
    assert collect_current_and_previous(1) == [(1, 1)] * 4
    table.upsert(
        make_df(1, 2, "2 AS value").union(make_df(3, 5, "int(id) AS value")),
        keys,
        col("value") == 3,
    )
    assert collect_current_and_previous(1) == [(1, 1), (2, 1), (1, 1), (4, None)]
    assert collect_current_and_previous(0) == [
        (1, None),
        (2, None),
        (1, None),
        (4, None),
    ]
    for df in (table.read(), table.read_with_earlier(1, keys, "value", "was")):
        assert any(
            "Exchange" not in path
            for path in get_operators_above_scans("/v00000001-", plan_of(df))
        )
    table.compact()
    assert collect_current_and_previous(1) == [(1, 1), (2, 1), (1, 1), (4, None)]
