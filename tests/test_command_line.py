"""Test the jobs end to end through the CLI, both individually and as a single resumable refresh."""

import re

import pytest
from pyspark.errors import SparkRuntimeException

from panelrank.cli import main
from panelrank.reporting import get_report_table
from panelrank.sources.model_store import load_model
from panelrank.sources.stored_table import StoredTable
from tests.comparing import collect_tuples

QUICK_FIT_ARGS = "--rounds 3 --max-depth 2"
RANKING_LINE_PATTERN = re.compile(
    r"^ *\d+ .* \d{4}-\d\d-\d\d +[01]\.\d{4}$", re.MULTILINE
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


def fail(*_):
    raise InterruptedError("stopped for the test")


def test_refresh_accepts_custom_universe_and_sampling_settings(
    spark, run, market_dir, tmp_path
):
    (tmp_path / "symbols.csv").write_text("Symbol\nAA\nEE\n")
    sampling_args = (
        "--row-share 0.5 --feature-share 0.25 --max-bins 8 --trees-per-step 3"
    )
    run(
        f"refresh --landed {market_dir} --home {tmp_path} --universe {tmp_path}/symbols.csv {QUICK_FIT_ARGS} {sampling_args}"
    )
    for directory in ("prices", "financials"):
        assert sorted(path.name for path in (tmp_path / directory).iterdir()) == [
            "AA.csv",
            "EE.csv",
        ]
        assert collect_tuples(
            get_report_table(spark, f"{tmp_path}/{directory}", "symbols").read(),
            "symbol",
        ) == [("AA",), ("EE",)]
    saved_settings = load_model(spark, f"{tmp_path}/model").notes["boosting"]
    assert [
        saved_settings[name]
        for name in ("row_share", "feature_share", "max_bins", "trees_per_step")
    ] == [0.5, 0.25, 8, 3]


def test_audit_reports_hidden_and_empty_files_and_quarantines_rejected_data(
    spark, run, tmp_path
):
    # All files, including the corrupt bytes, are synthetic test data.
    file_contents = {
        "prices/_X.csv": b"date,close\n2024-01-02,bad\n\nlater,2\n2024-01-02,n/a\n",
        "prices/.Y.csv": b"",
        "prices/_notes": b"anything",
        "financials/Z.csv": b'\xff\xfe"\nQ1,"',
    }
    for name, body in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body)
    run(
        f"audit-folders --prices {tmp_path}/prices --financials {tmp_path}/financials --home {tmp_path}"
    )
    files_df, quarantine_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read()
        for name in ("files", "quarantine")
    )
    expected_statuses = {
        "_X.csv": "damaged",
        ".Y.csv": "empty",
        "_notes": "ignored",
        "Z.csv": "unusable",
    }
    assert collect_tuples(files_df, "file_name", "status") == sorted(
        expected_statuses.items()
    )
    assert collect_tuples(quarantine_df) == [
        ("financials", "Z.csv", 2, "undated", None, 'Q1,"'),
        ("prices", "_X.csv", 2, "superseded", None, "2024-01-02,bad"),
        ("prices", "_X.csv", 4, "undated", None, "later,2"),
        ("prices", "_X.csv", 5, "junk", "close", "n/a"),
    ]


def test_walk_forward_study_reports_per_fold_metrics(spark, run, market_dir, tmp_path):
    stdout = run(
        f"study walk-forward --landed {market_dir} --home {tmp_path} --horizon 5 {QUICK_FIT_ARGS}"
    )
    assert "ROC AUC per fold" in stdout
    first_fold_df = (
        StoredTable(spark, f"{tmp_path}/result").read().filter("fold_year = 2024")
    )
    assert collect_tuples(
        first_fold_df.select("train_rows", "probability").distinct()
    ) == [(0, 0.5)]


def test_build_requires_benchmark_and_rejects_invalid_dates_in_strict_mode(
    run, tmp_path
):
    # The files are synthetic test data.
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "AA.csv").write_text(
        "date,report_date,close\n2024-01-02,TTM,1\n"
    )
    input_args = " ".join(
        f"--{name} {tmp_path}/files" for name in ("prices", "financials", "benchmark")
    )
    with pytest.raises(SystemExit, match="benchmark has no rows"):
        run(f"build {input_args} --dataset {tmp_path}/dataset")
    (tmp_path / "files" / "SPY.csv").write_text("date,close\n2024-01-02,1\n")
    with pytest.raises(SparkRuntimeException, match="Not a date: TTM"):
        run(f"build {input_args} --dataset {tmp_path}/dataset --strict-dates")
