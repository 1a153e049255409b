"""Tests for reading and writing folders and stored tables. All file contents are synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from panelrank.session import create_small_dataframe
from panelrank.sources import financial_folder, price_folder, stored_table
from panelrank.sources.landed import LandedTables, read_universe_csv
from panelrank.sources.stored_table import StoredTable
from panelrank.sources.symbol_files import list_symbols, unpack_archive
from tests.comparing import assert_same_rows, collect_tuples
from tests.market import EDGE_CASE_SYMBOLS

PRICE_SCHEMA = "symbol string, trade_date date, close double, volume double"
KEY_VALUE_SCHEMA = "key bigint, value string"


def test_price_file_has_header_and_is_sorted_by_date(spark, tmp_path):
    rows = [
        ("BRK.B", date(2024, 1, 3), None, 5.0),
        ("BRK.B", date(2024, 1, 2), 1.25, None),
    ]
    assert collect_tuples(
        price_folder.write_prices(
            create_small_dataframe(spark, rows, PRICE_SCHEMA), str(tmp_path)
        )
    ) == [("BRK.B", 2)]
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "BRK.B.csv": "symbol,date,close,volume\nBRK.B,2024-01-02,1.25,\nBRK.B,2024-01-03,,5.0\n"
    }


def test_price_folder_round_trips_edge_case_symbols_and_doubles(spark, tmp_path):
    symbols = [
        *EDGE_CASE_SYMBOLS,
        "../up",
        ".",
        "two\nlines",
        "x.csv",
        "^GSPC",
        "a=b",
        "[1]{2}?",
    ]
    prices = create_small_dataframe(
        spark,
        [(symbol, date(2024, 1, 2), 0.1 + 0.2, 5e-324) for symbol in symbols],
        PRICE_SCHEMA,
    )
    price_folder.write_prices(prices, str(tmp_path / "my prices"))
    assert_same_rows(
        price_folder.read_prices(spark, str(tmp_path / "my prices")), prices
    )
    assert [path.name for path in tmp_path.iterdir()] == ["my prices"]


def test_folders_and_tables_work_on_hadoop_only_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri()
    )
    folder = "viewfs://cluster/data/prices"
    days = [date(2024, 1, 3), date(2024, 1, 2)]
    unpack_archive(
        create_small_dataframe(
            spark, [("aa.csv", "outdated")], "file_name string, body string"
        ),
        folder,
    )
    (tmp_path / "prices" / "EMPTY.csv").touch()

    prices = create_small_dataframe(
        spark,
        [(symbol, day, 1.5, None) for symbol in EDGE_CASE_SYMBOLS for day in days],
        PRICE_SCHEMA,
    )
    assert collect_tuples(price_folder.write_prices(prices, folder)) == [
        (symbol, 2) for symbol in sorted(EDGE_CASE_SYMBOLS)
    ]
    csv_text = (tmp_path / "prices" / "aa.csv").read_text()
    assert (
        csv_text == "symbol,date,close,volume\naa,2024-01-02,1.5,\naa,2024-01-03,1.5,\n"
    )
    assert collect_tuples(list_symbols(spark, folder)) == [
        (symbol,) for symbol in sorted([*EDGE_CASE_SYMBOLS, "EMPTY"])
    ]

    table = StoredTable(spark, "viewfs://cluster/data/table")
    table.replace(price_folder.read_prices(spark, folder))
    assert_same_rows(table.read(), prices)


@pytest.mark.parametrize("through_spark_only", [False, True])
def test_refresh_overwrites_file_regardless_of_name_encoding(
    spark, tmp_path, through_spark_only
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.names.link./data", tmp_path.parent.as_uri()
    )
    folder = (
        f"viewfs://names/data/{tmp_path.name}" if through_spark_only else str(tmp_path)
    )
    symbol_by_file = {
        "NESTLÉ.csv": "NESTLÉ",
        "CAF%C3%89.csv": "CAFÉ",
        "_X.csv": "_X",
        ".INX.csv": ".INX",
        "50%.csv": "50%",
    }
    symbol_by_file |= {"Ö.csv": "Ö", "%C3%96.csv": "Ö"}
    for file_name in symbol_by_file:
        (tmp_path / file_name).write_text("date,close\n2024-01-01,1\n2024-01-02,1\n")
    assert {
        row.symbol for row in price_folder.read_prices(spark, folder).collect()
    } == set(symbol_by_file.values())

    new_rows = [
        (symbol, date(2024, 1, 2), 9.0, None)
        for symbol in sorted({*symbol_by_file.values(), "É" * 45})
    ]
    overlong_symbol = "L" * 300
    write_counts = price_folder.write_prices(
        create_small_dataframe(
            spark, [*new_rows, (overlong_symbol, *new_rows[0][1:])], PRICE_SCHEMA
        ),
        folder,
    )
    assert dict(collect_tuples(write_counts))[overlong_symbol] == 0
    assert collect_tuples(price_folder.read_prices(spark, folder)) == new_rows
    assert {path.name for path in tmp_path.glob("*.csv")} == {
        *symbol_by_file,
        "É" * 45 + ".csv",
    }


def test_max_metrics_error_names_file_and_limit_is_configurable(spark, tmp_path):
    (tmp_path / "AA.csv").write_text("report_date,a\n")
    (tmp_path / "WIDE.csv").write_text("report_date,b,c,d\n")
    with pytest.raises(ValueError, match="WIDE.csv names 3"):
        financial_folder.read_wide(spark, str(tmp_path), max_metrics=3)
    assert (
        len(financial_folder.read_wide(spark, str(tmp_path), max_metrics=4).columns)
        == 7
    )


def test_history_spanning_arrow_batches_is_written_to_one_file(spark, tmp_path):
    prices = spark.range(25_000).selectExpr(
        "'AA' AS symbol",
        "DATE '1950-01-01' + int(id) AS trade_date",
        "id / 7 AS close",
        "double(id) AS volume",
    )
    price_folder.write_prices(prices, str(tmp_path))
    assert_same_rows(price_folder.read_prices(spark, str(tmp_path)), prices)


def test_financial_columns_are_aligned_by_name(spark, tmp_path):
    (tmp_path / "AA.csv").write_text(
        "symbol,report_date,Total Revenue,Net Income,sector\nAA,2024-03-31,10,1,Mining\n"
    )
    (tmp_path / "B.B.csv").write_text(
        "report_date,Net Income,Debt,Total Revenue\n2024-03-31,2,5,20\n"
    )
    (tmp_path / "0700.csv").write_text("")
    (tmp_path / "50%.csv").write_text("report_date,Unused\n")
    (tmp_path / "notes.txt").write_text("report_date,Other\n")
    wide_df = financial_folder.read_wide(spark, str(tmp_path))
    assert wide_df.columns == [
        "symbol",
        "report_date",
        "Debt",
        "Net Income",
        "Total Revenue",
        "Unused",
        "sector",
    ]
    assert collect_tuples(wide_df.drop("report_date")) == [
        ("AA", None, 1, 10, None, "Mining"),
        ("B.B", 5, 2, 20, None, None),
    ]
    assert collect_tuples(list_symbols(spark, str(tmp_path))) == [
        ("0700",),
        ("50%",),
        ("AA",),
        ("B.B",),
    ]


def test_benchmark_with_duplicate_date_is_rejected(spark, tmp_path):
    (tmp_path / "SPY.csv").write_text("date,close\n2024-01-02,1\n2024-01-02,2\n")
    with pytest.raises(ValueError, match="2024-01-02 more than once"):
        price_folder.read_benchmark(spark, str(tmp_path))


def test_universe_csv_symbols_are_read_as_strings(spark, tmp_path):
    (tmp_path / "constituents.csv").write_text(
        'Name,Symbol\n"Quay, ""Sheds"" Ltd",0700\nOther,123\n'
    )
    assert collect_tuples(
        read_universe_csv(spark, str(tmp_path / "constituents.csv"))
    ) == [("0700",), ("123",)]


def test_schema_validation_reports_missing_columns_and_type_mismatches(
    spark, market_dir, tmp_path
):
    bars = LandedTables(spark, market_dir).read_checked("daily_bars")
    bars.drop("volume").withColumn("close", lit("1")).write.parquet(
        str(tmp_path / "daily_bars.parquet")
    )
    with pytest.raises(
        ValueError, match="close is string, expected double; volume is missing"
    ):
        LandedTables(spark, str(tmp_path)).read_checked("daily_bars")


def test_upsert_inserts_updates_and_deletes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    is_deleted = col("value") == "gone"
    table.upsert(
        create_small_dataframe(
            spark, [(1, "a"), (2, "b"), (3, "c"), (9, "gone")], KEY_VALUE_SCHEMA
        ),
        ["key"],
        is_deleted,
        {"step": 1},
    )
    table.upsert(
        create_small_dataframe(
            spark, [(1, "gone"), (2, "gone"), (4, "d")], KEY_VALUE_SCHEMA
        ),
        ["key"],
        is_deleted,
    )
    table.upsert(
        create_small_dataframe(spark, [(2, "back"), (4, None)], KEY_VALUE_SCHEMA),
        ["key"],
        is_deleted,
    )
    assert collect_tuples(table.read()) == [(2, "back"), (3, "c"), (4, None)]
    assert collect_tuples(table.read(version=1)) == [(1, "a"), (2, "b"), (3, "c")]

    table.compact()
    assert collect_tuples(spark.read.parquet(*table.data_folders())) == [
        (2, "back"),
        (3, "c"),
        (4, None),
    ]
    assert table.notes() == {"step": 1}


@pytest.mark.parametrize(("base_rows", "folders"), [(10, 1), (200_000, 2)])
def test_upserts_are_merged_without_rewriting_large_base(
    spark, tmp_path, monkeypatch, base_rows, folders
):
    monkeypatch.setattr(stored_table, "UPSERTS_PER_MERGE", 3)
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(base_rows).selectExpr("id AS key", "'old' AS value"))
    for row in [(0, "gone"), (1, "newer"), (1, "newest")]:
        table.upsert(
            create_small_dataframe(spark, [row], KEY_VALUE_SCHEMA),
            ["key"],
            col("value") == "gone",
        )
    assert len(table.data_folders()) == folders
    assert collect_tuples(table.read().filter("key < 3")) == [(1, "newest"), (2, "old")]


def test_prune_removes_only_unused_folders_from_same_writer(spark, tmp_path):
    previous_writer = StoredTable(spark, str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    previous_writer.replace(spark.range(1))
    previous_folders = previous_writer.data_folders()
    for num_rows in range(2, 7):
        table.replace(spark.range(num_rows))
    table.prune(versions=2)
    assert (
        table.unused_folders(versions=2) == previous_folders
        and len(list(tmp_path.glob("v*"))) == 3
    )
    assert (
        previous_writer.version(),
        previous_writer.read().count(),
        table.read(version=5).count(),
    ) == (6, 6, 5)


def test_compaction_range_partitions_files_by_date(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for symbol in ("BB", "AA"):
        df = spark.range(400).selectExpr(
            f"'{symbol}' AS symbol", "DATE '2025-01-01' - int(id) AS trade_date"
        )
        table.upsert(df, ["symbol", "trade_date"])
    table.compact()
    days = pq.read_table(sorted(Path(table.data_folders()[0]).glob("*.parquet")))[
        "trade_date"
    ].to_pylist()
    assert len(days) == 800 and days == sorted(days)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(create_small_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(8).selectExpr(
                "id AS key", "if(id = 7, raise_error('stopped'), 'b') AS value"
            )
        )
    assert collect_tuples(table.read()) == [(1, "a")]


def test_replace_unless_empty_skips_empty_dataframe(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.replace(
        create_small_dataframe(spark, [], KEY_VALUE_SCHEMA),
        file_format="csv",
        unless_empty=True,
    )
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_csv_table_round_trips_strings_exactly(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        enumerate([*EDGE_CASE_SYMBOLS, "\\", "two\nlines", "a\rb", "#1", None]),
        KEY_VALUE_SCHEMA,
    )
    table = StoredTable(spark, str(tmp_path))
    table.replace(df.coalesce(1), file_format="csv")
    assert_same_rows(table.read(), df)
    assert (
        next(Path(table.data_folders()[0]).glob("*.csv"))
        .read_text()
        .startswith("key,value\n")
    )


def test_large_partition_is_split_into_csv_files_with_headers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        spark.range(0, 100_001, 1, 1).selectExpr(*(f"1 AS c{i}" for i in range(50))),
        file_format="csv",
    )
    files = [
        path.read_text().splitlines()
        for path in Path(table.data_folders()[0]).glob("*.csv")
    ]
    assert sorted(map(len, files)) == [2, 100_001] and all(
        lines[0].startswith("c0,c1,") for lines in files
    )
    assert table.read().count() == 100_001


def test_gzip_csv_table_has_same_content_and_smaller_size(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        enumerate([*EDGE_CASE_SYMBOLS, "two\nlines", "", None] * 50),
        KEY_VALUE_SCHEMA,
    ).coalesce(1)
    file_bytes = {}
    for file_format in ("csv", "csv.gz"):
        table = StoredTable(spark, str(tmp_path))
        table.replace(df, file_format=file_format, unless_empty=True)
        assert_same_rows(table.read(), df)
        file_bytes[file_format] = next(
            Path(table.data_folders()[0]).glob(f"*.{file_format}")
        ).read_bytes()
    assert gzip.decompress(file_bytes["csv.gz"]) == file_bytes["csv"] and 2 * len(
        file_bytes["csv.gz"]
    ) < len(file_bytes["csv"])
