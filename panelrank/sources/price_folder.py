"""Read and write the price folder: one CSV of daily bars per symbol. The benchmark folder uses the same layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from panelrank.defaults import BENCHMARK_SYMBOL
from panelrank.functions import csv_text
from panelrank.functions.dates import format_date, parse_date
from panelrank.functions.numbers import parse_number
from panelrank.operators.versions import BAR_KEY, newest
from panelrank.sources import symbol_files

HEADER = "symbol,date,close,volume"
NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume")


def parse_raw_price_lines(files_df: DataFrame) -> DataFrame:
    """Parse ``(symbol, body)`` files into ``symbol, line_no, date, open, high, low, close, volume`` without casting.

    Each file is parsed using its own header. Fields missing from a file or line are null.
    """
    with_header_df = files_df.withColumn("header", csv_text.header_names(col("body")))
    columns = ("date", *NUMERIC_COLUMNS)
    indexed_df = with_header_df.withColumns(
        {name: csv_text.header_index(col("header"), name) for name in columns}
    )
    raw_fields = (
        csv_text.field_at(col("fields"), col(name)).alias(name) for name in columns
    )
    return symbol_files.parse_data_lines(indexed_df).select(
        "symbol", "line_no", *raw_fields
    )


def parse_price_lines(files_df: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse files into typed rows: ``symbol, line_no, trade_date, open, high, low, close, volume``.

    Invalid numbers become null. Lines without a valid date are dropped; with ``strict_dates``, a malformed date fails
    the job.
    """
    parsed_df = parse_raw_price_lines(files_df).select(
        "symbol",
        "line_no",
        parse_date(col("date"), strict_dates).alias("trade_date"),
        *(parse_number(col(name)).alias(name) for name in NUMERIC_COLUMNS),
    )
    return parsed_df.dropna(subset="trade_date")


def parse_prices(files_df: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse files into ``symbol, trade_date, close, volume``, keeping the last line for each symbol and date."""
    return newest(
        parse_price_lines(files_df, strict_dates),
        BAR_KEY,
        ["line_no"],
        ["close", "volume"],
    )


def read_raw_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with ``parse_raw_price_lines``. The symbol is taken from the file name."""
    return parse_raw_price_lines(symbol_files.read_files(spark, folder))


def read_price_lines(
    spark: SparkSession, folder: str, strict_dates: bool = False
) -> DataFrame:
    """Read a folder with ``parse_price_lines``."""
    return parse_price_lines(symbol_files.read_files(spark, folder), strict_dates)


def read_prices(
    spark: SparkSession, folder: str, strict_dates: bool = False
) -> DataFrame:
    """Read a folder with ``parse_prices``."""
    return parse_prices(symbol_files.read_files(spark, folder), strict_dates)


def read_benchmark(
    spark: SparkSession, folder: str, symbol: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Read the stored benchmark series. A duplicate date is an error, since every label for that day depends on it."""
    benchmark_df = read_price_lines(spark, folder).filter(col("symbol") == symbol)
    duplicate = (
        benchmark_df.groupBy("trade_date").count().filter(col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(
            f"The benchmark in {folder} holds {duplicate.trade_date} more than once"
        )
    return benchmark_df.select("symbol", "trade_date", "close", "volume")


def write_prices(prices_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite only the files of the symbols in ``prices_df``. Returns ``(symbol, rows_saved)``."""
    line = concat_ws(
        ",",
        csv_text.quote(col("symbol")),
        format_date(col("trade_date")),
        csv_text.number_field(col("close")),
        csv_text.number_field(col("volume")),
    )
    return symbol_files.write_lines(prices_df, "trade_date", lit(HEADER), line, folder)
