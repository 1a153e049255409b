"""Individual ingestion and file I/O steps, exposed as queries to inspect their effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from panelrank.functions import dates
from panelrank.functions.names import column
from panelrank.functions.numbers import parse_number
from panelrank.operators import cleaning
from panelrank.operators.features import numeric_columns
from panelrank.operators.reports import with_sector
from panelrank.operators.statements import (
    merge_statements,
    explode_statements,
    get_usable_statements,
)
from panelrank.operators.versions import (
    BAR_KEY,
    REPORT_KEY,
    deduplicate_bars,
    deduplicate_reports,
    get_latest_sectors,
)
from panelrank.plans import ingest
from panelrank.plans.dataset import build_dataset, read_dataset
from panelrank.queries import folders, inputs
from panelrank.session import new_scratch_path
from panelrank.sources import financial_folder, price_folder, symbol_files


def scan_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols to ingest."""
    return cleaning.distinct_symbols(inputs.landed(spark, data_dir, "constituents"))


def scan_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full benchmark series, one row per date."""
    return inputs.benchmark(spark, data_dir)


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed bars and rename their columns to match the price file header."""
    return deduplicate_bars(inputs.landed(spark, data_dir, "daily_bars")).toDF(
        *price_folder.HEADER.split(",")
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop landed bars with a null symbol or trade date."""
    return cleaning.drop_null_keys(
        inputs.landed(spark, data_dir, "daily_bars"), BAR_KEY
    ).select("bar_id", *BAR_KEY)


def inf_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the landed bars with null."""
    return cleaning.nullify_non_finite(
        inputs.landed(spark, data_dir, "daily_bars").drop("fetched_at")
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stock closes and the benchmark series by column name. Only benchmark rows have a volume."""
    return cleaning.stack_by_name(
        inputs.load_closes(spark, data_dir), inputs.benchmark(spark, data_dir)
    )


def require_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest statements for companies with an income statement and no failed download."""
    statements = get_usable_statements(
        inputs.landed(spark, data_dir, "vendor_statements")
    )
    return statements.select(
        "symbol", "kind", array_size("line_items").alias("line_count")
    )


def join_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each company's three statements into long format, adding a suffix to colliding metric names."""
    return explode_statements(
        merge_statements(
            get_usable_statements(inputs.landed(spark, data_dir, "vendor_statements"))
        )
    )


def transpose_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the income statements to one row per company and quarter, with one column per metric."""
    income_statements = inputs.landed(spark, data_dir, "vendor_statements").filter(
        col("kind") == "income"
    )
    return financial_folder.cells_to_wide(
        explode_statements(merge_statements(get_usable_statements(income_statements)))
    )


def join_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deduplicated report to its company's latest sector."""
    reports = deduplicate_reports(
        inputs.landed(spark, data_dir, "quarterly_reports"), ["report_id"]
    )
    return with_sector(
        reports, get_latest_sectors(inputs.landed(spark, data_dir, "company_profiles"))
    )


def shape_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the downloaded financials to wide format: symbol, quarter, all metrics, then sector."""
    return financial_folder.cells_to_wide(
        ingest.fresh_financials(*inputs.load_statement_inputs(spark, data_dir))
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and numeric columns from the financials folder."""
    financials = folders.scan_financials(spark, data_dir)
    return financials.select(*REPORT_KEY, *map(column, numeric_columns(financials)))


def symbol_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that have a file in the price folder, including empty files."""
    return symbol_files.list_symbols(
        spark, inputs.extract_archive(spark, data_dir, "price_files")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for each line in the price folder."""
    parsed_date = dates.parse_date(col("date")).alias("trade_date")
    return _read_raw_prices(spark, data_dir).select(
        "symbol", "line_no", col("date").alias("date_text"), parsed_date
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each line in the price folder, coercing invalid values to null."""
    numeric_exprs = (
        parse_number(col(name)).alias(name) for name in price_folder.NUMERIC_COLUMNS
    )
    return _read_raw_prices(spark, data_dir).select("symbol", "line_no", *numeric_exprs)


def sink_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price folder and return the number of rows saved per symbol."""
    return ingest.ingest_prices(
        *inputs.load_price_inputs(spark, data_dir), new_scratch_path(spark)
    ).saved


def sink_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the financials folder and return the number of quarters saved per symbol."""
    return ingest.ingest_financials(
        *inputs.load_statement_inputs(spark, data_dir), new_scratch_path(spark)
    ).saved


def sink_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset as CSV and read it back using its stored schema."""
    panel = inputs.panel(spark, data_dir)
    benchmark = inputs.benchmark(spark, data_dir)
    return build_dataset(panel, benchmark, inputs.create_scratch_table(spark), "csv.gz")


def scan_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset from plain CSV files as training does, using the header instead of a stored schema."""
    table = inputs.create_scratch_table(spark)
    dataset = build_dataset(
        inputs.panel(spark, data_dir),
        inputs.benchmark(spark, data_dir),
        table,
        "csv.gz",
    )
    return read_dataset(spark, table.data_folders()[0]) if table.exists() else dataset


def _read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_folder.read_raw_price_lines(
        spark, inputs.extract_archive(spark, data_dir, "price_files")
    )
