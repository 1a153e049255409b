"""Read and refresh the per-symbol CSV folders."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrank.operators.cleaning import drop_null_keys
from panelrank.plans import audit, ingest, quality, stores
from panelrank.queries import inputs
from panelrank.session import new_scratch_path
from panelrank.sources import financial_folder, price_folder
from panelrank.sources.landed import read_universe_csv
from panelrank.sources.stored_table import CSV_WRITING


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every dated line in the price folder into typed columns, setting malformed values to null."""
    return price_folder.read_price_lines(
        spark, inputs.extract_archive(spark, data_dir, "price_files")
    ).drop("line_no")


def read_financial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each financials file using its own header, write one wide table and return the cells in long format."""
    return stores.consolidate_financials(
        inputs.extract_archive(spark, data_dir, "financial_files"),
        inputs.create_scratch_table(spark),
    )


def scan_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the financials folder as a wide table with a column for every metric found in any file."""
    return financial_folder.read_wide(
        spark, inputs.extract_archive(spark, data_dir, "financial_files")
    )


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price folder as time series with one row per symbol and date."""
    return price_folder.read_prices(
        spark, inputs.extract_archive(spark, data_dir, "price_files")
    )


def financial_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reporting companies and the completeness of each metric in the financials folder."""
    return quality.build_metric_catalogue(
        spark, inputs.extract_archive(spark, data_dir, "financial_files")
    )


def audit_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a dataset build retains from each file in both folders and quarantine the rejected data."""
    return audit.audit_folders(
        *inputs.extract_both_archives(spark, data_dir),
        inputs.create_scratch_table(spark)
    )


def refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the folders and the dataset from a CSV symbol list and return the counts for each stage."""
    constituents_df = inputs.landed(spark, data_dir, "constituents").filter(
        col("symbol") != ""
    )
    universe_path = new_scratch_path(spark)
    constituents_df.withColumnRenamed("symbol", "Symbol").write.options(
        **CSV_WRITING
    ).csv(universe_path)
    refresh = replace(
        inputs.create_refresh_from_archives(spark, data_dir),
        universe=read_universe_csv(spark, universe_path),
    )
    return refresh.prepare(inputs.TODAY.isoformat())


def refresh_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the price files of symbols with new downloads and return the refreshed folder's rows."""
    folder = inputs.extract_archive(spark, data_dir, "price_files")
    ingest_result = ingest.ingest_prices(
        *inputs.load_price_inputs(spark, data_dir), folder
    )
    return stores.with_origin(
        price_folder.read_prices(spark, folder), ingest_result.saved
    )


def refresh_financial_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the financials folder and return its non-null cells. Failed or empty downloads leave files unchanged."""
    folder = inputs.extract_archive(spark, data_dir, "financial_files")
    ingest_result = ingest.ingest_financials(
        *inputs.load_statement_inputs(spark, data_dir), folder
    )
    return stores.with_origin(
        drop_null_keys(financial_folder.read_cells(spark, folder), ["amount"]),
        ingest_result.saved,
    )


def price_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and downloaded prices, returning each symbol's change counts and first differing date."""
    incoming_df = ingest.fresh_prices(*inputs.load_price_inputs(spark, data_dir))
    return stores.compute_price_changes(scan_prices(spark, data_dir), incoming_df)


def upsert_financial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a history table from the financials folder, upsert the new download and return each cell's action."""
    history_table = inputs.create_scratch_table(spark)
    folder = inputs.extract_archive(spark, data_dir, "financial_files")
    stores.initialize_history(history_table, financial_folder.read_cells(spark, folder))
    return stores.merge_into_history(
        history_table,
        ingest.fresh_financials(*inputs.load_statement_inputs(spark, data_dir)),
    )
