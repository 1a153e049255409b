"""Consolidate stored folders, detect changes from a refresh and maintain a persistent financial history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from panelrank.operators.cleaning import drop_null_keys
from panelrank.operators.versions import BAR_KEY
from panelrank.reporting import log, report
from panelrank.session import checkpoint
from panelrank.sources import financial_folder, symbol_files
from panelrank.sources.financial_folder import CELL_KEY
from panelrank.sources.stored_table import StoredTable

# Stored and incoming prices within this absolute tolerance are treated as equal.
PRICE_TOLERANCE = 0.0001


def consolidate_financials(folder: str, output_table: StoredTable) -> DataFrame:
    """Write all metrics in a financials folder to one wide table and return the cells in long format."""
    files_df = symbol_files.read_files(output_table.spark, folder)
    output_table.replace(financial_folder.parse_wide(files_df))
    log.info("The wide financials are in %s", output_table.folder)
    return financial_folder.parse_cells(files_df)


def with_origin(store_df: DataFrame, saved_df: DataFrame) -> DataFrame:
    """Add ``origin`` to a refreshed folder's rows: 'fresh' for the symbols in ``saved_df``, otherwise 'stored'."""
    refreshed_symbols_df = saved_df.select("symbol", lit("fresh").alias("origin"))
    return store_df.join(refreshed_symbols_df, "symbol", "left").fillna(
        {"origin": "stored"}
    )


def compute_price_changes(
    stored_df: DataFrame, incoming_df: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Count the added, removed, changed and unchanged dates for each symbol with incoming rows.

    ``first_difference`` is the date from which any data derived from the symbol's prices is stale.
    """
    bar = struct("close", "volume")
    old, new = col("old"), col("new")

    def has_changed(name: str) -> Column:
        return coalesce(
            F.abs(old[name] - new[name]) > tolerance,
            old[name].isNull() != new[name].isNull(),
        )

    status = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(has_changed("close") | has_changed("volume"), "changed")
        .otherwise("unchanged")
    )
    old_df = stored_df.select(*BAR_KEY, bar.alias("old"))
    new_df = incoming_df.select(*BAR_KEY, bar.alias("new"))
    diff_df = old_df.join(new_df, list(BAR_KEY), "full").withColumn("status", status)
    counts_df = diff_df.groupBy("symbol").agg(
        *(
            count_if(col("status") == name).alias(name)
            for name in ("added", "removed", "changed", "unchanged")
        ),
        F.min(when(col("status") != "unchanged", col("trade_date"))).alias(
            "first_difference"
        ),
    )
    return counts_df.filter(col("added") + col("changed") + col("unchanged") > 0)


def initialize_history(history_table: StoredTable, cells_df: DataFrame) -> None:
    """Create the history table from a financials folder's cells if the table does not already exist."""
    if not history_table.exists():
        history_table.replace(_drop_null_amounts(cells_df))


def merge_into_history(history_table: StoredTable, cells_df: DataFrame) -> DataFrame:
    """Upsert newly downloaded cells. Missing or null values never overwrite a stored amount.

    Returns every cell of the history with its ``previous_amount`` and the ``action`` taken: 'inserted', 'updated',
    'unchanged', or 'kept' if it is missing from the download. Only inserts and updates are written.
    """
    incoming_amount = col("amount")
    previous_amount = col("previous_amount")
    action = (
        when(previous_amount.isNull(), "inserted")
        .when(incoming_amount.isNull(), "kept")
        .when(incoming_amount == previous_amount, "unchanged")
        .otherwise("updated")
    )
    stored_df = history_table.read().withColumnRenamed("amount", "previous_amount")
    joined_df = stored_df.join(_drop_null_amounts(cells_df), list(CELL_KEY), "full")
    amount = coalesce(incoming_amount, previous_amount).alias("amount")
    merged_df = checkpoint(
        joined_df.select(*CELL_KEY, amount, previous_amount, action.alias("action"))
    )
    history_table.upsert(
        merged_df.filter(col("action").isin("inserted", "updated")).select(
            *CELL_KEY, "amount"
        ),
        CELL_KEY,
    )
    report(
        "Cells of the financial history",
        merged_df.groupBy("action").count().orderBy("action"),
    )
    return merged_df


def _drop_null_amounts(cells_df: DataFrame) -> DataFrame:
    return drop_null_keys(cells_df, ["amount"]).select(*CELL_KEY, "amount")
