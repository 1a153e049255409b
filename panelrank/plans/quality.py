"""Data quality checks on landed data: invalid bars, feed size and metric coverage in the financials folder."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from panelrank.defaults import HISTORY_START
from panelrank.functions.dates import trade_year
from panelrank.functions.numbers import finite
from panelrank.operators.cleaning import drop_null_keys, find_unmatched_symbols
from panelrank.operators.versions import BAR_KEY, BAR_VERSION, deduplicate_bars
from panelrank.reporting import report
from panelrank.session import broadcast_if_small, checkpoint
from panelrank.sources import financial_folder, symbol_files
from panelrank.sources.stored_table import StoredTable

# Maximum number of tasks that one symbol's bars are spread across in a salted join.
NUM_SALT_BUCKETS = 256

# A distinct-count sketch keeps 2**14 hashes: it is exact below that, and has a standard error of 0.8% above.
SKETCH_SIZE_LOG2 = 14


def with_rejection_reason(
    bars: DataFrame, universe: DataFrame, start_date: date = HISTORY_START
) -> DataFrame:
    """Return each distinct bar with its delivery count and the first applicable rejection ``reason``, if any.

    To avoid skew, no step partitions bars by symbol or date alone. Current versions are joined back on bar id, and
    unlisted symbols are replicated for every salt, so a symbol's bars are spread out if the join needs a shuffle.
    """
    bar_struct = any_value(struct(*bars.drop("bar_id").columns)).alias("bar")
    distinct_bars = (
        bars.groupBy("bar_id")
        .agg(bar_struct, count("*").alias("deliveries"))
        .select("*", "bar.*")
    )
    current_ids = deduplicate_bars(bars, ["bar_id"]).select(
        "bar_id", lit(True).alias("is_current")
    )
    salts = explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))).alias("salt")
    unlisted = broadcast_if_small(
        find_unmatched_symbols(bars, universe).select(
            "*", salts, lit(True).alias("is_unlisted")
        )
    )
    flagged = (
        distinct_bars.join(current_ids, "bar_id", "left")
        .withColumn("salt", pmod(F.hash("bar_id"), lit(NUM_SALT_BUCKETS)))
        .join(unlisted, ["symbol", "salt"], "left")
    )
    reason = (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("trade_date").isNull(), "no_date")
        .when(col("is_unlisted"), "unlisted")
        .when(col("trade_date") < start_date, "before_start")
        .when(col("is_current").isNull(), "superseded")
        .when(_fails_check(finite(col("close")) > 0), "bad_close")
        .when(_fails_check(finite(col("volume")) >= 0), "bad_volume")
    )
    return flagged.select(*bars.columns, reason.alias("reason"), "deliveries")


def validate_bars(
    bars: DataFrame,
    universe: DataFrame,
    accepted: StoredTable,
    quarantine: StoredTable,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Write each distinct bar to ``accepted`` or, with its reason, to ``quarantine``. Return the quarantined bars."""
    validated = checkpoint(with_rejection_reason(bars, universe, start_date))
    accepted.replace(validated.filter(col("reason").isNull()).select(*bars.columns))
    quarantine.replace(validated.filter(col("reason").isNotNull()))
    rejected = quarantine.read()
    report("Bars in quarantine", rejected.groupBy("reason").count().orderBy("reason"))
    return rejected


def count_rows_by_symbol(bars: DataFrame) -> DataFrame:
    """Count the landed rows, distinct bars and usable days per symbol, including the null symbol.

    Aggregates by bar, then by day, then by symbol, so that no task receives all the rows of a skewed symbol.
    """
    is_priced = finite(col("close")).isNotNull().alias("is_priced")
    bar_counts = bars.groupBy(*BAR_KEY, *BAR_VERSION, is_priced).agg(
        count("*").alias("row_count")
    )
    daily_counts = bar_counts.groupBy(*BAR_KEY).agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("bar_count"),
        max_by("is_priced", struct(*BAR_VERSION)).alias("is_priced"),
    )
    return daily_counts.groupBy("symbol").agg(
        F.sum("row_count").alias("row_count"),
        try_divide(F.sum("row_count"), lit(bars.count())).alias("row_share"),
        F.sum("bar_count").alias("bar_count"),
        count("trade_date").alias("day_count"),
        count(when(col("is_priced"), col("trade_date"))).alias("priced_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def estimate_feed_size(bars: DataFrame) -> DataFrame:
    """Return each year's exact row count and approximate distinct symbols and symbol-days, shuffling only sketches.

    A theta sketch keeps the smallest hashes, so duplicate values do not affect its estimate.
    """

    def estimate_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), SKETCH_SIZE_LOG2)
        )

    return (
        drop_null_keys(bars, BAR_KEY)
        .groupBy(trade_year())
        .agg(
            count("*").alias("row_count"),
            estimate_distinct("symbol").alias("symbol_count"),
            estimate_distinct(*BAR_KEY).alias("symbol_days"),
        )
    )


def build_metric_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """List every metric in a financials folder with its file count, completeness and date range."""
    files = symbol_files.read_files(spark, folder)
    total_files = symbol_files.list_symbols_from_files(files, folder).count()
    file_counts = (
        financial_folder.parse_headers(files)
        .groupBy("metric")
        .agg(count("*").alias("file_count"))
    )
    populated_date = when(col("amount").isNotNull(), col("report_date"))
    cell_stats = (
        financial_folder.parse_cells(files)
        .groupBy("metric")
        .agg(
            count("*").alias("cell_count"),
            count("amount").alias("filled_count"),
            F.min(populated_date).alias("first_report_date"),
            F.max(populated_date).alias("last_report_date"),
        )
    )
    file_stats = file_counts.withColumn(
        "file_share", try_divide("file_count", lit(total_files))
    )
    return file_stats.join(cell_stats, "metric", "left").fillna(
        {"cell_count": 0, "filled_count": 0}
    )


def _fails_check(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))
