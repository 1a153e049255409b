"""Input and output helpers shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.trees import TreeModel
from panelrank.operators.versions import deduplicate_bars, deduplicate_benchmark
from panelrank.plans.panel import Panel
from panelrank.plans.ranking import Candidates
from panelrank.plans.refresh import Refresh
from panelrank.session import new_scratch_path, run_concurrently
from panelrank.sources.landed import LandedTables
from panelrank.sources.model_store import load_model
from panelrank.sources.stored_table import StoredTable
from panelrank.sources.symbol_files import unpack_archive

# Fixed run date, so query results do not depend on the system clock.
TODAY = date(2026, 1, 28)

# Financial metrics reported alongside each trading day.
HEADLINE_METRICS = (
    "total_revenue",
    "net_income",
    "diluted_eps",
    "total_assets",
    "free_cash_flow",
)


def landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table by name."""
    return LandedTables(spark, data_dir).read(table)


def load_price_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the daily bars and constituents."""
    return [landed(spark, data_dir, table) for table in ("daily_bars", "constituents")]


def load_statement_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the vendor statements, constituents and company profiles."""
    return [
        landed(spark, data_dir, table)
        for table in ("vendor_statements", "constituents", "company_profiles")
    ]


def load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated closing prices for all symbols, including the benchmark symbol."""
    return deduplicate_bars(landed(spark, data_dir, "daily_bars"), ["close"])


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated benchmark price series."""
    return deduplicate_benchmark(landed(spark, data_dir, "benchmark_bars"))


def panel(spark: SparkSession, data_dir: str) -> Panel:
    """Build the panel from landed bars and standardised reports."""
    return Panel.from_landed(
        landed(spark, data_dir, "daily_bars"),
        landed(spark, data_dir, "quarterly_reports"),
    )


def load_saved_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the classifier stored alongside the landed tables."""
    return load_model(spark, LandedTables(spark, data_dir).path("model_trees"))


def candidates(spark: SparkSession, data_dir: str) -> Candidates:
    """Prepare the latest candidates for scoring with the saved model."""
    return Candidates.newest_of(
        panel(spark, data_dir), load_saved_model(spark, data_dir)
    )


def extract_archive(spark: SparkSession, data_dir: str, archive: str) -> str:
    """Extract the ``price_files`` or ``financial_files`` archive to a new scratch folder and return its path."""
    return unpack_archive(landed(spark, data_dir, archive), new_scratch_path(spark))


def extract_both_archives(spark: SparkSession, data_dir: str) -> list[str]:
    """Extract the price and financials archives to separate scratch folders and return their paths."""
    return run_concurrently(
        spark,
        lambda archive: extract_archive(spark, data_dir, archive),
        ("price_files", "financial_files"),
    )


def create_refresh_from_archives(spark: SparkSession, data_dir: str) -> Refresh:
    """Create a ``Refresh`` at a new scratch path, seeding its price and financials folders from the archives."""
    refresh = Refresh(LandedTables(spark, data_dir), new_scratch_path(spark))
    folders = {
        "price_files": refresh.path("prices"),
        "financial_files": refresh.path("financials"),
    }
    run_concurrently(
        spark,
        lambda archive: unpack_archive(refresh.landed.read(archive), folders[archive]),
        list(folders),
    )
    return refresh


def create_scratch_table(spark: SparkSession) -> StoredTable:
    """Return a ``StoredTable`` backed by a new scratch folder."""
    return StoredTable(spark, new_scratch_path(spark))
