"""Raw vendor downloads in the landing zone: one Parquet table each, read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Metric columns of a standardised quarterly report.
METRICS = (
    "total_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
    "diluted_eps",
    "diluted_shares",
    "tax_rate",
    "total_assets",
    "total_liabilities",
    "stockholders_equity",
    "total_debt",
    "operating_cash_flow",
    "free_cash_flow",
    "research_expense",
    "insurance_claims",
    "windfall_levy",
)

_BAR_SCHEMA = "trade_date date, open double, high double, low double, close double, volume double, fetched_at timestamp_ntz"
_FILE_SCHEMA = "file_name string, body string, modified_at timestamp_ntz"
_METRICS_SCHEMA = ", ".join(f"{metric} double" for metric in METRICS)

# Timestamps are UTC. They are declared as timestamp_ntz so that results do not depend on the session time zone.
SCHEMAS = {
    "daily_bars": f"bar_id bigint, symbol string, {_BAR_SCHEMA}",
    "benchmark_bars": f"bar_id bigint, {_BAR_SCHEMA}",
    "constituents": "symbol string, company string, venue string, added_on date",
    "company_profiles": "profile_id bigint, symbol string, sector string, summary string, fetched_at timestamp_ntz",
    "vendor_statements": (
        "statement_id bigint, symbol string, kind string, period_ends array<date>, "
        "line_items array<struct<metric: string, amounts: array<string>>>, failure string, fetched_at timestamp_ntz"
    ),
    "quarterly_reports": (
        f"report_id bigint, symbol string, report_date date, {_METRICS_SCHEMA}, sector string, fetched_at timestamp_ntz"
    ),
    "price_files": _FILE_SCHEMA,
    "financial_files": _FILE_SCHEMA,
}


@dataclass(frozen=True)
class LandedTables:
    """Reader for a landing folder with a ``<table>.parquet`` file or directory for each table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_checked(self, table: str) -> DataFrame:
        """Validate a table's schema, then read it. Without validation, a missing column would read as all nulls."""
        actual_types = _column_types(self.spark.read.parquet(self.path(table)).schema)
        expected_types = _column_types(StructType.fromDDL(SCHEMAS[table]))
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected}"
            for name, expected in expected_types.items()
            if actual_types.get(name) != expected
        ]
        if mismatches:
            raise ValueError(
                f"{self.path(table)} does not have the declared columns: {'; '.join(mismatches)}"
            )
        return self.read(table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a plain path to a single file, but a glob works for both files and directories.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``Symbol`` column of a manually maintained company CSV as strings, preserving leading zeros."""
    universe_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return universe_df.select(col("Symbol").alias("symbol"))


def _column_types(schema: StructType) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for field in schema
    }
