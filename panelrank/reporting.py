"""Job reporting and logging helpers.

Potentially large reports are always stored in full, as tables next to the job's output. Summaries and previews are
logged: the CLI prints them, and library callers can enable the logger to see them.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelrank.sources.stored_table import StoredTable

log = logging.getLogger("panelrank")

PREVIEW_ROWS = 50


def get_report_table(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    """Return the table that stores the named report for the job writing to ``output_dir``."""
    return StoredTable(spark, f"{str(output_dir).rstrip('/')}_reports/{name}")


def store_report(title: str, df: DataFrame, table: StoredTable) -> DataFrame:
    """Overwrite ``table`` with the full report, log its location and a preview, and return the stored rows."""
    table.replace(df)
    stored_df = table.read()
    report(f"{title}, stored in {table.folder}", stored_df.orderBy(stored_df.columns))
    return stored_df


def report(
    title: str, df: DataFrame | Callable[[], DataFrame], limit: int = PREVIEW_ROWS
) -> None:
    """Log the first ``limit`` rows of a DataFrame, plus the total row count if truncated.

    Nothing is computed unless INFO logging is enabled. Pass a callable if the DataFrame is expensive to construct.
    """
    if not log.isEnabledFor(logging.INFO):
        return
    if not isinstance(df, DataFrame):
        df = df()
    preview = df.limit(limit + 1).toPandas()
    if preview.empty:
        log.info("%s: none", title)
    elif len(preview) <= limit:
        log.info("%s:\n%s", title, preview.to_string(index=False))
    else:
        log.info(
            "%s (first %d of %d):\n%s",
            title,
            limit,
            df.count(),
            preview.head(limit).to_string(index=False),
        )


def log_row_count(title: str, df: DataFrame) -> None:
    """Log a DataFrame's row count. Nothing is computed unless INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d", title, df.count())
