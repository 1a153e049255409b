"""Streaming ingestion of financial CSV files."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.cleaning import drop_null_keys
from panelrank.sources.financial_folder import CELL_KEY, parse_cells
from panelrank.sources.symbol_files import read_files_stream
from panelrank.streaming.job import StreamingJob, TableFactory

FILES_PER_BATCH = 10_000


def build_financial_cells_job(
    spark: SparkSession,
    input_dir: str,
    home: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingJob:
    """Build a job that upserts the non-null cells of each new file in ``input_dir`` into ``cells``.

    The table is in long format, with metric names as values, so a new metric needs no restart. In a malformed file,
    only the lines and values that cannot be parsed are dropped.
    """

    def process_batch(files_df: DataFrame, get_table: TableFactory) -> None:
        get_table("cells").upsert(
            drop_null_keys(parse_cells(files_df), ["amount"]), CELL_KEY
        )

    return StreamingJob(
        read_files_stream(spark, input_dir, files_per_batch), home, process_batch
    )
