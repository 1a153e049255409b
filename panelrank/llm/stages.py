"""Checkpoint each stage of a long-running job so that it can resume after the last completed stage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from panelrank.llm.execution import storing_settings, temporary_tables
from panelrank.reporting import log
from panelrank.sources.stored_table import StoredTable


def fingerprint(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of a Parquet table's non-empty files without reading any columns."""
    table = spark.read.schema(StructType()).parquet(path)
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(bit_xor(xxhash64("*"))).first()[0] or 0


def publish_stage(
    table: StoredTable,
    build: Callable[[], DataFrame],
    input_fingerprints: dict[str, int],
) -> DataFrame:
    """Write the result of ``build()`` to ``table`` as Parquet and read it back.

    The build is skipped if ``table`` was already published with the same ``input_fingerprints``. Intermediate tables
    are deleted when the stage ends, so a job only needs temporary storage for one stage at a time.
    """
    if table.exists() and table.notes().get("inputs") == input_fingerprints:
        log.info("%s is up to date", table.folder)
    else:
        with temporary_tables(), storing_settings(table.spark):
            table.replace(build(), {"inputs": input_fingerprints})
        log.info("Published %s", table.folder)
    return table.read()
