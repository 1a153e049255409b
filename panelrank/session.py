"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.sources.hadoop import HadoopFolder

# Spark configuration for the CLI session. None of these settings affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A shuffled price row is a few bytes but expands to dozens of computed columns, so limit partition coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each sort and aggregate in a task allocates a full memory page (64 MB by default), and chained windows need many.
    # A task can address 8,192 pages, so this size supports executors with up to 64 GB of execution memory.
    "spark.buffer.pageSize": "8m",
    # The default 4,096-row window buffer overflows at about 16 years of trading days. This threshold fits 100 years.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # Wide plans build faster without per-column call site capture, and need a larger codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The jobs add no classes to the session, so codegen can skip session-specific class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # The per-symbol files are small, so pack a few hundred into each partition.
    "spark.sql.files.openCostInBytes": "512k",
    # The feed monitor's state grows with the feed, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

TASK_ROWS_SETTING = "spark.panelrank.taskRows"
DEFAULT_TASK_ROWS = 200_000

# Default limit on the number of independent Spark jobs run concurrently.
CONCURRENT_JOBS = 6


def start_session(
    master: str | None = None, checkpoint_dir: str | None = None
) -> SparkSession:
    """Get or create the CLI's Spark session. Unspecified settings fall back to Spark's own configuration."""
    builder = SparkSession.builder.appName("panelrank").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum row count for sorting a group in a single task or broadcasting a table."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, with the session set up to checkpoint there.

    Only a single-machine session falls back to a temporary folder, which goes when the program ends: on a cluster the
    executors could not reach it.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelrank-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir or not active_dir.startswith(
        HadoopFolder(spark, checkpoint_dir).uri
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for one run's output."""
    return f"{ensure_checkpoint_dir(spark)}/panelrank-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that later actions can reuse it even after executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike ``checkpoint``, this allows column pruning.

    The output is partitioned by any ``partition_cols`` to allow partition pruning. They should have low cardinality.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for a join, adding a broadcast hint if it is within the task row limit."""
    checkpointed_df = checkpoint(df)
    return (
        checkpointed_df.hint("broadcast")
        if checkpointed_df.count() <= get_max_task_rows(df.sparkSession)
        else checkpointed_df
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Sequence,
    max_workers: int = CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to each item, running the resulting Spark jobs concurrently under the caller's job group."""
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run independent ``steps`` concurrently and return their results in order."""
    return run_concurrently(spark, lambda step: step(), steps)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid running a job on Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
