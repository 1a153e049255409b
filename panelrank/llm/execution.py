"""Execution helpers for the operators: materialization, lookup joins, and Python functions on Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from panelrank.session import new_scratch_path, get_max_task_rows
from panelrank.sources.hadoop import HadoopFolder

Batches = Iterator[pa.RecordBatch]

# Spark configuration applied while materializing a table. It does not affect results.
MATERIALIZE_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text is processed in chunks far smaller than Spark's default batches, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

CODE_ARCHIVE = "panelrank-code.zip"

# Maximum size (in 64-bit words) and target load of the join key Bloom filter. An overloaded filter prunes fewer rows.
FILTER_WORDS = 1 << 21
KEYS_PER_WORD = 4

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    with storing_settings(spark):
        df.write.parquet(path)
    if cleanup := _cleanup_stack.get():
        parent_dir, _, table_dir = path.rpartition("/")
        cleanup.callback(HadoopFolder(spark, parent_dir).discard, table_dir)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within this context."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextmanager
def storing_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``MATERIALIZE_CONF`` and restore the previous configuration on exit."""
    previous_conf = {name: spark.conf.get(name) for name in MATERIALIZE_CONF}
    try:
        for name, value in MATERIALIZE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def materialize_with_sum(df: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and also return the sum of ``value_col``, computed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, F.sum(value_col).alias("total")))
    return materialized, observation.get["total"] or 0


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and also return its row count."""
    return materialize_with_sum(df, lit(1))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table of fixed-width rows, adding a broadcast hint only if its row count is small.

    A large table uses a regular shuffle join, so adaptive query execution can split skewed keys.
    """
    materialized, row_count = materialize_with_count(df)
    return (
        materialized.hint("broadcast")
        if row_count <= get_max_task_rows(df.sparkSession)
        else materialized
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join ``df`` to a table that has only some of its keys, pruning non-matching rows before the shuffle.

    A broadcast Bloom filter of bounded size selects the rows that may match. The join key must have the same type on
    both sides. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    # Force a sort-merge join: file size is an unreliable basis for auto-broadcasting a table with array columns.
    return _join_with_bloom_filter(
        df, *materialize_with_count(lookup_df), key, how, merge=True
    )


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Like ``bloom_filter_join``, but for a table of fixed-width rows, which is broadcast if its row count is small."""
    materialized, row_count = materialize_with_count(lookup_df)
    if row_count <= get_max_task_rows(df.sparkSession):
        return df.join(materialized.hint("broadcast"), key, how)
    return _join_with_bloom_filter(df, materialized, row_count, key, how, merge=False)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, *args
) -> DataFrame:
    """Run ``func(batches, *args)`` on every partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, *args)
        # Python workers are reused across tasks, so release unused Arrow memory before this one goes idle.
        pa.default_memory_pool().release_unused()

    ship_code(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[..., pa.Table], schema: str, *args
) -> DataFrame:
    """Run ``func(group, *args)`` on every group. The caller must ensure that group sizes are bounded."""
    ship_code(df.sparkSession)
    return (
        spread(df, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group, *args), schema)
    )


def ship_code(spark: SparkSession) -> None:
    """Make the library importable on executors, so that it only needs to be installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(CODE_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = HadoopFolder(spark, new_scratch_path(spark))
    folder.publish(CODE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{CODE_ARCHIVE}")


def _join_with_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    key: str,
    how: str,
    merge: bool,
) -> DataFrame:
    key_hash = xxhash64(key)
    word_index = pmod(
        shiftright(key_hash, 18),
        lit(min(lookup_count // KEYS_PER_WORD + 1, FILTER_WORDS)),
    )
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    bloom_filter = (
        lookup_df.groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
        .hint("broadcast")
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)

    # An inner join is safe because each row matches at most one word. Spark would push a semi join below the
    # projection of a computed key and re-evaluate the key for every bit.
    candidates = df.join(bloom_filter, might_match).drop("_word", "_bits")
    joined = candidates.join(lookup_df.hint("merge") if merge else lookup_df, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        df.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)
