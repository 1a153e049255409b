"""Count tokens per document in flat, unindexed token files where a separator token follows each document.

Files are split into blocks that are scanned for separators independently, so even a single large file is read in
parallel. A prefix scan over each block's separator count and last separator offset then gives the number of preceding
documents and where the last one ended. This handles documents that span any number of blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    substr,
)

from panelrank.llm.execution import (
    Batches,
    map_batches,
    materialize,
    materialize_with_count,
)
from panelrank.sources.hadoop import HadoopFolder

BLOCKS_PER_TASK = 8
BLOCK_KEY = ["file", "first"]
BLOCK_SCAN_SCHEMA = "file string, first long, file_tokens long, n_ends long, last_end long, ends array<long>"


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: unsigned little-endian ids of ``token_bytes`` bytes, with ``separator`` after each document."""

    separator: int
    token_bytes: int = 2
    block_tokens: int = 1 << 22

    def __post_init__(self):
        if self.token_bytes not in (1, 2, 4) or self.block_tokens < 1:
            raise ValueError("Ids have 1, 2 or 4 bytes, and a block has at least one.")
        if not 0 <= self.separator < 256**self.token_bytes:
            raise ValueError(
                f"The separator {self.separator} does not fit in {self.token_bytes} bytes."
            )

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.token_bytes}")


def count_tokens(spark: SparkSession, folder: str, layout: TokenFormat) -> DataFrame:
    """Return ``file, document, start, n_tokens, terminated`` for each document in the folder's token files.

    ``document`` is the zero-based position within the file and ``start`` is the token offset, so the result also
    serves as an index. ``n_tokens`` excludes the separator, and consecutive separators produce an empty document.
    Tokens after the last separator form a document with ``terminated`` set to false; documents never span files.
    Trailing bytes that do not form a complete id are ignored, and an empty file or folder yields no rows. As usual in
    Spark, files whose names start with a dot or an underscore are skipped.

    If Arrow cannot access the file system, Spark reads each file in full, which limits file size to 2 GB.
    """
    blocks = materialize(_scan_blocks(spark, HadoopFolder(spark, folder), layout))
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        *BLOCK_KEY,
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    ends = blocks.join(prefix_stats, BLOCK_KEY).select(
        "*", posexplode("ends").alias("number", "end")
    )
    start = coalesce(get("ends", col("number") - 1), "end_before") + 1
    return ends.select(
        "file",
        (col("documents_before") + col("number")).alias("document"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("terminated"),
    )


def _scan_blocks(
    spark: SparkSession, folder: HadoopFolder, layout: TokenFormat
) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.uri)
    )
    relative_path = substr("path", lit(len(folder.uri) + 2)).alias("file")
    arrow_location = folder.with_arrow()
    if not arrow_location:
        return map_batches(
            files.select(relative_path, "content"),
            _scan_contents,
            BLOCK_SCAN_SCHEMA,
            layout,
        )
    file_sizes = files.select(
        relative_path, expr(f"length div {layout.token_bytes}").alias("tokens")
    ).filter("tokens > 0")
    block_starts = sequence(lit(0), col("tokens") - 1, lit(layout.block_tokens))
    blocks, n_blocks = materialize_with_count(
        file_sizes.withColumn("first", explode(block_starts))
    )
    partitioned_blocks = blocks.repartition(
        max(1, math.ceil(n_blocks / BLOCKS_PER_TASK))
    )
    return map_batches(
        partitioned_blocks, _scan_ranges, BLOCK_SCAN_SCHEMA, *arrow_location, layout
    )


def _scan_ranges(
    batches: Batches, system: fs.FileSystem, root: str, layout: TokenFormat
) -> Batches:
    for block in (row for batch in batches for row in batch.to_pylist()):
        size = min(layout.block_tokens, block["tokens"] - block["first"])
        with system.open_input_file(f"{root}/{block['file']}") as file:
            content = file.read_at(
                size * layout.token_bytes, block["first"] * layout.token_bytes
            )
        ids = np.frombuffer(content, layout.dtype, size)
        yield _find_document_ends(
            block["file"], block["first"], block["tokens"], ids, layout
        )


def _scan_contents(batches: Batches, layout: TokenFormat) -> Batches:
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            ids = np.frombuffer(
                content.as_buffer(),
                layout.dtype,
                content.as_buffer().size // layout.token_bytes,
            )
            for offset in range(0, len(ids), layout.block_tokens):
                yield _find_document_ends(
                    file,
                    offset,
                    len(ids),
                    ids[offset : offset + layout.block_tokens],
                    layout,
                )


def _find_document_ends(
    file: str, offset: int, file_tokens: int, ids: np.ndarray, layout: TokenFormat
) -> pa.RecordBatch:
    """Find document end offsets in one block, using end of file if the final separator is missing."""
    ends = offset + np.flatnonzero(ids == layout.separator)
    if offset + len(ids) == file_tokens and ids[-1] != layout.separator:
        ends = np.append(ends, file_tokens)
    summary = {
        "first": offset,
        "file_tokens": file_tokens,
        "n_ends": len(ends),
        "last_end": int(ends.max(initial=-1)),
    }
    columns = {"file": [file]} | {name: [value] for name, value in summary.items()}
    return pa.record_batch(columns | {"ends": pa.array([ends], pa.list_(pa.int64()))})
