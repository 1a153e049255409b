"""Streaming job definition: a source stream, a micro-batch handler, and a folder for output tables and checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelrank.sources.hadoop import HadoopFolder
from panelrank.sources.stored_table import RETAINED_VERSIONS, StoredTable

TableFactory = Callable[[str], StoredTable]


@dataclass(frozen=True)
class StreamingJob:
    """A job that calls ``apply`` with each micro-batch and a function that looks up the job's tables by name.

    ``apply`` must be idempotent. After each batch, the job prunes old table versions, but only those it wrote itself.
    """

    stream: DataFrame
    home: str
    apply: Callable[[DataFrame, TableFactory], None]
    output_mode: str = "append"
    retained_versions: int = RETAINED_VERSIONS
    _tables: dict[str, StoredTable] = field(
        default_factory=dict, init=False, repr=False
    )

    def table(self, name: str) -> StoredTable:
        """Return the job's table with the given name."""
        return StoredTable(self.stream.sparkSession, f"{self.home}/{name}")

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(
            **trigger_options
        )
        return writer.foreachBatch(self._apply_batch).start(
            checkpointLocation=f"{self.home}/checkpoint"
        )

    def catch_up(self) -> "StreamingJob":
        """Process all available data, then stop. The output tables are created even if there is no input."""
        spark = self.stream.sparkSession
        self.start(availableNow=True).awaitTermination()
        if not HadoopFolder(spark, self.home).count_entries("checkpoint/commits"):
            self.apply(spark.createDataFrame([], self.stream.schema), self.table)
        return self

    def _apply_batch(self, batch_df: DataFrame, _: int) -> None:
        def get_table(name: str) -> StoredTable:
            return self._tables.setdefault(
                name, StoredTable(batch_df.sparkSession, f"{self.home}/{name}")
            )

        self.apply(batch_df, get_table)
        for table in self._tables.values():
            table.prune(self.retained_versions)
