"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the document columns.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelrank.llm.decontamination import drop_contaminated
from panelrank.llm.language_id import (
    filter_by_language_confidence,
    train_language_models,
)
from panelrank.llm.line_dedup import LineDedupSettings, drop_duplicate_lines
from panelrank.llm.near_dedup import drop_near_duplicates
from panelrank.llm.packing import assemble_sequences, pack_documents
from panelrank.llm.queries import read_table
from panelrank.llm.stages import fingerprint, publish_stage
from panelrank.llm.tokenization import Vocabulary
from panelrank.reporting import log
from panelrank.session import new_scratch_path, start_session
from panelrank.sources.stored_table import StoredTable


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID models on the labelled documents and keep documents classified with high confidence.

    Null and empty texts are dropped. Unlabelled documents are scored too, but with no labels the result is empty.
    """
    return filter_by_language_confidence(docs, train_language_models(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five documents, keeping them in the last one, and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Null and empty texts pass through unchanged.
    """
    deduped_df = drop_duplicate_lines(docs, LineDedupSettings(keep_first=False))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle overlap) and texts with no words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a 2,048-token sequence. Null text is treated as empty."""
    return pack_documents(docs, Vocabulary.from_file())


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back.

    Results are written to ``output/<stage>``; ``output`` defaults to a new path in the shared scratch directory. Given
    the ``output`` of an earlier run on the same input files, the job resumes after the last completed stage.

    Every stage treats rows with the same ``doc_id`` as one document and drops rows with a null ``doc_id``. Extra
    columns pass through until packing, regardless of their names. Empty input produces no sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark)
    fingerprints = _fingerprint_inputs(spark, sf_dir)
    for name, stage in STAGES:
        docs = publish_stage(
            StoredTable(spark, f"{output}/{name}"),
            partial(stage, spark, docs, sf_dir),
            fingerprints,
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, publish one row per sequence, and print each table's row count and location."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which to publish the stages and the sequences",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--checkpoint-dir", help="shared folder for intermediate tables"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)

    spark = start_session(args.master, args.checkpoint_dir)
    assemble = partial(assemble_sequences, run(spark, args.corpus, args.output))
    publish_stage(
        StoredTable(spark, f"{args.output}/sequences"),
        assemble,
        _fingerprint_inputs(spark, args.corpus),
    )
    for name in (*dict(STAGES), "sequences"):
        table = StoredTable(spark, f"{args.output}/{name}")
        print(f"{name}: {table.read().count()} rows in {table.data_folders()[0]}")


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> dict[str, int]:
    return {
        name: fingerprint(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }


if __name__ == "__main__":
    main()
