"""Write text files with explicit file names, which Spark's writers do not support.

Each file is written to a hidden temporary path and then renamed. Readers see either the old file or the new one, other
files in the folder are never touched, and task retries are idempotent.

Characters that are invalid in a path are percent-encoded, and readers decode every name. A name can therefore have
several encodings, so a write overwrites any existing variants and creates a new file only if there are none.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    any_value,
    coalesce,
    collect_list,
    concat_ws,
    count,
    lit,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    try_url_decode,
)

from panelrank.session import (
    checkpoint,
    new_scratch_path,
    run_concurrently,
    create_small_dataframe,
)
from panelrank.sources.hadoop import HadoopFolder

# Characters to percent-encode in a file name: those unsafe in a path, and a leading character that would hide the file.
UNSAFE_NAME_PATTERN = re.compile(rb"^[._]|[%/\\:\x00-\x1f\x7f]")
NON_ASCII_PATTERN = re.compile(rb"[\x80-\xff]")

# A name can be used unencoded if it is a legal file name and is not a valid encoding of another name.
LITERAL_NAME_PATTERN = re.compile(
    r"[^%/:\x00]*|[^/:\x00]*%(?![0-9A-Fa-f]{2})[^/:\x00]*"
)

# File systems allow 255 bytes, of which Hadoop's checksum files need five.
MAX_NAME_BYTES = 250

# When tasks cannot rename files themselves, the driver renames them concurrently in batches of this size.
RENAME_BATCH_SIZE = 1000

FileNameEncoder = Callable[[str, Callable[[str], bool]], list[str]]


def write_files(chunks_df: DataFrame, folder: str) -> DataFrame:
    """Write each file's header (``opening``) followed by the ``text`` of its chunks. Returns ``(file_name, pieces)``.

    A file's chunks must be contiguous within one partition and sorted by ``position``. ``pieces`` is the number of
    chunks written, which is 0 for a file skipped because its name is too long.
    """
    target = HadoopFolder(chunks_df.sparkSession, folder)
    target.create()
    arrow_location = target.with_arrow()
    encode_name = _make_file_name_encoder(chunks_df.sparkSession)
    if arrow_location:
        return checkpoint(
            _write_from_tasks(chunks_df.drop("position"), *arrow_location, encode_name)
        )
    return _write_and_move(chunks_df, target, encode_name)


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded file name. Names that are not validly encoded are returned unchanged."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def list_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the folder's empty files, which Spark scans skip."""
    source = HadoopFolder(spark, folder)
    arrow_location = source.with_arrow()
    if not arrow_location:
        return [name for name, size in source.files_matching("*") if not size]
    filesystem, root = arrow_location
    return [
        entry.base_name
        for entry in filesystem.get_file_info(fs.FileSelector(root))
        if entry.size == 0
    ]


def list_hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """List file names with ``suffix`` that start with a dot or an underscore, which Spark scans skip."""
    return [
        name for name, _ in HadoopFolder(spark, folder).files_matching(f"[._]*{suffix}")
    ]


def prepare_scan_folders(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Return the folders to scan, copying any hidden files to an extra scratch folder under names Spark will read."""
    hidden_files = list_hidden_files(spark, folder, suffix)
    source = HadoopFolder(spark, folder)
    if not hidden_files:
        return [str(folder)]
    scratch = HadoopFolder(spark, new_scratch_path(spark))
    run_concurrently(
        spark,
        lambda name: source.copy(name, scratch, f"%{ord(name[0]):02X}{name[1:]}"),
        hidden_files,
    )
    return [str(folder), scratch.uri]


def _make_file_name_encoder(spark: SparkSession) -> FileNameEncoder:
    """Build a function that maps a name and an existence check to the file names to write (none if it is too long)."""
    # Outside a UTF-8 locale, Java cannot open local files with non-ASCII names.
    supports_unicode = (
        spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )

    # These functions are nested so that they are serialized with the task and executors do not need this package.
    def percent_encode(pattern: re.Pattern, name: str) -> str:
        return pattern.sub(
            lambda match: b"%%%02X" % ord(match[0]), name.encode()
        ).decode()

    def is_valid_name(name: str) -> bool:
        return len(name.encode()) <= MAX_NAME_BYTES and (
            supports_unicode or name.isascii()
        )

    def encode_name(name: str, exists: Callable[[str], bool]) -> list[str]:
        encoded = percent_encode(UNSAFE_NAME_PATTERN, name)
        variants = (encoded, percent_encode(NON_ASCII_PATTERN, encoded))
        preferred = list(filter(is_valid_name, variants))[:1]
        candidates = set(
            filter(
                is_valid_name,
                [*variants, *filter(LITERAL_NAME_PATTERN.fullmatch, [name])],
            )
        )
        return (
            preferred
            if candidates == set(preferred)
            else sorted(filter(exists, candidates)) or preferred
        )

    return encode_name


def _write_from_tasks(
    chunks_df: DataFrame,
    filesystem: fs.FileSystem,
    root: str,
    encode_name: FileNameEncoder,
) -> DataFrame:
    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            name_runs = pc.run_end_encode(batch["file_name"])
            start = 0
            for name, end in zip(
                name_runs.values.to_pylist(), name_runs.run_ends.to_pylist()
            ):
                yield name, batch.slice(start, end - start)
                start = end

    def exists(name: str) -> bool:
        return filesystem.get_file_info(f"{root}/{name}").is_file

    def write_file(batches: Iterator[pa.RecordBatch], name: str, *aliases: str) -> int:
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        chunk_count = 0
        with filesystem.open_output_stream(temp_path) as file:
            for batch in batches:
                header = "" if chunk_count else batch["opening"][0].as_py()
                file.write(
                    (
                        header + "".join(batch["text"].to_numpy(zero_copy_only=False))
                    ).encode()
                )
                chunk_count += batch.num_rows
        for alias in aliases:
            filesystem.copy_file(temp_path, f"{temp_path}-copy")
            filesystem.move(f"{temp_path}-copy", f"{root}/{alias}")
        filesystem.move(temp_path, f"{root}/{name}")
        return chunk_count

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for name, group in groupby(split_by_file(batches), key=itemgetter(0)):
            target_names = encode_name(name, exists)
            chunk_count = (
                write_file(map(itemgetter(1), group), *target_names)
                if target_names
                else 0
            )
            results.append({"file_name": name, "pieces": chunk_count})
        if results:
            yield pa.RecordBatch.from_pylist(results)

    return chunks_df.mapInArrow(write_partition, "file_name string, pieces bigint")


def _write_and_move(
    chunks_df: DataFrame, target: HadoopFolder, encode_name: FileNameEncoder
) -> DataFrame:
    """Stage each file in a partition directory, then rename it. Slower, but works on any file system Spark supports."""
    spark = chunks_df.sparkSession
    sorted_chunks = sort_array(collect_list(struct("position", "text")))["text"]
    body = concat_ws("", any_value("opening"), sorted_chunks)
    files_df = checkpoint(
        chunks_df.groupBy("file_name").agg(
            body.alias("body"), count("*").alias("pieces")
        )
    )
    staging_dir = f".draft-{uuid.uuid4().hex}"
    digest = sha2("file_name", 256).alias("digest")
    trimmed_df = files_df.select(digest, regexp_replace("body", r"\n\z", ""))
    trimmed_df.write.partitionBy("digest").text(f"{target.uri}/{staging_dir}")

    def commit_file(row: Row) -> bool:
        ((temp_path, _),) = target.files_matching(
            f"{staging_dir}/digest={row.digest}/part-*"
        )
        target_names = encode_name(row.file_name, target.holds)
        for alias in target_names[1:]:
            target.copy(temp_path, target, f"{temp_path}-copy")
            target.move(f"{temp_path}-copy", alias)
        for name in target_names[:1]:
            target.move(temp_path, name)
        return bool(target_names)

    pending = files_df.select("file_name", digest).toLocalIterator()
    skipped = []
    while batch := list(islice(pending, RENAME_BATCH_SIZE)):
        skipped += [
            (row.file_name, 0)
            for row, ok in zip(batch, run_concurrently(spark, commit_file, batch))
            if not ok
        ]
    target.discard(staging_dir)
    joined_df = files_df.join(
        create_small_dataframe(spark, skipped, "file_name string, none bigint"),
        "file_name",
        "left",
    )
    return joined_df.select("file_name", coalesce("none", "pieces").alias("pieces"))
