"""Read and write folders with one ``<symbol>.csv`` per company. Each file holds a full history and loads as one row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from panelrank.functions.csv_text import split_fields, split_lines
from panelrank.functions.evaluation import evaluate_once
from panelrank.reporting import log
from panelrank.session import create_small_dataframe
from panelrank.sources.named_files import (
    list_empty_files,
    list_hidden_files,
    percent_decode,
    prepare_scan_folders,
    write_files,
)

SUFFIX = ".csv"
BLANK_LINES = ("", "\r")

# Schema of Spark's binaryFile data source.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's CSV files as ``(symbol, body)``. Spark skips empty files; ``list_symbols`` includes them."""
    return _select_symbol_and_body(
        spark.read.load(prepare_scan_folders(spark, folder, SUFFIX), "binaryFile")
    )


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as ``(file_name, body)``. Non-CSV files are not opened and get an empty body."""
    scan_df = spark.read.load(
        prepare_scan_folders(spark, folder, ""), "binaryFile"
    ).filter(col("length") > 0)
    is_csv = _decode_file_name().endswith(SUFFIX)
    file_name = _decode_file_name().alias("file_name")
    empty_body_df = (
        scan_df.filter(~is_csv)
        .select(file_name)
        .union(_empty_file_names_df(spark, folder))
        .withColumn("body", lit(""))
    )
    return (
        scan_df.filter(is_csv)
        .select(file_name, col("content").cast("string").alias("body"))
        .union(empty_body_df)
    )


def read_files_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of ``read_files``. Logs a warning for each hidden file, since the stream skips those."""
    for name in list_hidden_files(spark, folder, SUFFIX):
        log.warning(
            "The stream skips %s in %s; name it %%%02X%s",
            name,
            folder,
            ord(name[0]),
            name[1:],
        )
    return _select_symbol_and_body(
        spark.readStream.load(
            str(folder), "binaryFile", FILE_SCHEMA, maxFilesPerTrigger=files_per_batch
        )
    )


def parse_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per non-blank line after the header, adding ``line_no``, ``line`` and ``fields``."""
    lines_df = files_df.select(
        "*", posexplode(split_lines(col("body"))).alias("line_no", "line")
    ).drop("body")
    data_lines_df = lines_df.filter(
        (col("line_no") > 0) & ~col("line").isin(*BLANK_LINES)
    )
    return data_lines_df.withColumn("fields", evaluate_once(split_fields(col("line"))))


def records(body: Column) -> Column:
    """Like ``parse_data_lines``, but return an array of ``(line_no, line, fields)``, counting the header as line 1."""
    lines = transform(
        split_lines(body),
        lambda line, index: struct((index + 1).alias("line_no"), line.alias("line")),
    )
    data_lines = F.filter(
        lines,
        lambda record: (record["line_no"] > 1) & ~record["line"].isin(*BLANK_LINES),
    )
    return transform(
        data_lines,
        lambda record: record.withField("fields", split_fields(record["line"])),
    )


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """List the symbols that have a CSV file in the folder, even an empty one, without opening any file."""
    return list_symbols_from_files(read_files(spark, folder), folder)


def list_symbols_from_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Like ``list_symbols``, but reuse ``files_df`` so that Spark does not list the files again."""
    empty_files_df = _empty_file_names_df(files_df.sparkSession, folder)
    return (
        files_df.select("symbol")
        .union(empty_files_df.select(extract_symbol(col("file_name"))))
        .dropna()
    )


def extract_symbol(file_name: Column) -> Column:
    """Extract the symbol from a file name, preserving dots, case and leading zeros. Returns null for non-CSV files."""
    return when(
        file_name.endswith(SUFFIX), left(file_name, length(file_name) - len(SUFFIX))
    )


def write_lines(
    df: DataFrame, date_col: str, header: Column, line: Column, folder: str
) -> DataFrame:
    """Write one file per symbol: the ``header``, then one ``line`` per row, ordered by ``date_col``.

    Returns ``(symbol, rows_saved)``, with 0 for a symbol that exceeds the file name length limit.
    """
    sorted_df = df.repartition("symbol").sortWithinPartitions("symbol", date_col)
    lines_df = sorted_df.select(
        concat("symbol", lit(SUFFIX)).alias("file_name"),
        concat(header, lit("\n")).alias("opening"),
        concat(line, lit("\n")).alias("text"),
        col(date_col).alias("position"),
    )
    written_df = write_files(lines_df, folder)
    return written_df.select(
        extract_symbol(col("file_name")).alias("symbol"),
        col("pieces").alias("rows_saved"),
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> str:
    """Write each ``(file_name, body)`` row as a file in ``folder`` and return the folder path."""
    named_files_df = archive_df.filter(col("file_name") != "")
    write_files(
        named_files_df.selectExpr(
            "file_name", "'' AS opening", "body AS text", "0 AS position"
        ),
        folder,
    )
    return folder


def _empty_file_names_df(spark: SparkSession, folder: str) -> DataFrame:
    names_df = create_small_dataframe(
        spark, [(name,) for name in list_empty_files(spark, folder)], "name string"
    )
    return names_df.select(percent_decode(col("name")).alias("file_name"))


def _decode_file_name() -> Column:
    # Decode twice: Spark takes the name from a URI, which adds a layer of percent-encoding to the on-disk name.
    return percent_decode(percent_decode(col("_metadata.file_name")))


def _select_symbol_and_body(scan_df: DataFrame) -> DataFrame:
    csv_files_df = scan_df.filter(_decode_file_name().endswith(SUFFIX))
    return csv_files_df.select(
        extract_symbol(_decode_file_name()).alias("symbol"),
        col("content").cast("string").alias("body"),
    )
