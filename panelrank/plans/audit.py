"""Audit every file in the two CSV folders, and the lines and cells that a build would silently drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    col,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelrank.functions import csv_text
from panelrank.functions.dates import parse_date
from panelrank.functions.numbers import parse_number
from panelrank.operators.cleaning import stack_by_name
from panelrank.reporting import report
from panelrank.session import materialize
from panelrank.sources import financial_folder, price_folder, symbol_files
from panelrank.sources.stored_table import StoredTable

FILE_KEY = ["folder", "file_name"]
LINE_STATUSES = ("kept", "undated", "superseded")


def audit_folders(
    prices_dir: str, financials_dir: str, quarantine: StoredTable
) -> DataFrame:
    """Return each file's status, line counts (kept, undated, superseded), invalid cell count and last date.

    A line is superseded if a later line in the same file has the same date. An invalid ('junk') cell is a non-empty
    numeric field of a kept line that fails to parse. The status is the first match among 'ignored' (not a CSV file),
    'empty' (no data lines), 'unusable' (no kept lines), 'damaged' (any line or cell rejected) and 'ok'.

    Every rejected line and cell is written to ``quarantine`` with its file, line number, reason, column and text.
    """
    spark = quarantine.spark
    metrics = array_except("header", lit(list(financial_folder.NON_METRIC_COLUMNS)))
    price_files = symbol_files.read_all_files(spark, prices_dir).withColumn(
        "folder", lit("prices")
    )
    financial_files = symbol_files.read_all_files(spark, financials_dir).withColumn(
        "folder", lit("financials")
    )
    files = materialize(
        stack_by_name(
            _audit_files(price_files, "date", lit(list(price_folder.NUMERIC_COLUMNS))),
            _audit_files(financial_files, "report_date", metrics),
        )
    )
    quarantine.replace(files.select(*FILE_KEY, inline("losses")))

    count_columns = [f"{line_status}_lines" for line_status in LINE_STATUSES]
    dropped_lines = col("undated_lines") + col("superseded_lines")
    status = (
        when(~col("file_name").endswith(symbol_files.SUFFIX), "ignored")
        .when(col("kept_lines") + dropped_lines == 0, "empty")
        .when(col("kept_lines") == 0, "unusable")
        .when(dropped_lines + col("junk_cells") > 0, "damaged")
        .otherwise("ok")
    )
    audited = files.select(
        *FILE_KEY, status.alias("status"), *count_columns, "junk_cells", "last_date"
    )
    summary = audited.groupBy("folder", "status").count().orderBy("folder", "status")
    report(f"Files, with what they lose in {quarantine.folder}", summary)
    return audited


def _audit_files(
    files: DataFrame, date_column: str, numeric_columns: Column
) -> DataFrame:
    """Return each file's counts and rejections (``losses``). The input has one row per file, so there is no shuffle."""
    header, lines = col("header"), col("lines")
    indexed = files.withColumn(
        "header", csv_text.header_names(col("body"))
    ).withColumns(
        {
            "date_at": csv_text.header_index(header, date_column),
            "numbers_at": transform(
                numeric_columns, lambda name: csv_text.header_index(header, name)
            ),
        }
    )
    # After sorting by date and line number, a superseded line is followed by a line with the same date.
    parsed = indexed.withColumn(
        "lines", sort_array(transform(symbol_files.records(col("body")), _parse_record))
    )

    def with_status(line: Column, index: Column) -> Column:
        is_superseded = get(lines, index + 1)["day"] == line["day"]
        status = (
            when(line["day"].isNull(), "undated")
            .when(is_superseded, "superseded")
            .otherwise("kept")
        )
        return line.withField("fate", status)

    def count_matches(entries: Column, value: str) -> Column:
        return size(F.filter(entries, lambda entry: entry == value)).cast("long")

    classified = parsed.select(*FILE_KEY, transform(lines, with_status).alias("lines"))
    return classified.withColumn("losses", flatten(transform(lines, _losses))).select(
        *FILE_KEY,
        *(
            count_matches(lines["fate"], status).alias(f"{status}_lines")
            for status in LINE_STATUSES
        ),
        count_matches(col("losses.reason"), "junk").alias("junk_cells"),
        array_max(lines["day"]).alias("last_date"),
        "losses",
    )


def _parse_record(record: Column) -> Column:
    def get_cell(index: Column) -> Column:
        text = csv_text.field_at(record["fields"], index)
        return struct(get("header", index).alias("column_name"), text.alias("text"))

    def is_invalid_number(cell: Column) -> Column:
        return (cell["text"] != "") & parse_number(cell["text"]).isNull()

    parsed_date = parse_date(csv_text.field_at(record["fields"], col("date_at"))).alias(
        "day"
    )
    invalid_cells = F.filter(
        transform("numbers_at", get_cell), is_invalid_number
    ).alias("junk")
    return struct(
        parsed_date,
        record["line_no"].alias("line_no"),
        record["line"].alias("text"),
        invalid_cells,
    )


def _losses(line: Column) -> Column:
    def build_rejection(reason: Column, column_name: Column, text: Column) -> Column:
        fields = {
            "line_no": line["line_no"],
            "reason": reason,
            "column_name": column_name,
            "text": text,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    rejected_cells = transform(
        line["junk"],
        lambda cell: build_rejection(lit("junk"), cell["column_name"], cell["text"]),
    )
    rejected_line = array(
        build_rejection(line["fate"], lit(None).cast("string"), line["text"])
    )
    return when(line["fate"] == "kept", rejected_cells).otherwise(rejected_line)
