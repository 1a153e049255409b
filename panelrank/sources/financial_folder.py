"""Read and write the financials folder: one CSV per company, with a row per quarter and company-specific metric columns.

Data is read either in long format ("cells"), ``symbol, report_date, metric, amount, sector``, or in wide format, with a
column per metric between ``report_date`` and ``sector``. Rows without a date are dropped, and duplicate dates are
resolved by keeping the last line.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    explode_outer,
    inline_outer,
    lit,
    map_from_arrays,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    transform,
)

from panelrank.functions import csv_text
from panelrank.functions.dates import format_date, parse_date
from panelrank.functions.names import (
    distinct_column_names,
    feature_name_of,
    quoted,
    text_array,
)
from panelrank.functions.numbers import parse_number
from panelrank.operators.statements import RESERVED_NAMES
from panelrank.operators.versions import REPORT_KEY, newest
from panelrank.sources import symbol_files

CELL_KEY = ("symbol", "report_date", "metric")

# CSV columns that are not treated as metrics, including unnamed columns.
NON_METRIC_COLUMNS = (*RESERVED_NAMES, "")

# Practical limit on the number of metric columns in a wide table. The long format has no such limit.
MAX_WIDE_METRICS = 10_000


def parse_cells(files_df: DataFrame) -> DataFrame:
    """Parse ``(symbol, body)`` files into long format, including null amounts."""
    quarters_df = _parse_quarters(
        _with_metric_names(files_df), col("header"), col("metrics"), "metrics"
    )
    cell = explode_outer(map_from_arrays("metrics", "amounts")).alias(
        "metric", "amount"
    )
    return quarters_df.select("symbol", "report_date", cell, "sector").dropna(
        subset="metric"
    )


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder in long format, including null amounts."""
    return parse_cells(symbol_files.read_files(spark, folder))


def read_wide(
    spark: SparkSession, folder: str, max_metrics: int = MAX_WIDE_METRICS
) -> DataFrame:
    """Read a folder as a wide table with one column per metric. Metrics missing from a company's file are null."""
    return parse_wide(symbol_files.read_files(spark, folder), max_metrics)


def parse_wide(files_df: DataFrame, max_metrics: int = MAX_WIDE_METRICS) -> DataFrame:
    """Parse ``(symbol, body)`` files into a wide table of all metrics in their headers."""
    return parse_metrics(
        files_df, discover_metrics(parse_headers(files_df), (), max_metrics)
    ).drop("metric_count")


def parse_metrics(
    files_df: DataFrame, columns: Mapping[str, str], strict_dates: bool = False
) -> DataFrame:
    """Parse the metrics in ``columns`` into a wide table, with each row's non-null count as ``metric_count``."""
    quarters_df = _parse_quarters(
        _with_metric_names(files_df),
        col("header"),
        text_array(columns),
        strict_dates=strict_dates,
    )
    return _expand_metric_columns(
        quarters_df,
        columns.values(),
        "array_size(array_compact(amounts)) AS metric_count",
        "sector",
    )


def parse_features(files_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse only a model's ``features`` into a wide table, using each file's first column matching the feature name.

    ``_named`` lists the features present in the header of the company's file.
    """
    normalized_df = _with_metric_names(files_df).withColumn(
        "names", transform("header", feature_name_of)
    )
    matched_df = normalized_df.withColumn(
        "_named", array_intersect("names", text_array(features))
    )
    quarters_df = _parse_quarters(
        matched_df, col("names"), text_array(features), "_named"
    )
    return _expand_metric_columns(quarters_df, features, "_named", "sector")


def parse_headers(files_df: DataFrame) -> DataFrame:
    """Return ``(symbol, metric)`` for every metric in each file's header, even if the file has no data rows."""
    return (
        _with_metric_names(files_df)
        .select("symbol", explode_outer("metrics").alias("metric"))
        .dropna(subset="metric")
    )


def discover_metrics(
    df: DataFrame,
    other_columns: Iterable[str] = (),
    max_metrics: int = MAX_WIDE_METRICS,
) -> dict[str, str]:
    """Map each distinct ``metric``, in sorted order, to a column name that does not collide with ``other_columns``."""
    metric_rows = df.select("metric").distinct().orderBy("metric").take(max_metrics + 1)
    if len(metric_rows) > max_metrics:
        counts_df = df.groupBy("symbol").agg(count_distinct("metric").alias("metrics"))
        symbol, metric_count = counts_df.orderBy(desc("metrics"), "symbol").first()
        raise ValueError(
            f"There are more than {max_metrics} metrics, and {symbol}{symbol_files.SUFFIX} names {metric_count} of them; "
            "mend that file, raise max_metrics or work with cells"
        )
    metrics = [row.metric for row in metric_rows]
    return dict(
        zip(
            metrics,
            distinct_column_names(
                metrics, (*NON_METRIC_COLUMNS, "metric_count", *other_columns)
            ),
        )
    )


def cells_to_wide(cells_df: DataFrame) -> DataFrame:
    """Pivot long-format cells to one row per company and quarter, with a column per metric."""
    columns = discover_metrics(cells_df)
    other_columns = cells_df.drop(*CELL_KEY, "amount").columns
    by_metric = map_from_entries(collect_list(struct("metric", "amount"))).alias(
        "by_metric"
    )
    amounts = transform(text_array(columns), lambda metric: col("by_metric")[metric])
    quarters_df = (
        cells_df.groupBy("symbol", "report_date", *other_columns)
        .agg(by_metric)
        .withColumn("amounts", amounts)
    )
    return _expand_metric_columns(quarters_df, columns.values(), *other_columns)


def write_financials(metrics_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite only the files of the symbols in ``metrics_df``. Returns ``(symbol, rows_saved)``.

    Each input row describes one CSV column: ``symbol, sector, quarters, metric, amounts`` and its column ``position``.
    A company's rows come from three statements, so aggregating them needs no more memory than those statements did.
    Companies with no quarters are skipped, leaving their existing files unchanged.
    """
    fields = transform("amounts", csv_text.number_field).alias("fields")
    column_structs = collect_list(
        struct("position", csv_text.quote(col("metric")).alias("name"), fields)
    )
    valid_df = metrics_df.filter(
        ~col("metric").isin(*NON_METRIC_COLUMNS) & (array_size("quarters") > 0)
    )
    companies_df = valid_df.groupBy("symbol", "sector", "quarters").agg(
        sort_array(column_structs).alias("columns")
    )

    def format_line(quarter: Column, quarter_index: Column) -> Column:
        amounts = transform("columns", lambda column: column["fields"][quarter_index])
        csv_fields = (
            csv_text.quote(col("symbol")),
            format_date(quarter),
            amounts,
            csv_text.quote(col("sector")),
        )
        return struct(
            quarter.alias("report_date"), concat_ws(",", *csv_fields).alias("line")
        )

    header = concat_ws(",", lit("symbol,report_date"), "columns.name", lit("sector"))
    files_df = companies_df.select(
        "symbol",
        header.alias("header"),
        transform("quarters", format_line).alias("lines"),
    )
    lines_df = files_df.select("symbol", "header", inline_outer("lines"))
    return symbol_files.write_lines(
        lines_df, "report_date", col("header"), col("line"), folder
    )


def _with_metric_names(files_df: DataFrame) -> DataFrame:
    with_header_df = files_df.withColumn("header", csv_text.header_names(col("body")))
    return with_header_df.withColumn(
        "metrics", array_except("header", lit(list(NON_METRIC_COLUMNS)))
    )


def _parse_quarters(
    files_df: DataFrame,
    column_names: Column,
    metrics: Column,
    *extra_columns: str,
    strict_dates: bool = False,
) -> DataFrame:
    """Return one row per file and date, with the ``amounts`` of ``metrics``, looked up by name in ``column_names``."""
    header, fields = col("header"), col("fields")
    indexed_df = files_df.withColumns(
        {
            "date_at": csv_text.header_index(header, "report_date"),
            "sector_at": csv_text.header_index(header, "sector"),
            "wanted_at": transform(
                metrics, lambda metric: csv_text.header_index(column_names, metric)
            ),
        }
    )
    raw_amounts = transform(
        "wanted_at", lambda position: csv_text.field_at(fields, position)
    )
    parsed_df = symbol_files.parse_data_lines(indexed_df).withColumns(
        {
            "report_date": parse_date(
                csv_text.field_at(fields, col("date_at")), strict_dates
            ),
            "amounts": transform(raw_amounts, parse_number),
            "sector": nullif(csv_text.field_at(fields, col("sector_at")), lit("")),
        }
    )
    return newest(
        parsed_df.dropna(subset="report_date"),
        REPORT_KEY,
        ["line_no"],
        ["amounts", "sector", *extra_columns],
    )


def _expand_metric_columns(
    quarters_df: DataFrame, columns: Iterable[str], *extra_exprs: str
) -> DataFrame:
    amount_exprs = (
        f"amounts[{position}] AS {quoted(name)}"
        for position, name in enumerate(columns)
    )
    return quarters_df.selectExpr(*REPORT_KEY, *amount_exprs, *extra_exprs)
