"""Expressions for parsing and formatting CSV files whose columns are defined by per-file headers.

Spark's CSV reader applies one header to all files by position, which silently misaligns values when headers differ.
These expressions look up fields by name instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# Matches a field and its trailing comma. Commas inside quotes are part of the field.
FIELD = r'((?:"(?:[^",]|""|,(?!\z))*+)?[^,]*+),'

# Captures the contents of a quoted field. The closing quote is optional, as the field may be truncated.
QUOTED_TEXT = r'^"((?:[^"]|"")*+)"?'


def split_lines(content: Column) -> Column:
    """Split file content into lines. With CRLF endings, the CR is left for ``split_fields`` to strip."""
    return split(content, "\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Most lines have no quotes and skip the regex."""
    line = rtrim(line, lit("\r"))
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(regexp_replace(field, QUOTED_TEXT, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def header_names(content: Column) -> Column:
    """Parse the column names from a file's first line."""
    return transform(split_fields(substring_index(content, "\n", 1)), unquote)


def header_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first column called ``name``, or -1 if not found."""
    return (array_position(header, name) - 1).cast("int")


def field_at(fields: Column, index: Column) -> Column:
    """Return the unquoted field at ``index``, or null if the line is too short or the index is -1."""
    return unquote(get(fields, index))


def quote(text: Column) -> Column:
    """Escape text as a CSV field. Null becomes empty, and line breaks become spaces to keep a record on one line."""
    escaped = replace(translate(text, "\r\n", "  "), lit('"'), lit('""'))
    return coalesce(
        when(text.rlike('[,"\r\n]'), concat(lit('"'), escaped, lit('"'))), text, lit("")
    )


def number_field(value: Column) -> Column:
    """Format a double as a CSV field that round-trips exactly. Null becomes an empty field."""
    return coalesce(value.cast("string"), lit(""))
