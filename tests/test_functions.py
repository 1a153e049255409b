import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array_join, col, lit, transform

from panelrank.functions import csv_text
from panelrank.functions.dates import cutoff_date, parse_date
from panelrank.functions.names import distinct_column_names
from panelrank.functions.numbers import (
    finite,
    format_score,
    parse_number,
    round_decimals,
)
from panelrank.session import create_small_dataframe
from tests.market import INF, NAN


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "10": 10,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7,
        "1.5E3": 1500,
        "0700": 700,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1,000",
        "(2)",
        "inf",
        "NaN",
        "1d",
        "0x10",
        "1e",
        "1e999",
        "1\n",
        "1 2",
        "١",
    ]
    assert apply_to_values(spark, parse_number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "29/02/2024",
        "2024-02",
        " 2024-02-29",
        "0000-01-01",
        "TTM",
    ]
    parsed = apply_to_values(
        spark, parse_date, ["2024-02-29", "2024-02-29 23:59:00-05:00", *invalid_inputs]
    )
    assert parsed == [date(2024, 2, 29)] * 2 + [None] * len(invalid_inputs)


def test_strict_parse_date_rejects_malformed_text_but_allows_null_and_empty(spark):
    def parse_date_strict(text):
        return parse_date(text, strict=True)

    assert apply_to_values(spark, parse_date_strict, ["2024-02-29", "", None]) == [
        date(2024, 2, 29),
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Not a date: TTM"):
        apply_to_values(spark, parse_date_strict, ["TTM"])


def test_cutoff_date_subtracts_fixed_days_not_calendar_year():
    assert cutoff_date(date(2024, 6, 1)) == date(2023, 6, 2)


def test_non_finite_values_are_null(spark):
    assert apply_to_values(
        spark, finite, [0.0, -1e308, NAN, INF, -INF, None], "double"
    ) == [0, -1e308, None, None, None, None]


def test_rounds_half_away_from_zero_and_preserves_large_values(spark):
    values = [0.125, -0.125, 0.375, 0.1249, 1e300, None]
    rounded = apply_to_values(
        spark, lambda value: round_decimals(value, 2), values, "double"
    )
    assert rounded == [0.13, -0.13, 0.38, 0.12, 1e300, None]


def test_format_score_uses_four_decimal_places(spark):
    assert apply_to_values(spark, format_score, [0.5, 0.123456, None], "double") == [
        "0.5000",
        "0.1235",
        None,
    ]


def test_case_insensitive_column_name_collisions_get_numeric_suffixes():
    assert distinct_column_names(["A", "a", "A (2)", "Close"], ["close"]) == [
        "A",
        "a (2)",
        "A (2) (2)",
        "Close (2)",
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a é,"\\', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_field_splitting_and_quoting_match_stdlib_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        apply_to_values(
            spark,
            lambda line: transform(csv_text.split_fields(line), csv_text.unquote),
            lines,
        )
        == records
    )
    serialized_lines = apply_to_values(
        spark,
        lambda row: array_join(transform(row, csv_text.quote), ","),
        records,
        "array<string>",
    )
    assert serialized_lines == lines


def test_parses_truncated_and_very_long_quoted_fields(spark):
    long_text = 'x, ""y"" ' * 20_000
    lines = ['1,"Travel, Lei', f'1,"{long_text}",2']
    fields = apply_to_values(
        spark,
        lambda line: csv_text.field_at(csv_text.split_fields(line), lit(1)),
        lines,
    )
    assert fields == ["Travel, Lei", long_text.replace('""', '"')]
