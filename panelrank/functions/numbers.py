"""Numeric expressions. The library always represents missing values as null, never as NaN or infinity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

# Matches a decimal number with optional sign, exponent and surrounding spaces, but no thousands separators.
DECIMAL_NUMBER = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, or null. A plain cast would also accept ``inf``, ``1d`` and hexadecimal."""
    return when(text.rlike(DECIMAL_NUMBER), finite(text.try_cast("double")))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_decimals(value: Column, decimals: int) -> Column:
    """Round half away from zero in floating point; Spark's ``round`` converts via strings and is far slower.

    Values too large to represent that many decimal places are returned unchanged.
    """
    scale = 10.0**decimals
    scaled = value * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    rounded = when(is_tie, scaled + signum(value) * 0.5).otherwise(rint(scaled))
    return when(F.abs(value) < 2.0**53 / scale, rounded / scale + 0.0).otherwise(value)


def count_nulls(columns: Sequence[Column]) -> Column:
    """Count the nulls in each row across the given columns."""
    return sum((column.isNull().cast("int") for column in columns), lit(0))


def format_score(score: Column) -> Column:
    """Format a probability or metric to four decimal places."""
    return when(score.isNotNull(), format_string("%.4f", score))
