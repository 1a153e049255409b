"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so it is not inlined into later filters and projections."""
    return explode(array(expr))
