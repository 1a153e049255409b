"""Column name helpers. Vendor metric names can contain spaces, dots, commas and brackets."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, lower, translate


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name; ``F.col`` would treat a dot as nested field access."""
    return expr(quoted(name))


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr(f"CAST(array({', '.join(map(quoted, names))}) AS array<double>)")


def text_array(names: Iterable[str]) -> Column:
    """Build a constant string array without a separate Spark call for each element."""
    return from_json(lit(json.dumps(list(names))), "array<string>")


def feature_name(metric: str) -> str:
    """Normalise a vendor metric name to a model feature name, e.g. ``Net Income`` to ``net_income``."""
    return metric.lower().replace(" ", "_")


def feature_name_of(metric: Column) -> Column:
    """Apply the ``feature_name`` normalisation to a column of metric names."""
    return translate(lower(metric), " ", "_")


def distinct_column_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Return a unique column name for each of ``names``, adding a numeric suffix only on collision.

    Spark column names are case-insensitive, so ``net income`` after ``Net Income`` becomes ``net income (2)``.
    """
    used_names = {name.lower() for name in reserved_names}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name} ({suffix})"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
