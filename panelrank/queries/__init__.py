"""Entry points of the form ``query(spark, data_dir)`` that run each job and report with the default settings.

``data_dir`` is a folder of landed tables and is treated as read-only. Job output goes to a new folder under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "ingestion",
    "folders",
    "preparation",
    "rankings",
    "evaluation",
    "streams",
    "training",
    "source_steps",
    "series_steps",
    "model_steps",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
