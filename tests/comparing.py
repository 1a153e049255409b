"""Helpers for comparing tables regardless of row order."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrank.queries import all_queries


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{all_queries()[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance to allow for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"{name} differs"


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_col_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    renamed_table = table.rename_columns(
        [f"c{index}" for index in range(table.num_columns)]
    )
    return renamed_table.sort_by(
        [(f"c{index}", "ascending") for index in sort_col_indices]
    ).rename_columns(table.schema.names)
