"""Transfer many numeric columns to Python. Spark serialises one array to Arrow much faster than separate columns."""

import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_columns(columns: Iterable[Column]) -> Column:
    """Pack the columns into a single array of doubles."""
    return array(*columns).cast("array<double>")


def unpack_columns(batches: Sequence[pa.ListArray], num_columns: int) -> list[pa.Array]:
    """Unpack ``pack_columns`` output into ``num_columns`` arrays, concatenating batches and preserving nulls."""

    def to_columnar(values: pa.ChunkedArray) -> np.ndarray:
        return np.ascontiguousarray(
            values.to_numpy().reshape(sum(map(len, batches)), num_columns).T
        )

    values = pa.chunked_array([batch.flatten() for batch in batches])
    null_masks = (
        to_columnar(values.is_null()) if values.null_count else [None] * num_columns
    )
    return [
        pa.array(column, mask=mask)
        for column, mask in zip(to_columnar(values), null_masks)
    ]
