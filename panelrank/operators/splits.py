"""Split a dataset into training and test sets without a global sort.

Each split derives its boundary from row counts per symbol or date, then assigns rows with a simple comparison. The
input is scanned more than once and should be materialized or checkpointed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when, zeroifnull

from panelrank.defaults import TRAIN_SHARE
from panelrank.functions.series import series_window
from panelrank.operators.ordering import with_running_totals
from panelrank.session import broadcast_if_small, checkpoint

TRAIN, GAP, TEST = "train", "gap", "test"


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the named split."""
    return col("split") == name


def with_positional_split(
    df: DataFrame, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``split``: 'train' for the first ``train_fraction`` of rows by symbol and date (rounded down), else 'test'.

    This holds out symbols rather than a time period, and one symbol may appear in both splits.
    """
    boundary = _find_split_boundary(df, "symbol", train_fraction)
    if boundary is None:
        return df.withColumn("split", lit(TEST))
    boundary_symbol_dates = (
        df.filter(col("symbol") == boundary.symbol)
        .select("trade_date")
        .orderBy("trade_date")
    )
    first_test_date = (
        boundary_symbol_dates.limit(boundary.rows_before + 1)
        .agg(F.max("trade_date"))
        .first()[0]
    )
    symbol = col("symbol")
    is_train = (symbol < boundary.symbol) | (
        (symbol == boundary.symbol) & (col("trade_date") < first_test_date)
    )
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def with_chronological_split(
    df: DataFrame, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Split rows with a known outcome into training and test sets by date.

    The test period starts on the date of the first row after ``train_fraction``, so no date spans both sets. Earlier
    rows whose ``outcome_date`` falls in the test period are marked as 'gap' to prevent label leakage.
    """
    boundary = _find_split_boundary(df, "trade_date", train_fraction)
    if boundary is None:
        return df.withColumn("split", lit(TEST))
    split = when(col("trade_date") >= boundary.trade_date, TEST).when(
        col("outcome_date") < boundary.trade_date, TRAIN
    )
    return df.withColumn("split", split.otherwise(GAP))


def with_series_row_number(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` per symbol. Needs no extra shuffle or sort if applied right after the other windows."""
    return df.withColumn("row_no", row_number().over(series_window()))


def with_global_row_number_and_split(
    df: DataFrame, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Convert ``row_no`` from ``with_series_row_number`` to a global row number by adding a per-symbol offset.

    The same ``split`` as in ``with_positional_split`` is derived from that number, so rows are counted only once.
    """
    counts, train_count = _cumulative_counts(df, "symbol", train_fraction)
    offsets = broadcast_if_small(
        counts.select("symbol", (col("through") - col("count")).alias("_earlier"))
    )
    numbered = (
        df.join(offsets, "symbol")
        .withColumn("row_no", col("row_no") + col("_earlier"))
        .drop("_earlier")
    )
    return numbered.withColumn(
        "split", when(col("row_no") <= train_count, TRAIN).otherwise(TEST)
    )


def _cumulative_counts(
    df: DataFrame, key: str, train_fraction: float
) -> tuple[DataFrame, int]:
    """Return the ``count`` and cumulative count (``through``) per ``key``, and the training row count, rounded down."""
    if not 0 <= train_fraction < 1:
        raise ValueError(
            f"The training share must be at least 0 and below 1, not {train_fraction}"
        )
    counts = checkpoint(df.groupBy(key).count())
    key_count, total_rows = counts.agg(count("*"), zeroifnull(F.sum("count"))).first()
    running_totals = with_running_totals(
        counts, [], [key], {"through": col("count")}, group_rows=key_count
    )
    return running_totals, int(Fraction(str(train_fraction)) * total_rows)


def _find_split_boundary(df: DataFrame, key: str, train_fraction: float) -> Row | None:
    """Find the ``key`` of the first row after ``train_fraction``. ``rows_before`` counts earlier rows with that key."""
    running_totals, train_count = _cumulative_counts(df, key, train_fraction)
    candidates = running_totals.withColumn(
        "rows_before", train_count - (col("through") - col("count"))
    )
    return candidates.filter(
        (col("rows_before") >= 0) & (col("through") > train_count)
    ).first()
