"""Check ordering, medians, splits and metrics against brute-force results on the small- and large-group code paths."""

import itertools
import random
import statistics
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from panelrank.operators import brackets, quantiles
from panelrank.operators.cleaning import nullify_non_finite
from panelrank.operators.features import (
    dense_features,
    feature_columns,
    learn_medians,
    learn_medians_by_subset,
)
from panelrank.operators.ordering import with_average_rank, with_running_totals
from panelrank.operators.quantiles import approx_medians, exact_medians
from panelrank.operators.splits import with_chronological_split, with_positional_split
from panelrank.plans.quality import estimate_feed_size
from panelrank.session import create_small_dataframe
from tests.comparing import collect_tuples
from tests.market import INF

SCORED_SCHEMA = "label int, probability double"


@pytest.fixture(autouse=True)
def keep_small_partitions_apart(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def pairwise_auc(rows):
    positives, negatives = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    return statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_running_totals_handle_multiple_partitions_and_null_groups(
    spark, any_group_size
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), key, rng.randint(-3, 9))
        for key in range(400)
    ]
    df = create_small_dataframe(
        spark, rows, "team string, key int, amount bigint"
    ).repartition(5)
    totals_df = with_running_totals(
        df, ["team"], [desc("key")], {"total": col("amount")}
    )
    expected = [
        (key, sum(row[2] for row in rows[key:] if row[0] == team))
        for team, key, _ in rows
    ]
    assert collect_tuples(totals_df, "key", "total") == expected


def test_tied_values_share_their_average_rank(spark, any_group_size):
    rng = random.Random(2)
    rows = [
        (key, key % 2, rng.choice([0.0, -0.0, 0.0, rng.random()])) for key in range(200)
    ]
    ranked_df = with_average_rank(
        create_small_dataframe(spark, rows, "key int, team int, value double"),
        ["team"],
        "value",
        "rank",
    )
    assert collect_tuples(ranked_df, "key", "rank") == list(
        pd.DataFrame(rows).groupby(1)[2].rank().items()
    )


def test_medians_are_exact_across_group_sizes_and_distributions(spark, any_group_size):
    rng = random.Random(3)
    rows = [
        (
            size,
            rng.gauss(0, 1),
            float(position < size // 2),
            rng.choice([None, 5.0, 5.0, rng.random()]),
            None,
        )
        for size in [*range(1, 12), 333, 334, 667, 1000, 20_000, 20_001]
        for position in range(size)
    ]
    features = ["spread", "two halves", "mostly.one", "empty"]
    df = create_small_dataframe(
        spark, rows, "size int, " + ", ".join(f"`{name}` double" for name in features)
    ).repartition(7)

    expected = []
    for size, group in itertools.groupby(rows, key=lambda row: row[0]):
        for name, values in zip(features, list(zip(*group))[1:]):
            non_null = [value for value in values if value is not None]
            expected.append(
                (
                    size,
                    name,
                    len(non_null),
                    statistics.median(non_null) if non_null else None,
                )
            )
    assert collect_tuples(exact_medians(df, features, ["size"])) == sorted(expected)


def test_medians_return_one_row_per_feature_for_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], "a double")
    assert (
        collect_tuples(exact_medians(empty_df, ["a"]))
        == collect_tuples(approx_medians(empty_df, ["a"]))
        == [("a", 0, None)]
    )


def test_feature_with_exactly_80_percent_nulls_is_pruned(spark):
    rows = zip(
        ["AA"] * 5,
        [1.0, 2.0, 3.0, 10.0, INF],
        [7.0, None, None, None, None],
        [0.1] * 5,
        [1] * 5,
    )
    schema = "sector string, a double, b double, future_return double, label int"
    df = nullify_non_finite(create_small_dataframe(spark, rows, schema))
    assert feature_columns(df) == ["a", "b"]
    assert learn_medians(df, dense_features(df, ["a", "b"])) == {"a": 2.5}


def test_wide_table_is_pruned_then_scanned_in_column_batches(
    spark, large_groups, monkeypatch
):
    names, feature_batches = list("edcba"), []

    def exact_medians_spy(df, features, **kwargs):
        feature_batches.append(features)
        return exact_medians(df, features, **kwargs)

    monkeypatch.setattr("panelrank.operators.features.exact_medians", exact_medians_spy)
    monkeypatch.setattr("panelrank.operators.features.FEATURES_PER_SCAN", 2)
    exprs = "id", "if(id = 0, 7, NULL)", "if(id < 2, id, NULL)", "NULL", "-id"
    df = spark.range(5).selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in zip(names, exprs))
    )
    assert list(learn_medians(df, names, max_ratio=0.8).items()) == [
        ("e", 2.0),
        ("c", 0.5),
        ("a", -2.0),
    ]
    assert sorted(feature_batches) == [["a"], ["e", "c"]]


def test_medians_for_overlapping_subsets_use_shared_scans(
    spark, large_groups, monkeypatch
):
    df = spark.range(3_001).selectExpr(
        "id", "id + hash(id) / 1e7 AS a", "if(id > 900, double(id % 7), NULL) AS b"
    )
    subsets = [
        F.expr(predicate)
        for predicate in ("id < 1000", "nullif(id, 5) < 2000", "id < 0", "id > 500")
    ]
    subset_pdfs = [df.where(subset).select("a", "b").toPandas() for subset in subsets]
    expected = [
        {name: pdf[name].median() for name in pdf if pdf[name].isna().mean() < 0.8}
        for pdf in subset_pdfs
    ]
    assert list(map(len, expected)) == [1, 2, 0, 2]
    monkeypatch.setattr(
        "panelrank.operators.features.learn_medians",
        lambda *_: pytest.fail("A subset was read alone"),
    )
    assert learn_medians_by_subset(df, ["a", "b"], subsets, max_ratio=0.8) == expected


@pytest.mark.parametrize(
    ("count", "share", "train"),
    [(0, 0.8, 0), (1, 0.8, 0), (7, 0.8, 5), (100, 0.57, 57)],
)
def test_positional_split_rounds_train_size_down(spark, count, share, train):
    keys = sorted(
        (symbol, date(2024, 1, 1) + timedelta(offset))
        for offset, symbol in zip(range(count), "bAÉ " * 25)
    )
    split_df = with_positional_split(
        create_small_dataframe(spark, keys[::-1], "symbol string, trade_date date"),
        share,
    )
    assert collect_tuples(split_df) == [
        (*key, "train" if position < train else "test")
        for position, key in enumerate(keys)
    ]


def test_training_outcomes_do_not_overlap_test_period(spark):
    rows = [
        (symbol, date(2024, 1, day), date(2024, 1, day + 2))
        for day in range(1, 8)
        for symbol in "AB"
    ]
    split_df = with_chronological_split(
        create_small_dataframe(
            spark, rows, "symbol string, trade_date date, outcome_date date"
        )
    )
    splits_by_day = [
        split
        for _, split in collect_tuples(
            split_df.select("trade_date", "split").distinct()
        )
    ]
    assert splits_by_day == ["train", "train", "train", "gap", "gap", "test", "test"]


def test_feed_size_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    key_exprs = (
        "string(id div 6) AS symbol",
        "DATE '2024-01-01' + int(id % 6) AS trade_date",
    )
    bars = spark.range(300_000).selectExpr(*key_exprs)
    baseline = estimate_feed_size(bars).first()
    with_duplicates = estimate_feed_size(
        bars.union(bars.where("symbol < '3'")).repartition(3)
    ).first()
    assert (baseline.symbol_count, baseline.symbol_days) == pytest.approx(
        (50_000, 300_000), rel=0.05
    )
    assert (with_duplicates.symbol_count, with_duplicates.symbol_days) == (
        baseline.symbol_count,
        baseline.symbol_days,
    )


def make_skewed_df(spark):
    """Build increasing, heavily tied, binary, sparse and all-null columns, too long for a task to retain every value."""
    return spark.range(0, 120_002, 1, 3).selectExpr(
        "exp(id / 1e4) AS rising",
        "if(id % 3 = 0, hash(id) / 7, 0) AS tied",
        "double(id % 2) AS halves",
        "if(id % 1000 = 0, hash(id), NULL) AS sparse",
        "double(NULL) AS absent",
    )


def test_subset_medians_have_tight_bounds_without_per_value_sketch_updates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quantiles,
        "_sketches",
        lambda *_: pytest.fail("The values were sketched one by one"),
    )
    monkeypatch.setattr(brackets, "SUMMARIES_PER_MERGE", 2)
    monkeypatch.setattr(brackets, "COLUMNS_PER_SORT", 10)
    df = make_skewed_df(spark)
    subsets = [col("rising") < 500, col("halves") == 1]
    subset_pdfs = [df.where(subset).toPandas() for subset in subsets]
    actual = quantiles.exact_medians_by_subset(
        df, df.columns, subsets, 120_002
    ).collect()
    assert {
        (row.subset_no, row.feature): (row.value_count, row.median) for row in actual
    } == {
        (subset_no, name): (values.count(), values.median() if values.count() else None)
        for subset_no, pdf in enumerate(subset_pdfs)
        for name, values in pdf.items()
    }
    for row in brackets.find_median_brackets(df, ["rising"], subsets):
        assert (
            subset_pdfs[row.subset_no].rising.between(row.low, row.high).mean()
            < 2 * brackets.RANK_ERROR
        )


def test_large_table_medians_avoid_per_value_sketch_updates(
    spark, large_groups, monkeypatch
):
    monkeypatch.setattr(
        quantiles,
        "_sketches",
        lambda *_: pytest.fail("The values were sketched one by one"),
    )
    df = make_skewed_df(spark)
    expected = {
        name: values.median() if values.count() else None
        for name, values in df.toPandas().items()
    }
    assert learn_medians(df, df.columns) == expected
