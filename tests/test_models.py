"""Tests for scoring with saved tree models and training new ones."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col
from panelrank.operators.features import impute_medians
from panelrank.operators.trees import Node, TreeModel
from panelrank.plans.ranking import Candidates
from panelrank.plans.training import TrainingMatrix, TrainingSettings, train_evaluate
from panelrank.session import create_small_dataframe
from panelrank.sources import model_store
from tests.comparing import collect_tuples


@pytest.fixture(scope="module")
def dataset(spark):
    """Return a synthetic dataset whose label is derived from ``signal``, with 10% label noise."""
    rng, rows = random.Random(11), []
    for i in range(1000):
        signal = float(rng.randint(-5, 5))
        rare = 1.0 if i % 10 == 0 else None
        label = int((signal > 0) != (rng.random() < 0.1))
        noise = rng.choice([None, rng.random(), rng.random()])
        rows.append(
            (
                f"S{i % 7}",
                date(2020, 1, 1) + timedelta(i),
                noise,
                signal,
                3.0,
                rare,
                label,
                label,
            )
        )
    columns = "noise double, `the.signal` double, constant double, rare double, future_return double, label int"
    return create_small_dataframe(
        spark, rows, f"symbol string, trade_date date, {columns}"
    )


@pytest.mark.parametrize(
    ("missing_left", "for_null"), [(True, -1), (False, 1), (None, 1)]
)
def test_threshold_value_goes_right_and_null_follows_missing_left(
    spark, missing_left, for_null
):
    model = TreeModel(
        [
            [
                Node(1, "x", 2.0, missing_left),
                Node(2, leaf_value=-1.0),
                Node(3, leaf_value=1.0),
            ]
        ],
        ["x"],
    )
    scored_df = create_small_dataframe(
        spark, [(1.9,), (2.0,), (None,)], "x double"
    ).select(model.probability({"x": col("x")}))
    assert [
        math.log(row[0] / (1 - row[0])) for row in scored_df.collect()
    ] == pytest.approx([-1, 1, for_null])


def test_tree_with_hundreds_of_leaves_is_traversed_correctly(spark):
    def build_search_tree(node_no, low, high):
        if high - low == 1:
            return [Node(node_no, leaf_value=low / 1000)]
        middle = (low + high) // 2
        left = build_search_tree(2 * node_no, low, middle)
        right = build_search_tree(2 * node_no + 1, middle, high)
        return [Node(node_no, "x", middle), *left, *right]

    model = TreeModel([build_search_tree(1, 0, 600)], ["x"])
    scored = collect_tuples(
        spark.range(600).select("id", model.probability({"x": col("id")}))
    )
    assert scored == [
        (x, pytest.approx(1 / (1 + math.exp(-x / 1000)))) for x in range(600)
    ]


def test_multi_batch_scores_match_row_by_row_traversal(spark):
    rng = random.Random(4)
    thresholds = [-math.inf, -1.0, 0.0, 2.5, math.inf, math.nan, None]

    def build_random_tree(node_no):
        if node_no > 15 or rng.random() < 0.2:
            return [Node(node_no, leaf_value=rng.gauss(0, 0.3))]
        split = Node(
            node_no, rng.choice("xy"), rng.choice(thresholds), rng.random() < 0.5
        )
        return [
            split,
            *build_random_tree(2 * node_no),
            *build_random_tree(2 * node_no + 1),
        ]

    def traverse(nodes, row, node_no=1):
        node = nodes[node_no]
        if node.feature is None:
            return node.leaf_value
        value = row[node.feature]
        goes_left = (
            node.missing_left
            if value is None
            else node.threshold is not None and value < node.threshold
        )
        return traverse(nodes, row, 2 * node_no + (not goes_left))

    model = TreeModel([build_random_tree(1) for _ in range(20)], ["x", "y"])
    df = spark.range(0, 45_001, 1, 1).selectExpr(
        "nullif(id % 9 - 3, 5) AS x", "nullif(id % 11, 3) / 2 - 1 AS y"
    )
    scored = (
        df.select("x", "y", model.probability({name: col(name) for name in "xy"}))
        .distinct()
        .collect()
    )
    log_odds = [
        sum(
            traverse({node.node_no: node for node in tree}, row) for tree in model.trees
        )
        for row in scored
    ]
    assert len(scored) == 9 * 11
    assert [row.probability for row in scored] == pytest.approx(
        [1 / (1 + math.exp(-value)) for value in log_odds]
    )


def test_candidates_are_imputed_with_own_or_training_medians(spark):
    rows = [("AA", 2.0, None), ("BB", 6.0, None), ("CC", None, None)]
    df = create_small_dataframe(spark, rows, "symbol string, x double, y double")
    model = TreeModel([], ["x", "y", "z"], {"x": 9.0, "y": 8.0, "z": 7.0})
    candidates = Candidates.among(df, ["x", "y"], model)

    def collect_imputed_inputs(imputed_candidates):
        return collect_tuples(
            imputed_candidates.model_inputs()
            .filter(col("symbol") == "CC")
            .drop("symbol")
        )

    assert collect_imputed_inputs(candidates) == [
        ("x", 4, "median"),
        ("y", None, "missing"),
        ("z", 0, "absent"),
    ]
    assert collect_imputed_inputs(candidates.with_training_medians())[:2] == [
        ("x", 9, "median"),
        ("y", 8, "median"),
    ]


def test_load_model_rejects_oversized_model(spark, market_dir, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="nodes"):
        model_store.load_model(spark, f"{market_dir}/model_trees.parquet")


def test_train_test_splits_have_only_selected_features_and_no_nulls(dataset):
    matrix = TrainingMatrix.of(dataset)
    assert (
        matrix.kept_features
        == matrix.part("test").columns[3:]
        == ["noise", "the.signal", "constant"]
    )
    assert [
        matrix.part(split).filter(col("noise").isNotNull()).count()
        for split in ("train", "test")
    ] == [800, 200]
