"""Tests for histogram-based training on pre-binned training sets. All data is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelrank.functions.transfer import pack_columns, unpack_columns
from panelrank.operators.trees import Node, TreeModel, predict_probabilities
from panelrank.plans.training import TrainingSettings, train_evaluate

MEDIANS = {"x": 3.0, "y": 2.0, "z": 1.0}


def make_training_df(spark, num_rows, num_partitions=2):
    features_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "string(id % 100) AS symbol",
        "DATE '2020-01-01' + int(id div 100) AS trade_date",
        "double(nullif(pmod(hash(id, 1), 8), 7)) AS x",
        "double(pmod(hash(id, 2), 5)) AS y",
        "double(pmod(hash(id, 3), 3)) AS z",
        "hash(id, 4) / 1e9 AS noise",
    )
    return features_df.withColumn(
        "label", F.expr("int(sin(nvl(x, 3) + y * z) + noise > 0.2)")
    )


def test_log_loss_aggregates_multiple_batches_without_overflow(spark, monkeypatch):
    df = make_training_df(spark, 45_000, 1)
    output_dfs = []
    map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: output_dfs.append(map_in_arrow(*args)) or output_dfs[-1],
    )
    model = TreeModel(
        [[Node(1, "y", 2.0), Node(2, leaf_value=-0.5), Node(3, leaf_value=900.0)]],
        ["y"],
        {"y": 2.0},
    )
    pdf = df.select("y", "label").toPandas()
    expected = np.logaddexp(
        0, (1 - 2 * pdf.label) * np.where(pdf.y < 2, -0.5, 900)
    ).mean()
    assert model.log_loss_by_step(df) == pytest.approx([expected], rel=1e-12)
    assert [row.rows for row in output_dfs[0].collect()] == [40_000, 5_000]


def test_learning_curve_resumes_after_known_losses(spark):
    trees = [
        [Node(1, "y", float(i)), Node(2, leaf_value=-0.1), Node(3, leaf_value=0.2)]
        for i in range(4)
    ]
    model = TreeModel(trees, ["y"], {"y": 2.0})
    df = make_training_df(spark, 200)
    assert model.log_loss_by_step(df, known=3) == model.log_loss_by_step(df)[3:]


def test_pack_unpack_round_trip_preserves_nulls(spark):
    df = make_training_df(spark, 50).select("x", "y", "noise")
    packed = (
        df.select(pack_columns(map(col, df.columns)))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    unpacked = unpack_columns([packed[:7], packed[7:7], packed[7:]], 3)
    assert [column.to_pylist() for column in unpacked] == list(
        df.toArrow().to_pydict().values()
    )


def test_model_passes_features_to_python_as_single_array_column(spark, monkeypatch):
    df = make_training_df(spark, 3_000, 1)
    input_dfs = []
    map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: input_dfs.append(args[0]) or map_in_arrow(*args),
    )
    trees = [
        [Node(1, name, 2.0), Node(2, leaf_value=0.0), Node(3, leaf_value=0.0)]
        for name in MEDIANS
    ]
    assert TreeModel(trees, list(MEDIANS), MEDIANS).log_loss_by_step(
        df
    ) == pytest.approx([np.log(2)] * 3, rel=1e-12)
    assert [dtype for _, dtype in input_dfs[0].dtypes] == ["int", "array<double>"]


def test_multiple_models_are_scored_in_one_pass(spark, capsys):
    def make_stump(feature, threshold):
        return [
            Node(1, feature, threshold, True),
            Node(2, leaf_value=-1.0),
            Node(3, leaf_value=0.5),
        ]

    ensembles = (
        [make_stump("x", 2.0), make_stump("y", 3.0)],
        [[Node(1, leaf_value=0.25)]],
        [make_stump("x", 5.0)],
    )
    scores = predict_probabilities(
        [TreeModel(trees, ["x", "y"]) for trees in ensembles],
        {"x": col("x"), "y": col("y")},
    )
    df = make_training_df(spark, 200)
    logit_exprs = [
        "if(x >= 2, 0.5, -1) + if(y >= 3, 0.5, -1)",
        "0.25",
        "if(x >= 5, 0.5, -1)",
    ]
    assert (
        df.select(scores).collect()
        == df.selectExpr(
            *(f"1 / (1 + exp(-({expr})))" for expr in logit_exprs)
        ).collect()
    )
    df.select(scores).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
