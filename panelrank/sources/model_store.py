"""Model persistence: a table with one row per tree, with the ordered feature names and the medians in its metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, greatest, lit

from panelrank.operators.trees import Node, TreeModel
from panelrank.session import create_small_dataframe
from panelrank.sources.stored_table import StoredTable

SCHEMA = (
    "tree_id bigint, "
    "nodes array<struct<node_no: int, feature: string, threshold: double, missing_left: boolean, leaf_value: double>>"
)

# The model is sent to every task, so its size is capped. For scale, 400 full trees of depth 6 have 50,800 nodes.
MAX_NODES = 2_000_000


def trees_to_dataframe(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Convert a model's trees to a DataFrame with one row per tree."""
    return create_small_dataframe(spark, enumerate(model.trees), SCHEMA)


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Save a model atomically, so a concurrent ranking job sees either the previous model or the new one."""
    metadata = {
        "features": list(model.features),
        "medians": dict(model.medians),
        "notes": dict(model.notes),
    }
    StoredTable(spark, path).replace(
        trees_to_dataframe(spark, model).coalesce(1), metadata
    )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_model`` has completed at this path."""
    return StoredTable(spark, path).exists()


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load a saved model or a plain Parquet table of trees. For the latter, features are inferred from the nodes."""
    table = StoredTable(spark, path)
    if table.exists():
        return TreeModel(_collect_trees(table.read()), **table.notes())
    trees = _collect_trees(spark.read.schema(SCHEMA).parquet(str(path)))
    return TreeModel(
        trees, sorted({node.feature for tree in trees for node in tree} - {None})
    )


def _collect_trees(trees_df: DataFrame) -> list[list[Node]]:
    node_count = (
        trees_df.agg(F.sum(greatest(array_size("nodes"), lit(1)))).first()[0] or 0
    )
    if node_count > MAX_NODES:
        raise ValueError(
            f"The model has {node_count} nodes; at most {MAX_NODES} can be sent to every task"
        )
    trees = trees_df.toArrow().sort_by("tree_id")["nodes"].to_pylist()
    return [[Node(**node) for node in nodes or () if node] for nodes in trees]
