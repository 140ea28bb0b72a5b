"""Extract decision paths from the node table that MLlib saves with a fitted tree model."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Row, SparkSession

from cellmood.sources.storage import join_path, scratch_folder, escape_glob

# A split's feature index and its contribution to the log-odds.
Step = tuple[int, float]


@dataclass(frozen=True)
class TreePaths:
    """A tree's root log-odds and the decision path to each leaf, ordered left to right."""

    base: float
    steps: list[list[Step]]
    leaf_values: list[float]


def extract_tree_paths(model: GBTClassificationModel) -> list[TreePaths]:
    """Return each tree's decision paths. MLlib margins are half log-odds, so values are doubled."""
    spark = SparkSession.active()
    model_dir = join_path(scratch_folder(spark, "trees"), "model")
    model.save(model_dir)
    nodes_df = spark.read.parquet(escape_glob(join_path(model_dir, "data"))).select(
        "treeID", "nodeData.*"
    )
    nodes = defaultdict(dict)
    for node in nodes_df.collect():
        nodes[node.treeID][node.id] = node
    paths = []
    for tree_id, weight in enumerate(model.treeWeights):
        steps, values = zip(*_iter_leaf_paths(nodes[tree_id], 0, 2 * weight, []))
        paths.append(
            TreePaths(
                2 * weight * nodes[tree_id][0].prediction, list(steps), list(values)
            )
        )
    return paths


def _iter_leaf_paths(
    nodes: Mapping[int, Row], node_id: int, scale: float, path: list[Step]
) -> Iterator[tuple[list[Step], float]]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield path, scale * node.prediction
        return
    for child_id in (node.leftChild, node.rightChild):
        step = node.split.featureIndex, scale * (
            nodes[child_id].prediction - node.prediction
        )
        yield from _iter_leaf_paths(nodes, child_id, scale, [*path, step])
