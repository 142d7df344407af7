"""Handing grown trees to MLlib through its format for saved models."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tetralens.classify.trees import Tree
from tetralens.sources.filesystem import remove_owned_folder, write_bytes
from tetralens.sources.scratch import create_scratch_folder

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def to_mllib_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Tree],
    thresholds: list[list[float]],
) -> Model:
    """The estimator's own kind of model, which scores, ranks features and saves like any other."""
    if isinstance(estimator, GBTClassifier):
        model, member = GBTClassificationModel, "regression.DecisionTreeRegressionModel"
    else:
        model = RandomForestClassificationModel
        member = "classification.DecisionTreeClassificationModel"

    def metadata(kind: str, settings: dict, **sizes: int) -> str:
        origin = {"class": f"org.apache.spark.ml.{kind}", "sparkVersion": spark.version}
        params = {"paramMap": settings, "defaultParamMap": {}}
        return json.dumps(
            origin | {"uid": estimator.uid, "timestamp": 0} | params | sizes
        )

    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    sizes = {"numFeatures": len(thresholds), "numClasses": 2, "numTrees": len(trees)}
    members = [
        (number, metadata(member, {}), tree.weight) for number, tree in enumerate(trees)
    ]
    nodes = [
        (n, node)
        for n, tree in enumerate(trees)
        for node in _node_rows(tree, thresholds)
    ]
    files = {
        "metadata": metadata(
            f"classification.{model.__name__}", settings, **sizes
        ).encode(),
        "treesMetadata": _to_parquet_bytes(members, _TREE_SCHEMA),
        "data": _to_parquet_bytes(nodes, _NODE_SCHEMA),
    }
    folder = create_scratch_folder(spark)
    try:
        for name, content in files.items():
            write_bytes(spark, f"{folder}/{name}/part-00000", content)
        return model.load(folder)
    finally:
        remove_owned_folder(spark, folder)


def _node_rows(tree: Tree, thresholds: list[list[float]]) -> Iterator[tuple]:
    ids = {node: place for place, node in enumerate(sorted(tree.sums))}
    criterion = tree.criterion
    for node, place in ids.items():
        sums = tree.sums[node]
        split = (-1.0, -1, -1, (-1, [], -1))
        if node in tree.splits:
            feature, cut, gain = tree.splits[node]
            rule = (feature, [thresholds[feature][cut]], -1)
            split = (gain, ids[2 * node], ids[2 * node + 1], rule)
        impurity = criterion.impurity(np.array(sums))
        rows = int(criterion.rows(sums))
        yield place, criterion.prediction(sums), impurity, sums, rows, *split


def _to_parquet_bytes(rows: list[tuple], schema: str) -> bytes:
    structs = pa.array(rows, to_arrow_type(StructType.fromDDL(schema)))
    content = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_struct_array(structs), content)
    return content.getvalue().to_pybytes()
