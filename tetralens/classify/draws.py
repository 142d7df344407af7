"""Seeded sampling from MLlib's tree learners: bins, bootstrap samples and feature subsets.

Delegating the sampling to MLlib means a seed yields the same model in either implementation. MLlib
has no public API for this, so all calls to its internals are isolated in this module.
"""

import json
from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

# Spark versions known to be compatible with these internal MLlib calls.
SUPPORTED_SPARK_VERSIONS = ("4.1.",)


class Draws:
    """Random draws for fitting ``trees`` trees at a time to rows with ``label`` and ``features``.

    ``thresholds`` holds, for each feature, the upper bounds of all bins except the last.
    """

    def __init__(self, estimator: Estimator, rows: DataFrame, trees: int) -> None:
        self._spark = rows.sparkSession
        self._trees = trees
        self._seed = estimator.getSeed()
        self._jvm = jvm = self._spark._jvm
        java_estimator = estimator._to_java()
        strategy = java_estimator.getOldStrategy(
            jvm.PythonUtils.toScalaMap({}),
            2,
            self._object("mllib.tree.configuration.Algo").Classification(),
            java_estimator.getOldImpurity(),
        )
        self._instances = self._object("ml.util.DatasetUtils").extractInstances(
            java_estimator, rows._jdf, jvm.scala.Option.apply(2)
        )
        self._metadata = self._object(
            "ml.tree.impl.DecisionTreeMetadata"
        ).buildMetadata(
            self._instances, strategy, trees, estimator.getFeatureSubsetStrategy()
        )
        self._splits = self._object("ml.tree.impl.RandomForest").findSplits(
            self._instances, self._metadata, self._seed
        )
        self.thresholds = [
            [split.threshold() for split in splits] for splits in self._splits
        ]
        self._random = jvm.scala.util.Random(self._seed)
        self._next_nodes = [(tree, 1) for tree in range(trees)]

    def binned_rows(self) -> DataFrame:
        """Return each row's ``label``, feature ``bins`` and per-tree bootstrap ``counts``."""
        points_rdd = self._object("ml.tree.impl.TreePoint").convertToTreeRDD(
            self._instances, self._splits, self._metadata
        )
        bagging = self._object("ml.tree.impl.BaggedPoint")
        default_weight_fn = getattr(bagging, "convertToBaggedRDD$default$5")()
        bagged_rdd = bagging.convertToBaggedRDD(
            points_rdd, 1.0, self._trees, self._trees > 1, default_weight_fn, self._seed
        )
        session = self._spark._jsparkSession
        int_array_enc = session.implicits().newIntArrayEncoder()
        double_enc = self._object("sql.Encoders").scalaDouble()
        point_enc = self._encoder(
            "TreePoint", label=double_enc, binnedFeatures=int_array_enc
        )
        encoder = self._encoder(
            "BaggedPoint", datum=point_enc, subsampleCounts=int_array_enc
        )
        return DataFrame(
            session.createDataset(bagged_rdd, encoder).toDF(), self._spark
        ).selectExpr(
            "datum.label", "datum.binnedFeatures AS bins", "subsampleCounts AS counts"
        )

    def next_features(
        self, open_nodes: Mapping[int, Sequence[int]]
    ) -> dict[int, list[list[int]]]:
        """Sample the candidate features for each open node of each tree. Call once per level."""
        jvm = self._jvm
        open_keys = {
            (tree, node) for tree, nodes in open_nodes.items() for node in nodes
        }
        nodes = [node for node in reversed(self._next_nodes) if node in open_keys]
        subsets = dict(zip(nodes, self._feature_subsets(len(nodes)), strict=True))
        # The next level is sampled in parent order, which follows MLlib's Scala map of trees.
        order = jvm.PythonUtils.toScalaMap(
            dict.fromkeys(sorted(open_nodes), 0)
        ).keysIterator()
        rank = {int(tree): idx for idx, tree in enumerate(order.mkString(" ").split())}
        parents = sorted(nodes, key=lambda node: rank[node[0]])
        self._next_nodes = [
            (tree, 2 * node + side) for tree, node in parents for side in (0, 1)
        ]
        return {
            tree: [subsets[tree, node] for node in nodes]
            for tree, nodes in open_nodes.items()
        }

    def _feature_subsets(self, count: int) -> list[list[int]]:
        """Sample for ``count`` placeholder nodes in one batch; per-node calls are much slower."""
        scala = self._jvm.scala.collection
        jackson = self._jvm.com.fasterxml.jackson
        root = self._object("ml.tree.LearningNode").emptyNode(1)
        nodes = scala.mutable.ListBuffer()
        indices = getattr(scala.immutable, "Range$Exclusive")(0, count, 1)
        nodes.addAll(indices.zipAll(self._jvm.PythonUtils.toSeq([]), 0, root))
        selection = self._object("ml.tree.impl.RandomForest").selectNodesToSplit(
            nodes, 2**62, self._metadata, self._random
        )
        mapper = jackson.databind.ObjectMapper()
        mapper.registerModule(jackson.module.scala.DefaultScalaModule())
        node_info = json.loads(mapper.writeValueAsString(selection._2()))
        all_features = list(range(len(self.thresholds)))
        return [
            node_info[str(idx)]["1"]["featureSubset"] or all_features
            for idx in range(count)
        ]

    def _encoder(self, name: str, **fields: JavaObject) -> JavaObject:
        """Build an encoder that maps the given fields of an MLlib class to columns."""
        jvm = self._jvm
        prefix = "sql.catalyst.encoders.AgnosticEncoders$"
        none = jvm.scala.Option.empty()
        metadata = self._object("sql.types.Metadata").empty()
        field_cls = self._class(f"{prefix}EncoderField")
        enc_fields = [
            field_cls(*item, False, metadata, none, none) for item in fields.items()
        ]
        tag = jvm.scala.reflect.ClassTag.apply(
            self._class(f"ml.tree.impl.{name}")._java_lang_class
        )
        return self._class(f"{prefix}ProductEncoder")(
            tag, jvm.PythonUtils.toSeq(enc_fields), none
        )

    def _class(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.spark.{name}")

    def _object(self, name: str) -> JavaObject:
        return getattr(self._class(f"{name}$"), "MODULE$")
