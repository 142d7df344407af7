"""Random forest and gradient-boosted tree classifiers, trained on the full input dataset."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.classify.ensembles import fit_ensemble
from tetralens.classify.evaluation import classify
from tetralens.classify.samples import Samples, all_finite
from tetralens.functions.quoting import sql_name
from tetralens.operators.frames import create_literal_df, with_columns_once
from tetralens.operators.training import repartition_for_training
from tetralens.session import run_concurrently

Learner = Callable[[], Estimator]

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30

# Declaring both classes saves MLlib a pass, and keeps two probabilities if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def random_forest(
    trees: int = 100, max_depth: int = MAX_TREE_DEPTH, seed: int = 1
) -> Estimator:
    """Create a random forest estimator that considers sqrt(n) of the n features at each split.

    By default trees grow until their leaves are pure, so model size grows with the data. Limit
    ``max_depth`` for large inputs.
    """
    return RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed
    )


def gradient_boosting(
    trees: int = 100, max_depth: int = 3, learning_rate: float = 0.1, seed: int = 1
) -> Estimator:
    """Create a gradient-boosted trees estimator with logistic loss and no feature subsampling."""
    return GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=learning_rate, seed=seed
    )


def standard_learners(forest_depth: int = MAX_TREE_DEPTH) -> dict[str, Learner]:
    """Return the random forest and gradient boosting estimator factories, keyed by name."""
    forest = partial(random_forest, max_depth=forest_depth)
    return {"random_forest": forest, "gradient_boosting": gradient_boosting}


LEARNERS: Mapping[str, Learner] = standard_learners()


@dataclass(frozen=True)
class Classifier:
    """A fitted model together with the names and order of its features."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, learner: Learner, train_samples: Samples) -> "Classifier":
        """Fit a model on valid samples. The result is independent of partitioning and row order."""
        return fit_all({"only": learner}, train_samples)["only"]

    @classmethod
    def load(cls, path: str) -> "Classifier":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in model input order."""
        return tuple(
            name[1:-1].replace("``", "`")
            for name in self.pipeline.stages[0].getInputCols()
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the class 1 ``probability`` and the ``predicted`` class. Features must be finite."""
        scored_df = self.pipeline.transform(df)
        probability_df = with_columns_once(
            scored_df, probability=vector_to_array("probability")[1]
        )
        result_df = probability_df.select(*map(sql_name, df.columns), "probability")
        return result_df.withColumn("predicted", classify("probability"))

    def score_where_possible(self, df: DataFrame) -> DataFrame:
        """Score rows with finite features; the rest get ``scorable`` = false and null scores."""
        flagged_df = df.withColumn("scorable", all_finite(self.features))
        scored_df = self.score(flagged_df.where("scorable"))
        return scored_df.unionByName(
            flagged_df.where("NOT scorable"), allowMissingColumns=True
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances as percentages of impurity reduction, highest first."""
        model = self.pipeline.stages[-1]
        is_gbt = isinstance(model, GBTClassificationModel)
        fractions = (
            _weighted_importances(model)
            if is_gbt
            else model.featureImportances.toArray()
        )
        importances = zip(self.features, (100 * fractions).tolist(), strict=True)
        return sorted(importances, key=lambda item: (-item[1], item[0]))


def fit_all(
    learners: Mapping[str, Learner], train_samples: Samples
) -> dict[str, Classifier]:
    """Fit several learners concurrently on one materialized copy of the training data."""
    input_cols = [sql_name(name) for name in train_samples.features]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    label = (
        F.col(sql_name(train_samples.label))
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    key = F.col(sql_name(train_samples.key)).alias("key")
    assembled_df = assembler.transform(train_samples.rows).select(
        key, label, "features"
    )
    train_df = repartition_for_training(assembled_df, "key")
    row_count = train_df.count()
    jobs = [
        partial(fit_ensemble, learner(), train_df, row_count)
        for learner in learners.values()
    ]
    models = zip(learners, run_concurrently(train_df.sparkSession, jobs), strict=True)
    return {
        name: Classifier(PipelineModel([assembler, model])) for name, model in models
    }


def importance_table(
    spark: SparkSession, models: Mapping[str, Classifier], top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most important features of each model, ranked from 1."""
    rows = [
        (name, feature, importance, rank)
        for name, model in models.items()
        for rank, (feature, importance) in enumerate(model.importances()[:top_n], 1)
    ]
    schema = "model string, feature string, importance double, importance_rank int"
    return create_literal_df(spark, rows, schema)


def _weighted_importances(model: GBTClassificationModel) -> np.ndarray:
    """Compute each feature's fraction of the total gain, weighting each tree by its model weight.

    MLlib's built-in importances weight all trees equally, although the first tree has weight 1 and
    the rest are scaled by the learning rate. That understates the strongest features, whose signal
    is mostly captured by the first tree.
    """
    gains = np.zeros(model.numFeatures)
    roots = [tree.rootNode() for tree in model._java_obj.trees()]
    stack = list(zip(roots, model.treeWeights, strict=True))
    while stack:
        node, weight = stack.pop()
        if node.numDescendants():
            row_count = node.impurityStats().count()
            gains[node.split().featureIndex()] += weight * row_count * node.gain()
            stack += [(node.leftChild(), weight), (node.rightChild(), weight)]
    return gains / (gains.sum() or 1)
