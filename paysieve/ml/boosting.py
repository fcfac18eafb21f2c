"""Train gradient-boosted trees and return them in the stored model format.

Each tree level runs as one Spark job. Small training sets use MLlib, whose jobs have lower startup overhead. Large
ones use :mod:`paysieve.ml.block_boosting`, which runs the same algorithm at a much lower cost per row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Literal

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysieve.ml.block_boosting import boost_blocks
from paysieve.ml.forest import Forest, Tree, to_split_conditions
from paysieve.ml.splitting import class_balance
from paysieve.schemas import LABEL
from paysieve.session import run_concurrently
from paysieve.sources.folders import enable_checkpoints, new_scratch_path

# Each tree level is one job, so use few tasks for small inputs and size tasks to fit in memory for large ones.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000
_MAX_BLOCK_TASK_ROWS = 8_000_000

# Session config key: the workload (training rows times number of forests) at which to switch to block boosting.
MIN_BLOCK_ROWS_SETTING = "spark.paysieve.minBlockBoostingRows"

_MIN_BLOCK_ROWS = 1_500_000


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters.

    ``weighting`` is ``positive`` (non-fraud rows have weight 1, and fraud rows are weighted to match their total),
    ``balanced`` (each class has a total weight of half the row count) or ``none``.
    """

    tree_count: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    weighting: Literal["positive", "balanced", "none"] = "none"
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 10
    bins: int = 128
    seed: int = 42


WEIGHTED_TREES = TreeSettings(
    weighting="positive", row_share=0.8, feature_share=0.8, min_leaf_rows=20
)
BALANCED_TREES = TreeSettings(weighting="balanced", min_leaf_rows=20)
PLAIN_TREES = TreeSettings()


def class_weights(weighting: str, balance: Row) -> tuple[float, float]:
    """Return the weights for labels 0 and 1, given the training set's :func:`class_balance`."""
    return {
        "positive": (1.0, balance.positive_weight or 1.0),
        "balanced": (
            balance.balanced_weight_0 or 1.0,
            balance.balanced_weight_1 or 1.0,
        ),
        "none": (1.0, 1.0),
    }[weighting]


def row_weight(weighting: str, balance: Row) -> Column:
    """Return the sample weight column, given the training set's :func:`class_balance`."""
    negative_weight, positive_weight = class_weights(weighting, balance)
    return (
        F.when(F.col(LABEL) == 1, positive_weight)
        .otherwise(negative_weight)
        .cast("double")
    )


def fit_forests(
    train_df: DataFrame, features: Sequence[str], settings: Sequence[TreeSettings]
) -> list[Forest]:
    """Train one forest per ``settings`` entry concurrently. Requires finite ``features`` and a 0/1 ``target_fraud``."""
    spark = train_df.sparkSession
    balance = class_balance(train_df).first()
    if balance.train_rows == 0:
        return [Forest((), tuple(features)) for _ in settings]
    if balance.train_rows * len(settings) >= int(
        spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS))
    ):
        return _fit_on_blocks(train_df, features, settings, balance)
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / len(settings))
    num_partitions = max(
        2,
        min(balance.train_rows // _MIN_TASK_ROWS, cores_per_fit),
        balance.train_rows // _MAX_TASK_ROWS,
    )
    checkpointed_df = _checkpoint_in_fixed_order(train_df, features, num_partitions)
    vector_df = checkpointed_df.select(
        array_to_vector("inputs").alias("features"), LABEL
    )

    def fit(config: TreeSettings) -> Forest:
        weighted_df = vector_df.withColumn(
            "weight", row_weight(config.weighting, balance)
        )
        return to_forest(spark, _build_classifier(config).fit(weighted_df), features)

    return run_concurrently(spark, [partial(fit, config) for config in settings])


def _fit_on_blocks(
    train_df: DataFrame,
    features: Sequence[str],
    settings: Sequence[TreeSettings],
    balance: Row,
) -> list[Forest]:
    """Train with block boosting, sharing blocks and Spark jobs between forests with identical binning."""
    spark = train_df.sparkSession
    num_rows = balance.train_rows
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(
            num_rows // _MIN_TASK_ROWS,
            cores * math.ceil(num_rows / cores / _MAX_BLOCK_TASK_ROWS),
        ),
    )
    checkpointed_df = _checkpoint_in_fixed_order(train_df, features, num_partitions)
    by_binning: dict[tuple, list[TreeSettings]] = {}
    for config in dict.fromkeys(settings):
        by_binning.setdefault(
            (class_weights(config.weighting, balance), config.bins, config.seed), []
        ).append(config)
    fit_fns = [
        partial(boost_blocks, checkpointed_df, num_rows, features, group, weights)
        for (weights, *_), group in by_binning.items()
    ]
    forests = dict(
        zip(chain(*by_binning.values()), chain(*run_concurrently(spark, fit_fns)))
    )
    return [forests[config] for config in settings]


def _checkpoint_in_fixed_order(
    train_df: DataFrame, features: Sequence[str], num_partitions: int
) -> DataFrame:
    """Checkpoint ``inputs`` and labels in a deterministic order so that a retried task samples the same rows.

    Stored models compare 32-bit floats, so features are cast to float to keep training and inference consistent.
    """
    enable_checkpoints(train_df.sparkSession)
    inputs = F.array(*(F.col(name).cast("float") for name in features))
    return (
        train_df.select(inputs.alias("inputs"), LABEL)
        .repartition(num_partitions)
        .sortWithinPartitions(F.col("inputs")[0], "inputs", LABEL)
        .checkpoint()
    )


def _build_classifier(settings: TreeSettings) -> GBTClassifier:
    return GBTClassifier(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=settings.tree_count,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        seed=settings.seed,
    )


def to_forest(
    spark: SparkSession, gbt_model: GBTClassificationModel, features: Sequence[str]
) -> Forest:
    """Convert an MLlib model to a forest that predicts the same probabilities, by reading its saved node data.

    MLlib branches left at or below a threshold, and computes log-odds as twice the weighted sum of the leaf values.
    """
    path = new_scratch_path(spark, "trees")
    gbt_model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.leftChild AS left_children",
        "nodeData.rightChild AS right_children",
        "greatest(nodeData.split.featureIndex, 0) AS split_indices",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "nodeData.prediction AS prediction",
        "nodeData.impurityStats[0] AS sum_hessian",
    )
    weights, trees = gbt_model.treeWeights, []
    for tree_id, tree in (
        nodes.toArrow().to_pandas().sort_values("node").groupby("tree")
    ):
        exclusive_thresholds = to_split_conditions(tree.threshold.to_numpy())
        conditions = np.where(
            tree.left_children < 0,
            2 * weights[tree_id] * tree.prediction,
            exclusive_thresholds,
        )
        # Training imputes missing values with 0, so the default branch is the one that 0 takes.
        trees.append(
            Tree.from_arrays(
                tree.assign(
                    split_conditions=conditions, default_left=tree.threshold >= 0
                )
            )
        )
    return Forest(tuple(trees), tuple(features))
