"""Exact Shapley values of a forest's margin (path-dependent Tree SHAP; Lundberg et al., 2020).

The value of a feature subset is the expected margin when splits on those features follow the row and other splits
average their children by cover. For a leaf with value ``v`` and each feature ``j`` on its path, let ``z_j``
be the fraction of cover that passes the feature's splits, and ``o_j`` be 1 if the row satisfies them. Then::

    contribution_i = v * (o_i - z_i) * integral over t in [0, 1] of product_{j != i} (z_j + (o_j - z_j) * t)

The integrand is a polynomial, so Gauss-Legendre quadrature gives the integral exactly. Rows differ only in
their pattern of ``o``, so each distinct pattern is computed once per batch.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.ml.forest import Forest, Tree
from paysieve.ml.model import Model, to_feature_matrix
from paysieve.operators.features import add_missing_columns_as_zero
from paysieve.operators.relational import get_top_rows, union_all


@dataclass(frozen=True)
class _Leaf:
    """A leaf, with each path feature's cover fraction and a per-row bitmask of features whose splits the row fails."""

    value: float
    shares: dict[int, float]
    failures: np.ndarray


def _iter_leaves(tree: Tree, rows: np.ndarray) -> Iterator[_Leaf]:
    stack = [(0, {}, np.zeros(len(rows), np.int64))]
    while stack:
        node, cover_fractions, failure_masks = stack.pop()
        left = tree.left_children[node]
        right = tree.right_children[node]
        if left < 0:
            yield _Leaf(tree.split_conditions[node], cover_fractions, failure_masks)
            continue
        feature = tree.split_indices[node]
        feature_bit = 1 << [*cover_fractions, feature].index(feature)
        goes_left = tree.goes_left(node, rows)
        cover = tree.sum_hessian[left] + tree.sum_hessian[right]
        for child, fails_split in ((left, ~goes_left), (right, goes_left)):
            fraction = cover_fractions.get(feature, 1.0) * (
                tree.sum_hessian[child] / cover if cover else 0.5
            )
            stack.append(
                (
                    child,
                    {**cover_fractions, feature: fraction},
                    failure_masks | feature_bit * fails_split,
                )
            )


def expected_margin(forest: Forest) -> float:
    """Return the SHAP base value: the expected margin when no features are known."""
    empty_batch = np.empty((0, len(forest.feature_names)), np.float32)
    leaves = (leaf for tree in forest.trees for leaf in _iter_leaves(tree, empty_batch))
    return forest.base_margin + math.fsum(
        leaf.value * math.prod(leaf.shares.values()) for leaf in leaves
    )


def shapley_values(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution to each row's margin."""
    quadrature_rules = {
        size: np.polynomial.legendre.leggauss(size // 2 + 1)
        for size in range(rows.shape[1] + 1)
    }
    values = np.zeros(rows.shape[::-1])
    for tree in forest.trees:
        for leaf in _iter_leaves(tree, rows):
            points, weights = quadrature_rules[len(leaf.shares)]
            pattern_codes, patterns = pd.factorize(leaf.failures)
            z = np.array(list(leaf.shares.values()))[:, None]
            delta = 1 - (patterns >> np.arange(len(z))[:, None] & 1) - z
            factors = z[..., None] + delta[..., None] * (points + 1) / 2
            integrand = np.divide(
                factors.prod(axis=0),
                factors,
                out=np.zeros_like(factors),
                where=factors != 0,
            )
            for feature, by_pattern in zip(
                leaf.shares, leaf.value * delta * (integrand * weights).sum(axis=2) / 2
            ):
                values[feature] += by_pattern.take(pattern_codes)
    return values.T


def contributions(model: Model, member: int = 0) -> Column:
    """Return an array column of per-feature contributions to the margin of one of the model's forests."""
    forest = model.forests[member]

    @F.arrow_udf("array<double>")
    def forest_contributions(*columns: pa.Array) -> pa.Array:
        values = shapley_values(forest, to_feature_matrix(columns))
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, len(columns)), values.ravel()
        )

    return forest_contributions(*model.inputs())


def _explain_per_member(
    model: Model, explain_fn: Callable[[int], DataFrame]
) -> DataFrame:
    """Explain each forest separately, adding ``member_no`` and ``weight`` columns for ensembles.

    An ensemble blends probabilities, so margin contributions are only additive within a member.
    """
    if len(model.forests) == 1:
        return explain_fn(0)
    member_columns = (
        {"member_no": F.lit(member), "weight": F.lit(weight)}
        for member, weight in enumerate(model.weights)
    )
    return union_all(
        *(
            explain_fn(member).withColumns(columns)
            for member, columns in enumerate(member_columns)
        )
    )


def explain_transactions(features: DataFrame, model: Model, top: int = 6) -> DataFrame:
    """Return the ``top`` features by absolute contribution per transaction and forest. Missing features count as 0."""
    return _explain_per_member(
        model, partial(_largest_contributions, features, model, top)
    )


def _largest_contributions(
    features: DataFrame, model: Model, top: int, member: int
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct(-abs(contributions[{index}]) AS size, {index} AS position, '{name}' AS feature_name, "
        f"double(`{name}`) AS feature_value, contributions[{index}] AS contribution)"
        for index, name in enumerate(model.feature_names)
    )
    top_contributions = F.slice(F.sort_array(F.expr(f"array({structs_sql})")), 1, top)
    return (
        add_missing_columns_as_zero(features, model.feature_names)
        .withColumn("contributions", contributions(model, member))
        .select(
            "transaction_id", F.posexplode(top_contributions).alias("index", "entry")
        )
        .select(
            "transaction_id",
            (F.col("index") + 1).alias("feature_rank"),
            "entry.feature_name",
            "entry.feature_value",
            "entry.contribution",
            F.lit(expected_margin(model.forests[member])).alias("base_value"),
        )
    )


def feature_importance(features: DataFrame, model: Model) -> DataFrame:
    """Rank each forest's features by mean absolute contribution over all rows."""
    return _explain_per_member(model, partial(_rank_features, features, model))


def _rank_features(features: DataFrame, model: Model, member: int) -> DataFrame:
    stats_df = (
        add_missing_columns_as_zero(features, model.feature_names)
        .select(
            F.posexplode_outer(contributions(model, member)).alias(
                "position", "contribution"
            )
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("tx_count"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.avg("contribution").alias("mean_contribution"),
        )
    )
    ranked_df = get_top_rows(
        stats_df,
        [F.desc("mean_abs_contribution"), "position"],
        len(model.feature_names),
        "importance_rank",
    )
    name_col = F.lit(list(model.feature_names))[F.col("position")].alias("feature_name")
    return ranked_df.select(
        name_col,
        "importance_rank",
        "tx_count",
        "mean_abs_contribution",
        "mean_contribution",
    )
