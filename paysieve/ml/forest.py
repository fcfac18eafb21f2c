"""Boosted trees in the stored JSON model format, with vectorised batch inference.

``learner.gradient_booster.model.trees`` lists the trees as arrays indexed by node. A row goes left if its feature
value, as a 32-bit float, is below the split condition; missing values go left only if ``default_left`` is set.
At a leaf, both children are -1 and the split condition holds the leaf value.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np

# The forest is serialised and sent to every task, so cap its size at about 100 MB.
MAX_NODES = 2_000_000

_TREE_ARRAYS = {
    "left_children": np.intp,
    "right_children": np.intp,
    "split_indices": np.intp,
    "split_conditions": np.float64,
    "default_left": np.int8,
    "sum_hessian": np.float64,
}


def to_split_conditions(thresholds: np.ndarray) -> np.ndarray:
    """Convert inclusive (``<=``) thresholds to equivalent exclusive (``<``) float32 split conditions."""
    nearest = thresholds.astype(np.float32)
    return np.where(
        nearest > thresholds, nearest, np.nextafter(nearest, np.float32(np.inf))
    )


@dataclass(frozen=True, eq=False)
class Tree:
    left_children: np.ndarray
    right_children: np.ndarray
    split_indices: np.ndarray
    split_conditions: np.ndarray
    default_left: np.ndarray
    sum_hessian: np.ndarray

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, Sequence]) -> "Tree":
        return cls(
            **{
                name: np.asarray(arrays[name], dtype)
                for name, dtype in _TREE_ARRAYS.items()
            }
        )

    def goes_left(self, node: int, rows: np.ndarray) -> np.ndarray:
        feature_values = rows[:, self.split_indices[node]]
        condition = np.float32(self.split_conditions[node])
        return (
            ~(feature_values >= condition)
            if self.default_left[node] == 1
            else feature_values < condition
        )

    def reached_leaves(self, rows: np.ndarray, node: int = 0) -> np.ndarray:
        """Return each row's leaf index under ``node``. Evaluating every split column-wise is faster than branching.

        Leaf indices use the smallest signed integer type that fits, which is int8 up to depth 6.
        """
        if self.left_children[node] < 0:
            return np.min_scalar_type(-len(self.left_children)).type(node)
        left = self.reached_leaves(rows, self.left_children[node])
        right = self.reached_leaves(rows, self.right_children[node])
        return right + self.goes_left(node, rows).view(np.int8) * (left - right)


@dataclass(frozen=True, eq=False)
class Forest:
    trees: tuple[Tree, ...]
    feature_names: tuple[str, ...]
    base_score: float = 0.5

    def __post_init__(self) -> None:
        if sum(len(tree.left_children) for tree in self.trees) > MAX_NODES:
            raise ValueError(f"the model has more than {MAX_NODES} nodes")
        for tree in self.trees:
            if (
                tree.split_indices[tree.left_children >= 0] >= len(self.feature_names)
            ).any():
                raise ValueError(
                    f"the model splits on inputs beyond {', '.join(self.feature_names)}"
                )

    @classmethod
    def from_json(cls, model_json: str, feature_names: Sequence[str]) -> "Forest":
        """Load a model from JSON, falling back to ``feature_names`` if it does not define its own."""
        learner = json.loads(model_json)["learner"]
        parameters = learner["learner_model_param"]
        names = tuple(learner.get("feature_names") or feature_names)
        if int(parameters.get("num_feature", len(names))) != len(names):
            raise ValueError(
                f"the model has {parameters['num_feature']} inputs, but {len(names)} features are named"
            )
        trees = tuple(
            Tree.from_arrays(tree)
            for tree in learner["gradient_booster"]["model"]["trees"]
        )
        return cls(trees, names, float(str(parameters["base_score"]).strip("[]")))

    def to_json(self) -> str:
        trees = [
            {name: getattr(tree, name).tolist() for name in _TREE_ARRAYS}
            for tree in self.trees
        ]
        learner = {
            "feature_names": self.feature_names,
            "gradient_booster": {"model": {"trees": trees}},
            "learner_model_param": {
                "base_score": repr(self.base_score),
                "num_feature": str(len(self.feature_names)),
            },
        }
        return json.dumps({"learner": learner}, separators=(",", ":"))

    @property
    def base_margin(self) -> float:
        return math.log(self.base_score / (1 - self.base_score))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of fraud for a float32 feature matrix, treating NaN as missing."""
        return predict_margins([self], rows)[0]


def predict_margins(forests: Sequence[Forest], rows: np.ndarray) -> np.ndarray:
    """Return one row of margins per forest. A tree shared by several forests at the same index is evaluated once."""
    margins = np.array([np.full(len(rows), forest.base_margin) for forest in forests])
    for trees in zip_longest(*(forest.trees for forest in forests)):
        leaf_values = {
            tree: tree.split_conditions.take(tree.reached_leaves(rows))
            for tree in set(trees) - {None}
        }
        for forest_margins, tree in zip(margins, trees):
            if tree is not None:
                forest_margins += leaf_values[tree]
    return margins
