"""Check that trial models truncated from the same fitted forest are scored with one traversal per tree."""

import numpy as np

from paysieve.ml.forest import Forest, Tree, predict_margins
from paysieve.ml.model import Model, predict_probabilities
from tests.helpers import table
from tests.test_tree_walks import make_full_tree

TREES = tuple(make_full_tree(1) for _ in range(3))
FORESTS = [Forest(TREES[:num_trees], ("a",)) for num_trees in (2, 0, 3, 1)]


def test_shared_tree_is_traversed_once(monkeypatch):
    traversed, goes_left = [], Tree.goes_left
    monkeypatch.setattr(
        Tree,
        "goes_left",
        lambda tree, *args: traversed.append(tree) or goes_left(tree, *args),
    )
    assert predict_margins(FORESTS, np.array([[0], [1]], np.float32)).tolist() == [
        [2, 4],
        [0, 0],
        [3, 6],
        [1, 2],
    ]
    assert tuple(traversed) == TREES


def test_multi_model_scores_match_individual_scores(spark):
    models = [Model((forest,)) for forest in FORESTS]
    df = table(spark, [(0.0,), (1.0,), (None,)], "a double")
    for actual, *expected in df.select(
        predict_probabilities(models), *map(Model.probability, models)
    ).collect():
        assert actual == expected
