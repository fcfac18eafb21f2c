"""Tests that block-based boosting, which trains several forests in shared jobs, matches MLlib and uses every row."""

from dataclasses import replace

import numpy as np
import pytest
from paysieve.ml.boosting import (
    BALANCED_TREES,
    MIN_BLOCK_ROWS_SETTING,
    PLAIN_TREES,
    WEIGHTED_TREES,
    fit_forests,
)
from paysieve.session import temporary_settings
from tests.helpers import table

NUM_ROWS = 3001


@pytest.fixture(scope="module")
def inputs():
    rng = np.random.default_rng(3)
    return np.column_stack(
        [
            rng.normal(size=(NUM_ROWS, 2)),
            rng.integers(0, 5, NUM_ROWS),
            np.zeros(NUM_ROWS),
        ]
    ).astype(np.float32)


@pytest.fixture(scope="module")
def rows(spark, inputs):
    a, b, c, _ = inputs.T
    labels = a * b + c / 3 + np.random.default_rng(4).normal(size=NUM_ROWS) > 1.5
    labelled_rows = [(*row, int(label)) for row, label in zip(inputs.tolist(), labels)]
    return table(
        spark, labelled_rows, "a double, b double, c double, d double, target_fraud int"
    )


def small(settings, **overrides):
    return replace(settings, **{"tree_count": 3, "max_depth": 3, **overrides})


def fit_on_blocks(train_df, *settings):
    with temporary_settings(train_df.sparkSession, {MIN_BLOCK_ROWS_SETTING: "0"}):
        return fit_forests(train_df, "abcd", settings)


def test_block_boosting_margins_match_mllib_for_all_weightings(rows, inputs):
    unsampled = small(WEIGHTED_TREES, row_share=1.0, feature_share=1.0)
    settings = [
        small(PLAIN_TREES),
        small(BALANCED_TREES),
        unsampled,
        small(PLAIN_TREES, tree_count=2, max_depth=4),
    ]
    for actual, expected in zip(
        fit_on_blocks(rows, *settings), fit_forests(rows, "abcd", settings), strict=True
    ):
        assert actual.margins(inputs) == pytest.approx(
            expected.margins(inputs), abs=1e-5
        )


def test_each_tree_uses_all_rows_or_independent_row_and_feature_subsamples(rows):
    stumps = small(PLAIN_TREES, tree_count=6, max_depth=1)
    unsampled, subsampled = fit_on_blocks(
        rows, stumps, replace(stumps, row_share=0.8, feature_share=0.25)
    )
    assert {tree.sum_hessian[0] for tree in unsampled.trees} == {NUM_ROWS}
    row_fractions = [tree.sum_hessian[0] / NUM_ROWS for tree in subsampled.trees]
    assert (
        row_fractions == pytest.approx([0.8] * 6, abs=0.03)
        and len(set(row_fractions)) > 1
    )
    assert len({tree.split_indices[0] for tree in subsampled.trees}) > 1


def test_single_class_input_produces_trees_without_splits(rows, inputs):
    (forest,) = fit_on_blocks(rows.filter("target_fraud = 0"), small(BALANCED_TREES))
    assert [len(tree.left_children) for tree in forest.trees] == [1, 1, 1] and (
        forest.margins(inputs) < -2
    ).all()
