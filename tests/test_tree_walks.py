"""Check that tree traversal returns leaf indices in the smallest integer dtype that fits the tree."""

import numpy as np
import pytest

from paysieve.ml.forest import Tree


def make_full_tree(depth: int) -> Tree:
    """Build a perfect binary tree where level n splits on feature n at 0.5 and each leaf's value is its node index."""
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_internal = nodes < 2**depth - 1
    left, right = (np.where(is_internal, 2 * nodes + offset, -1) for offset in (1, 2))
    return Tree(
        left,
        right,
        np.log2(nodes + 1).astype(int),
        np.where(is_internal, 0.5, nodes),
        0 * nodes,
        1.0 * nodes,
    )


@pytest.mark.parametrize(("depth", "width"), [(1, 1), (6, 1), (7, 2)])
def test_traversal_reaches_every_leaf_and_uses_smallest_dtype(depth, width):
    paths = np.arange(2**depth)
    features = (paths[:, None] >> np.arange(depth)[::-1] & 1).astype(np.float32)
    leaf_indices = make_full_tree(depth).reached_leaves(features)
    assert (
        leaf_indices.tolist() == (paths + 2**depth - 1).tolist()
        and leaf_indices.itemsize == width
    )
