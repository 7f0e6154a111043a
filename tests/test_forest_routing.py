"""Random forest traversal stops processing rows once they reach a leaf."""

import numpy as np

from shelfcast.models import gini_trees
from shelfcast.models.gini_trees import POISSON_CDF, TreeRouter

DEPTH = 20


def make_skewed_tree() -> np.ndarray:
    """Build a tree whose level n routes value n to a leaf and larger values to the next level."""
    rightmost_ids = 2 ** np.arange(1, DEPTH + 2) - 1
    nodes = gini_trees.make_leaf_nodes(
        np.sort(np.append(rightmost_ids, 2 * rightmost_ids[:-1])), 0
    )
    nodes["border"][np.isin(nodes["id"], rightmost_ids[:-1])] = np.arange(DEPTH)
    return nodes


def test_router_skips_unsampled_rows_and_rows_already_at_a_leaf():
    read_sizes = []

    class ReadTrackingArray(np.ndarray):
        def take(self, indices):
            read_sizes.append(len(indices))
            return np.asarray(self).take(indices)

    nodes = make_skewed_tree()
    values = np.append(np.arange(DEPTH + 1), np.zeros(979, int))
    router = TreeRouter.of(nodes)
    cells = values.astype(np.uint16)[:, None].view(ReadTrackingArray)
    expected = np.where(values < DEPTH, 2 ** (values + 2) - 2, 2 ** (DEPTH + 1) - 1)
    assert (nodes["id"][router.leaves(0, cells)] == expected).all()
    assert sum(read_sizes) < len(values) * DEPTH / 4
    for sampled in np.arange(0, len(values), 3), np.arange(0):
        read_sizes.clear()
        assert (
            nodes["id"][router.leaves(0, cells, sampled)] == expected[sampled]
        ).all() and max(read_sizes) == len(sampled)


def test_bootstrap_counts_match_poisson_inverse_cdf():
    seeds = np.arange(-50_000, 50_000)
    expected = np.searchsorted(POISSON_CDF, gini_trees.uniform_from_seeds(seeds, 7))
    assert (
        expected.max() > 6 and (gini_trees.bootstrap_counts(seeds, 7) == expected).all()
    )
