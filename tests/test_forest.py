"""The random forest matches a recursive reference implementation, regardless of where splits are computed."""

from dataclasses import replace

import numpy as np
import pytest
from shelfcast.models import gini_trees
from shelfcast.models.gini_trees import RandomForest
from shelfcast.runtime import materialize

pytestmark = pytest.mark.usefixtures("two_partitions")

FEATURE_NAMES = "abcdef"
BAGGING_PARAMS = RandomForest(trees=12, depth=9, inputs_tried=2)


@pytest.fixture(scope="module")
def rows(spark):
    """Build rows labeled with a noisy XNOR of a > 3 and b > 3, so neither feature is predictive alone."""
    rng = np.random.default_rng(4)
    features = rng.integers(0, 8, (3000, len(FEATURE_NAMES)))
    labels = ((features[:, 0] > 3) == (features[:, 1] > 3)) & (rng.random(3000) < 0.7)
    data = np.c_[np.arange(3000), features, labels].tolist()
    return materialize(
        spark.createDataFrame(data, ["id", *FEATURE_NAMES, "label"]).coalesce(2)
    )


def test_bootstrap_samples_are_drawn_with_replacement_and_differ_between_trees():
    first_counts, second_counts = (
        gini_trees.bootstrap_counts(np.arange(100_000), tree) for tree in (1, 2)
    )
    assert [
        first_counts.mean(),
        first_counts.var(),
        (first_counts == 0).mean(),
    ] == pytest.approx([1, 1, np.exp(-1)], abs=0.02)
    assert abs(np.corrcoef(first_counts, second_counts)[0, 1]) < 0.02
