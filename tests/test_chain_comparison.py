"""The chain link comparison reports the same link type that the chains select."""

from dataclasses import replace

import pytest

from shelfcast.models.learners import STANDARD_LEARNERS, BoostingConfig
from shelfcast.plans.order_timing.jobs import chain_link_comparison

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_underfit_links_score_lower_on_validation_and_test_sets(spark, habits):
    stump = BoostingConfig(trees=1, rate=1e-6, depth=1, keep_all=True)
    learners = replace(
        STANDARD_LEARNERS,
        order_count=BoostingConfig(trees=4, rate=0.2, depth=2),
        boosted_link=stump,
    )
    comparison = (
        chain_link_comparison(spark, habits, learners)
        .toPandas()
        .set_index(["links", "chain"])
        .sort_index()
    )
    boosted = comparison.loc["boosted"]
    linear = comparison.loc["linear"]
    assert (
        list(linear.index)
        == list(boosted.index)
        == ["budget_chain", "classifier_chain"]
    )
    assert (
        linear.chosen.all()
        and not boosted.chosen.any()
        and comparison.case_count.nunique() == 1
    )
    for metric in ("validation_jaccard", "tolerant_jaccard"):
        assert (linear[metric] > boosted[metric] + 0.2).all()
